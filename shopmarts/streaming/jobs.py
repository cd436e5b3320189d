"""Streaming jobs: aggregates and copies kept current while rows arrive.

Every job keeps its progress (source offsets and aggregation state) in a
checkpoint folder; restarting from it neither loses nor double-counts a
row.  ``available_now=True`` processes what has landed and stops (a
scheduled catch-up run); otherwise the query keeps running on a timer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmarts.operators.deliveries import collect_changes, delivery_states, overdue_alerts
from shopmarts.operators.marts import order_stats
from shopmarts.schemas import SUM_MONEY
from shopmarts.sources.buckets import BUCKET
from shopmarts.streaming.sinks import merge_by_key, read_keyed, replace_all, upsert_by_key


def _start(writer, checkpoint: str, available_now: bool, interval: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(path) if path is not None else writer.start()


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Orders and their value per calendar day of order_date (event time).

    No watermark: a row is added to its own day however late it arrives.
    The state holds one row per calendar day.
    """
    return orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(SUM_MONEY).alias("revenue")
    )


def product_totals_once(lines: DataFrame) -> DataFrame:
    """Per product: distinct lines, units and revenue, each line id counted once
    however often it is re-sent."""
    return (
        lines.dropDuplicates(["order_detail_id"])
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").cast("bigint").alias("count_quantity_sold"),
            F.sum("total_price").cast(SUM_MONEY).alias("sum_price_sold"),
        )
    )


def user_spend(orders: DataFrame) -> DataFrame:
    """Per customer: orders, spend and latest order date."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(SUM_MONEY).alias("spend"),
        F.max("order_date").alias("last_order_date"),
    )


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct line joined to its order."""
    return (
        lines.dropDuplicates(["order_detail_id"])
        .select("order_detail_id", "order_id", "product_id", "quantity", "total_price")
        .join(orders.select("order_id", "user_id", "order_date", "status"), "order_id", "inner")
        .select("order_detail_id", "order_id", "user_id", "order_date", "status", "product_id", "quantity", "total_price")
    )


def start_order_stats(orders: DataFrame, target: str, checkpoint: str, available_now=True, interval="1 minute"):
    """Keep dm_order_stats (per status) current in ``target``."""
    writer = order_stats(orders).writeStream.outputMode("complete").foreachBatch(lambda df, _: replace_all(df, target))
    return _start(writer, checkpoint, available_now, interval)


def start_daily_revenue(orders: DataFrame, target: str, checkpoint: str, available_now=True, interval="1 minute"):
    """Keep revenue per order day current in ``target``, late rows included."""
    writer = daily_order_totals(orders).writeStream.outputMode("complete").foreachBatch(
        lambda df, _: replace_all(df, target)
    )
    return _start(writer, checkpoint, available_now, interval)


def start_product_stats(lines: DataFrame, target: str, checkpoint: str, available_now=True, interval="1 minute"):
    """Upsert changed per-product totals into the keyed ``target`` each batch."""
    writer = product_totals_once(lines).writeStream.outputMode("update").foreachBatch(
        lambda df, _: upsert_by_key(df, target, ["product_id"])
    )
    return _start(writer, checkpoint, available_now, interval)


def start_user_spend(orders: DataFrame, target: str, checkpoint: str, available_now=True, interval="1 minute"):
    """Upsert changed per-customer totals into the keyed ``target`` each batch."""
    writer = user_spend(orders).writeStream.outputMode("update").foreachBatch(
        lambda df, _: upsert_by_key(df, target, ["user_id"])
    )
    return _start(writer, checkpoint, available_now, interval)


def start_order_status(changes: DataFrame, target: str, checkpoint: str, available_now=True, interval="1 minute"):
    """Keep each order's latest status in the keyed ``target``, whatever order its changes arrive in."""
    writer = changes.select("order_id", "status", "changed_at", "change_id").writeStream.foreachBatch(
        lambda df, _: upsert_by_key(df, target, ["order_id"], newest=["changed_at", "change_id"])
    )
    return _start(writer, checkpoint, available_now, interval)


def start_overdue_alerts(changes: DataFrame, target: str, checkpoint: str, max_days=4, available_now=True, interval="1 minute"):
    """Keep an alert in ``target`` for every order that stays in delivery for more than ``max_days``.

    Each order's changes are kept beside the target, in the order they
    happened, so a late change corrects or withdraws an alert at any age.
    The clock is the latest change seen; when it passes an order's deadline the
    order is reported without a change of its own.
    """
    states = f"{target}_states"

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        if stored is not None:
            old = stored.select("order_id", BUCKET, F.explode("changes").alias("c")).select("order_id", BUCKET, "c.*")
            new = old.unionByName(new)
        return delivery_states(collect_changes(new, (BUCKET,)), max_days)

    def update(batch: DataFrame, _) -> None:
        merge_by_key(batch, states, ["order_id"], merge)
        known = read_keyed(batch.sparkSession, states)
        replace_all(overdue_alerts(known, known.agg(F.max("last_change")).first()[0], max_days), target)

    writer = changes.select("order_id", "changed_at", "change_id", "status").writeStream.foreachBatch(update)
    return _start(writer, checkpoint, available_now, interval)


def start_replicate(rows: DataFrame, target: str, checkpoint: str, available_now=True, interval="1 minute"):
    """Copy every row to the parquet ``target`` exactly once.

    The file sink commits each batch's files in its own log, so a replayed
    batch never adds rows twice and readers see only committed batches.
    """
    writer = rows.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, interval, target)


def start_lines_with_orders(
    lines: DataFrame, orders: DataFrame, target: str, checkpoint: str, available_now=True, interval="1 minute"
):
    """Write each line joined with its order to the parquet ``target``, one folder per batch.

    Lines and orders are kept beside the target as they arrive, so that either
    waits for its partner on disk, however many there are.  A batch joins its
    own rows with all that came before; replaying it replaces its folders.
    """
    line = F.struct("order_detail_id", "product_id", "quantity", "total_price")
    order = F.struct("user_id", "order_date", "status")
    arriving = lines.select("order_id", line.alias("line")).unionByName(orders.select("order_id", order.alias("order")), allowMissingColumns=True)

    def arrived(batch: DataFrame, side: str, number: int) -> tuple[DataFrame, DataFrame]:
        """The rows of one side that this batch brought, and those from before."""
        rows = batch.filter(F.col(side).isNotNull()).select("order_id", f"{side}.*")
        rows.write.mode("overwrite").parquet(f"{target}_{side}s/batch={number}")
        kept = batch.sparkSession.read.schema(rows.schema.add("batch", "long")).parquet(f"{target}_{side}s")
        return kept.filter(F.col("batch") == number).drop("batch"), kept.filter(F.col("batch") < number).drop("batch")

    def update(batch: DataFrame, number: int) -> None:
        new_lines, old_lines = arrived(batch, "line", number)
        new_orders, old_orders = arrived(batch, "order", number)
        unseen = new_lines.join(old_lines.select("order_detail_id"), "order_detail_id", "left_anti")
        found = lines_with_orders(unseen, new_orders.unionByName(old_orders)).unionByName(lines_with_orders(old_lines, new_orders))
        found.write.mode("overwrite").parquet(f"{target}/batch={number}")

    return _start(arriving.writeStream.foreachBatch(update), checkpoint, available_now, interval)
