"""The customer mart brought up to date from the orders that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import marts
from shopmarts.plans.marts import target_store
from shopmarts.schemas import ORDERS, SUM_MONEY, USER_STATS
from shopmarts.sources.buckets import BUCKET, bucket_of, finish_replacement, replace_buckets, write_buckets
from shopmarts.sources.store import read_table
from shopmarts.sources.tables import as_store, load
from shopmarts.sources.workspace import cut_lineage, discard

MART, SEEN = "dm_user_stats", "dm_user_stats_orders"


def build_user_mart(orders: DataFrame, users: DataFrame, target, buckets: int = 64) -> None:
    """Build the mart whole, in buckets, with a copy of the orders it was built from."""
    dst, rows = as_store(target), orders.distinct()
    write_buckets(rows, dst.table_path(SEEN), ["order_id"], buckets)
    write_buckets(marts.user_stats(rows, users), dst.table_path(MART), ["user_id"], buckets)


def compare_orders(now: DataFrame, seen: DataFrame) -> DataFrame:
    """All distinct orders of both states, with ``change``: 1 for new rows, -1 for gone ones, else 0.

    An order that changed is gone in its old form and new in its other one.
    One grouping, in which NULL equals NULL, replaces a join.
    """
    sides = now.select("*", F.lit(1).alias("_now"), F.lit(0).alias("_seen")).unionByName(seen.select(*now.columns, F.lit(0).alias("_now"), F.lit(1).alias("_seen")))
    return sides.groupBy(*now.columns).agg((F.max("_now") - F.max("_seen")).alias("change"))


def update_user_mart(spark: SparkSession, source, target, buckets: int = 64) -> DataFrame:
    """Apply what changed in the orders since the last run to dm_user_stats.

    New rows count into their (customer, status) group and gone ones out of
    it.  Only buckets of the mart that such a group lies in are read and
    rewritten; names in them are those of ``shop_users`` now.  The mart and
    the copy of the orders that it stands for change together or not at all,
    so a rerun after a stop applies nothing twice.  ``buckets`` is the number
    that the mart was built with.  Returns the number of rewritten buckets of
    each table.
    """
    dst = as_store(target)
    log, mart_path, seen_path = (dst.table_path(t) for t in (f"{MART}_pending", MART, SEEN))
    finish_replacement(spark, log)
    now, stored, seen = load(spark, source, "shop_orders"), spark.read.parquet(mart_path), spark.read.parquet(seen_path)
    compared = cut_lineage(compare_orders(now, seen.drop(BUCKET)).select("*", bucket_of(["order_id"], buckets)))
    changed = compared.filter("change != 0")
    sums = [F.sum("change").alias("order_count"), F.sum(F.col("change") * F.col("total_amount")).cast(SUM_MONEY).alias("total")]
    effect = cut_lineage(changed.groupBy("user_id", "status").agg(*sums).filter("order_count != 0 or total != 0").select("*", bucket_of(["user_id"], buckets)))
    # One small number per touched bucket reaches the driver.
    in_seen, in_mart = ([r[0] for r in t.select(BUCKET).distinct().collect()] for t in (changed, effect))
    if in_seen:
        before = stored.filter(F.col(BUCKET).isin(in_mart)).select("user_id", "status", "order_count", "total")
        totals = before.unionByName(effect.drop(BUCKET)).groupBy("user_id", "status")
        totals = totals.agg(F.sum("order_count").alias("order_count"), F.sum("total").cast(SUM_MONEY).alias("total")).filter("order_count > 0")
        rebuilt = marts.user_stats_from_totals(totals, load(spark, source, "shop_users"))
        mart = rebuilt.select("*", bucket_of(["user_id"], buckets))
        orders = compared.filter(F.col(BUCKET).isin(in_seen) & (F.col("change") >= 0)).drop("change")
        replace_buckets(spark, log, {mart_path: (mart, in_mart), seen_path: (orders, in_seen)})
    discard(compared, effect)
    return spark.createDataFrame([(MART, len(in_mart)), (SEEN, len(in_seen))], "table_name string, buckets int")


def run_incremental_user_mart(spark: SparkSession, source, target=None) -> DataFrame:
    """Start from the mart of the last run's orders, update it, and read it back."""
    dst = target_store(spark, target, "incremental")
    build_user_mart(load(spark, source, "replica_orders"), load(spark, source, "shop_users"), dst)
    update_user_mart(spark, source, dst)
    return read_table(spark, dst, MART, USER_STATS)
