"""What the log of order status changes tells: returns, and past days' statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.dates import as_date


def monthly_returns(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Per month of ordering: cancelled and refunded orders, the value refunded
    and the days that refunds took.

    The log alone decides; blanks around a status and its case are ignored.
    It is reduced to one row per order before the join.
    """
    status = F.lower(F.trim("status"))
    ended = (
        log.filter(status.isin("cancelled", "refunded"))
        .groupBy("order_id")
        .agg(F.bool_or(status == "cancelled").alias("cancelled"), F.min(F.when(status == "refunded", F.col("changed_at"))).alias("refunded_at"))
    )
    refunded = F.col("refunded_at").isNotNull()
    days = F.datediff(F.col("refunded_at").cast("date"), F.col("order_date").cast("date"))
    return (
        orders.select("order_id", "order_date", "total_amount")
        .join(ended, "order_id", "left")
        .groupBy(F.trunc(F.col("order_date").cast("date"), "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.coalesce("cancelled", F.lit(False))).alias("cancelled_orders"),
            F.count_if(refunded).alias("refunded_orders"),
            F.coalesce(F.sum(F.when(refunded, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("refunded_value"),
            (F.count_if(refunded) / F.count(F.lit(1))).alias("refund_rate"),
            F.avg(F.when(refunded, days)).alias("avg_days_to_refund"),
        )
    )


def daily_order_stats(orders: DataFrame, log: DataFrame, first_day, last_day) -> DataFrame:
    """Orders and their value per status as they stood at the end of each day.

    An order counts from its order day on, as 'Paid' until the log says
    otherwise.  Each order adds to a status on the day it takes it and
    subtracts when it leaves; running sums over those few daily differences
    give every day, so no order is repeated per day.
    """
    first, last = F.lit(as_date(first_day)), F.lit(as_date(last_day))
    placed = orders.select("order_id", F.col("order_date").cast("date").alias("order_day"), "total_amount")
    # The last change of each order and day, however often a change is repeated.
    daily = log.groupBy("order_id", F.col("changed_at").cast("date").alias("day")).agg(F.max(F.struct("changed_at", "change_id", "status")).alias("change"))
    changes = (
        placed.join(daily, "order_id")
        .groupBy("order_id", F.greatest("day", "order_day").alias("day"))
        .agg(F.max("change").alias("change"), F.first("total_amount").alias("total_amount"))
        .select("order_id", "day", F.lit(1).alias("logged"), F.col("change.status").alias("status"), "total_amount")
    )
    start = placed.select("order_id", F.col("order_day").alias("day"), F.lit(0).alias("logged"), F.lit("Paid").alias("status"), "total_amount")
    # A logged status of the order day replaces the initial one.
    states = changes.unionByName(start).groupBy("order_id", "day").agg(F.max(F.struct("logged", "status", "total_amount")).alias("s"))
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    spans = states.select("day", until.alias("until"), "s.status", "s.total_amount")
    step = F.explode(
        F.array(
            F.struct(F.col("day").alias("day"), F.lit(1).alias("orders"), F.col("total_amount").cast("decimal(20,2)").alias("value")),
            F.struct(F.col("until").alias("day"), F.lit(-1).alias("orders"), (-F.col("total_amount")).cast("decimal(20,2)").alias("value")),
        )
    )
    steps = (
        spans.select("status", step.alias("d"))
        .select("status", F.greatest("d.day", first).alias("day"), "d.orders", "d.value", F.col("d.day").isNotNull().alias("real"))
        .filter(F.col("real") & (F.col("day") <= last))
        .groupBy("status", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"))
    )
    # From here on there is at most one row per status and day.
    days = steps.select("status").distinct().select("status", F.explode(F.sequence(first, last)).alias("day"))
    running = Window.partitionBy("status").orderBy("day")
    return (
        days.join(steps.withColumnRenamed("status", "_status"), F.col("status").eqNullSafe(F.col("_status")) & (days["day"] == steps["day"]), "left")
        .select(days["day"].alias("snapshot_date"), "status", F.sum("orders").over(running.orderBy(days["day"])).alias("order_count"), F.sum("value").over(running.orderBy(days["day"])).cast("decimal(20,2)").alias("total_sum"))
        .filter("order_count > 0")
    )
