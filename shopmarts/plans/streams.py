"""Catch-up runs of the streaming jobs over a store's tables.

Each run streams the given tables from their files into a target, with its
checkpoint in a fresh run folder, processes everything available, and
returns the target read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.schemas import ORDERS, as_nullable
from shopmarts.sources.workspace import new_run_dir
from shopmarts.streaming import jobs
from shopmarts.streaming.sinks import read_keyed
from shopmarts.streaming.sources import table_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_order_stats(spark: SparkSession, source) -> DataFrame:
    run = new_run_dir(spark, "stream_order_stats")
    _run(jobs.start_order_stats(table_stream(spark, source, "shop_orders"), f"{run}/target", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/target")


def run_stream_daily_revenue(spark: SparkSession, source) -> DataFrame:
    run = new_run_dir(spark, "stream_daily_revenue")
    _run(jobs.start_daily_revenue(table_stream(spark, source, "shop_orders"), f"{run}/target", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/target")


def run_stream_product_stats(spark: SparkSession, source) -> DataFrame:
    run = new_run_dir(spark, "stream_product_stats")
    _run(jobs.start_product_stats(table_stream(spark, source, "order_details"), f"{run}/target", f"{run}/checkpoint"))
    return read_keyed(spark, f"{run}/target").select("product_id", "order_count", "count_quantity_sold", "sum_price_sold")


def run_stream_user_spend(spark: SparkSession, source) -> DataFrame:
    run = new_run_dir(spark, "stream_user_spend")
    _run(jobs.start_user_spend(table_stream(spark, source, "shop_orders"), f"{run}/target", f"{run}/checkpoint"))
    return read_keyed(spark, f"{run}/target").select("user_id", "order_count", "spend", "last_order_date")


def run_stream_order_status(spark: SparkSession, source) -> DataFrame:
    run = new_run_dir(spark, "stream_order_status")
    _run(jobs.start_order_status(table_stream(spark, source, "order_status_log"), f"{run}/target", f"{run}/checkpoint"))
    return read_keyed(spark, f"{run}/target").select("order_id", "status", "changed_at", "change_id")


def run_overdue_order_alerts(spark: SparkSession, source, max_days: int = 4) -> DataFrame:
    """Alerts for orders that stay in delivery for more than ``max_days``, from the stream of status changes."""
    run = new_run_dir(spark, "overdue_order_alerts")
    _run(jobs.start_overdue_alerts(table_stream(spark, source, "order_status_log"), f"{run}/target", f"{run}/checkpoint", max_days))
    return spark.read.parquet(f"{run}/target")


def run_stream_replicate_orders(spark: SparkSession, source) -> DataFrame:
    run = new_run_dir(spark, "stream_replicate_orders")
    _run(jobs.start_replicate(table_stream(spark, source, "shop_orders"), f"{run}/target", f"{run}/checkpoint"))
    return spark.read.schema(as_nullable(ORDERS)).parquet(f"{run}/target")


def run_stream_lines_with_orders(spark: SparkSession, source) -> DataFrame:
    run = new_run_dir(spark, "stream_lines_with_orders")
    query = jobs.start_lines_with_orders(
        table_stream(spark, source, "order_details"),
        table_stream(spark, source, "shop_orders"),
        f"{run}/target",
        f"{run}/checkpoint",
    )
    _run(query)
    return spark.read.parquet(f"{run}/target").select(
        "order_detail_id", "order_id", "user_id", "order_date", "status", "product_id", "quantity", "total_price"
    )


# Reference SQL (DuckDB): the result once the whole table has streamed in.
STREAM_ORDER_STATS_SQL = """
SELECT status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_sum
FROM shop_orders GROUP BY status
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(order_date AS DATE) AS day, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM shop_orders GROUP BY 1
"""

STREAM_PRODUCT_STATS_SQL = """
SELECT product_id, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS count_quantity_sold,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS sum_price_sold
FROM (SELECT DISTINCT * FROM order_details) GROUP BY product_id
"""

STREAM_USER_SPEND_SQL = """
SELECT user_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spend,
       max(order_date) AS last_order_date
FROM shop_orders GROUP BY user_id
"""

STREAM_REPLICATE_ORDERS_SQL = "SELECT order_id, user_id, order_date, total_amount, status, delivery_date FROM shop_orders"

STREAM_LINES_WITH_ORDERS_SQL = """
SELECT l.order_detail_id, l.order_id, o.user_id, o.order_date, o.status, l.product_id, l.quantity, l.total_price
FROM (SELECT DISTINCT * FROM order_details) l JOIN shop_orders o ON l.order_id = o.order_id
"""

STREAM_ORDER_STATUS_SQL = """
SELECT order_id, status, changed_at, change_id FROM (SELECT DISTINCT * FROM order_status_log)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

OVERDUE_ORDER_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT order_id, change_id, changed_at, lower(trim(status)) AS status FROM order_status_log),
n AS (SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS next_at, (SELECT max(changed_at) FROM c) AS clock FROM c),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS place
      FROM n WHERE status = 'delivery' AND coalesce(next_at, clock) > changed_at + INTERVAL 96 HOURS)
SELECT order_id, changed_at AS delivery_since, changed_at + INTERVAL 96 HOURS AS overdue_at, next_at AS resolved_at FROM o WHERE place = 1
"""
