"""Jobs around orders and customers over time: stock, statuses, returns, accounts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions.dates import as_date
from shopmarts.operators import customers, status_log
from shopmarts.operators.stock import allocate_stock
from shopmarts.plans.concurrency import run_all
from shopmarts.plans.loads import replicate_table
from shopmarts.plans.marts import target_store
from shopmarts.schemas import SOURCE_TABLES, USERS
from shopmarts.sources.store import Store, overwrite_table, read_snapshots, read_table, same_table, write_snapshot
from shopmarts.sources.tables import as_store, load
from shopmarts.sources.workspace import cut_lineage

SNAPSHOTS = "dm_order_stats"


def run_allocate_stock(spark: SparkSession, source) -> DataFrame:
    """Stock on hand allocated to the lines of paid orders, oldest first."""
    return allocate_stock(load(spark, source, "shop_orders"), load(spark, source, "order_details"), load(spark, source, "products"))


def run_monthly_returns(spark: SparkSession, source) -> DataFrame:
    """Cancelled and refunded orders per month of ordering."""
    return status_log.monthly_returns(load(spark, source, "shop_orders"), load(spark, source, "order_status_log"))


def run_backfill_order_snapshots(spark: SparkSession, source, target=None, first_day="2023-07-01", last_day="2025-01-01") -> DataFrame:
    """Write the order mart's dated snapshots of past days; the days read back.

    A rerun replaces the days from ``first_day`` to ``last_day`` and no others.
    A database gets one table per day.
    """
    dst = target_store(spark, target, "snapshots")
    first, last = as_date(first_day), as_date(last_day)
    stats = cut_lineage(status_log.daily_order_stats(load(spark, source, "shop_orders"), load(spark, source, "order_status_log"), first, last))
    if dst.kind == "jdbc":
        return _snapshots_in_database(stats, dst, [first + timedelta(days=n) for n in range((last - first).days + 1)])
    path = dst.table_path(SNAPSHOTS)
    writer = stats.repartition("snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("snapshot_date").parquet(path)
    # Days on which no order existed yet must not keep an older snapshot.
    filled = {r[0] for r in stats.select("snapshot_date").distinct().collect()}
    for day in (first + timedelta(days=n) for n in range((last - first).days + 1)):
        if day not in filled:
            write_snapshot(stats.drop("snapshot_date").limit(0), dst, SNAPSHOTS, day)
    days = F.col("snapshot_date").between(F.lit(first), F.lit(last))
    return spark.read.schema(stats.schema).parquet(path).filter(days).select(*stats.columns)


def _snapshots_in_database(stats: DataFrame, dst: Store, days: list[date]) -> DataFrame:
    """Write each day's rows, one per order status, to that day's table; the days read back."""

    def snapshot(day: date):
        of_day = stats.filter(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        return lambda: write_snapshot(of_day.coalesce(1), dst, SNAPSHOTS, day)

    run_all([snapshot(day) for day in days])
    return read_snapshots(stats.sparkSession, dst, SNAPSHOTS, days).select(*stats.columns)


def run_merge_customer_accounts(spark: SparkSession, source, target=None) -> DataFrame:
    """Write merged customers, all orders under the surviving ids and the map
    from old to surviving ids; the merged customers read back."""
    dst = target_store(spark, target, "customers")
    for table in ("shop_users", "shop_orders"):
        if same_table(as_store(source), dst, table):
            raise ValueError(f"refusing to overwrite {table}: the job reads from it")
    users, orders = load(spark, source, "shop_users"), load(spark, source, "shop_orders")
    survivors = cut_lineage(customers.surviving_accounts(users))
    merged, moved = customers.merge_accounts(users, orders, survivors)
    overwrite_table(merged, dst, "shop_users")
    overwrite_table(moved, dst, "shop_orders")
    overwrite_table(survivors, dst, "account_map")
    return read_table(spark, dst, "shop_users")


def run_masked_shop_copy(spark: SparkSession, source, target=None, secret: str = "demo-secret") -> DataFrame:
    """Copy the five shop tables with customers' names, emails and phones
    replaced by tokens; the masked customers read back."""
    dst = target_store(spark, target, "masked")
    for table in SOURCE_TABLES:
        if same_table(as_store(source), dst, table):
            raise ValueError(f"source and target of {table} are the same table")
    overwrite_table(customers.mask_users(load(spark, source, "shop_users"), secret), dst, "shop_users")
    for table in SOURCE_TABLES[1:]:
        replicate_table(spark, source, dst, table)
    return read_table(spark, dst, "shop_users", USERS)


def run_predict_customer_orders(spark: SparkSession, source, as_of: str | date = "2024-10-01") -> DataFrame:
    """Orders that each customer is expected to place in the next 90 days."""
    return customers.predict_orders(load(spark, source, "shop_orders"), as_of)


# Reference SQL (DuckDB) for the jobs above, over the source tables as views.

ALLOCATE_STOCK_SQL = """
WITH l AS (SELECT DISTINCT d.*, o.order_date FROM order_details d JOIN shop_orders o USING (order_id) WHERE lower(trim(o.status)) = 'paid'),
q AS (SELECT l.*, greatest(quantity, 0) AS asked, greatest(coalesce(p.stock_quantity, 0), 0) AS stock,
             coalesce(sum(greatest(quantity, 0)) OVER (PARTITION BY l.product_id ORDER BY order_date, order_id, order_detail_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM l LEFT JOIN products p ON l.product_id = p.product_id)
SELECT order_detail_id, order_id, product_id, quantity, least(asked, greatest(stock - before, 0)) AS allocated_quantity,
       asked - least(asked, greatest(stock - before, 0)) AS missing_quantity
FROM q
"""

MONTHLY_RETURNS_SQL = """
WITH r AS (SELECT order_id, bool_or(lower(trim(status)) = 'cancelled') AS cancelled,
                  min(changed_at) FILTER (lower(trim(status)) = 'refunded') AS refunded_at
           FROM order_status_log GROUP BY order_id)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       count(*) FILTER (cancelled) AS cancelled_orders, count(refunded_at) AS refunded_orders,
       coalesce(sum(total_amount) FILTER (refunded_at IS NOT NULL), 0) AS refunded_value,
       count(refunded_at) / count(*) AS refund_rate,
       avg(date_diff('day', CAST(order_date AS DATE), CAST(refunded_at AS DATE))) AS avg_days_to_refund
FROM shop_orders LEFT JOIN r USING (order_id) GROUP BY 1
"""

BACKFILL_ORDER_SNAPSHOTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2023-07-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS d),
log AS (SELECT DISTINCT order_id, status, changed_at, change_id, row_number() OVER (PARTITION BY order_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, change_id DESC) AS n
        FROM order_status_log),
spans AS (SELECT order_id, status, CAST(changed_at AS DATE) AS a,
                 lead(CAST(changed_at AS DATE)) OVER (PARTITION BY order_id ORDER BY changed_at) AS b FROM log WHERE n = 1),
first AS (SELECT order_id, min(a) AS a FROM spans GROUP BY order_id),
states AS (SELECT s.status, greatest(s.a, CAST(o.order_date AS DATE)) AS a, s.b, o.total_amount FROM spans s JOIN shop_orders o USING (order_id)
           UNION ALL
           SELECT 'Paid', CAST(o.order_date AS DATE), f.a, o.total_amount FROM shop_orders o LEFT JOIN first f USING (order_id))
SELECT d AS snapshot_date, status, count(*) AS order_count, sum(total_amount) AS total_sum
FROM days JOIN states ON a <= d AND (b IS NULL OR d < b) GROUP BY d, status
"""

MERGE_CUSTOMER_ACCOUNTS_SQL = """
WITH u AS (SELECT *, coalesce(min(user_id) OVER (PARTITION BY nullif(lower(trim(email)), '')), user_id) AS m FROM shop_users),
k AS (SELECT *, CASE WHEN nullif(lower(trim(email)), '') IS NULL THEN user_id ELSE m END AS survivor FROM u),
n AS (SELECT survivor, count(*) AS order_count FROM shop_orders JOIN k USING (user_id) GROUP BY survivor)
SELECT survivor AS user_id, arg_min(first_name, user_id) AS first_name, arg_min(last_name, user_id) AS last_name,
       max(email) FILTER (user_id = survivor) AS email, arg_min(phone, user_id) AS phone,
       arg_min(registration_date, user_id) AS registration_date, arg_min(loyalty_status, user_id) AS loyalty_status,
       count(*) AS accounts, coalesce(any_value(order_count), 0) AS order_count
FROM k LEFT JOIN n USING (survivor) GROUP BY survivor
"""

MASKED_SHOP_COPY_SQL = "SELECT user_id, " + ", ".join(
    f"substr(sha256('demo-secret' || lower(trim({c}))), 1, 14) AS {c}" for c in customers.PERSONAL
) + ", registration_date, loyalty_status FROM shop_users"
