"""Mart runs: rebuild the marts from a store and write them back.

Each ``run_*`` function takes the session and the source store (a folder
path means a parquet store), writes its result to the target store (a fresh
folder below the shared checkpoint folder when none is given) and returns
the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmarts.operators import marts
from shopmarts.plans.concurrency import run_all
from shopmarts.schemas import CATEGORY_STATS, ORDER_STATS, PRODUCT_STATS, USER_STATS
from shopmarts.sources.store import (
    Store,
    overwrite_table,
    parquet_store,
    read_snapshot,
    read_table,
    write_snapshot,
)
from shopmarts.sources.tables import as_store, load
from shopmarts.sources.workspace import cut_lineage, new_run_dir

# The run date of the nightly job when none is given: the day after the
# last order date the shop's sample tables cover.
DEFAULT_AS_OF = "2025-01-02"


def target_store(spark: SparkSession, target: Store | str | None, job: str) -> Store:
    if target is None:
        return parquet_store(new_run_dir(spark, job))
    return as_store(target)


def _write_and_read(df: DataFrame, store: Store, table: str, schema=None) -> DataFrame:
    overwrite_table(df, store, table)
    return read_table(df.sparkSession, store, table, schema)


def run_user_stats_mart(spark: SparkSession, source, target=None) -> DataFrame:
    """Replace dm_user_stats with orders, spend and average check per user and status."""
    store = target_store(spark, target, "dm_user_stats")
    mart = marts.user_stats(load(spark, source, "shop_orders"), load(spark, source, "shop_users"))
    return _write_and_read(mart, store, "dm_user_stats", USER_STATS)


def run_user_stats_without_total(spark: SparkSession, source, target=None) -> DataFrame:
    """dm_user_stats without the total column (order count and average check only)."""
    store = target_store(spark, target, "dm_user_stats")
    mart = marts.user_stats(
        load(spark, source, "shop_orders"), load(spark, source, "shop_users"), include_total=False
    )
    return _write_and_read(mart, store, "dm_user_stats")


def run_product_stats_mart(spark: SparkSession, source, target=None) -> DataFrame:
    """Replace dm_product_stats: lines, units and revenue per sold product."""
    store = target_store(spark, target, "dm_product_stats")
    mart = marts.product_stats(load(spark, source, "order_details"), load(spark, source, "products"))
    return _write_and_read(mart, store, "dm_product_stats", PRODUCT_STATS)


def run_category_stats_mart(spark: SparkSession, source, target=None) -> DataFrame:
    """Replace dm_category_stats: lines, units and revenue per known category."""
    store = target_store(spark, target, "dm_category_stats")
    mart = marts.category_stats(
        load(spark, source, "order_details"), load(spark, source, "products"), load(spark, source, "categories")
    )
    return _write_and_read(mart, store, "dm_category_stats", CATEGORY_STATS)


def run_order_stats_snapshot(spark: SparkSession, source, target=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the as_of snapshot of dm_order_stats and read it back."""
    store = target_store(spark, target, "dm_order_stats")
    mart = marts.order_stats(load(spark, source, "shop_orders"))
    write_snapshot(mart, store, "dm_order_stats", as_of)
    return read_snapshot(spark, store, "dm_order_stats", as_of, ORDER_STATS)


MART_NAMES = ("dm_user_stats", "dm_product_stats", "dm_category_stats", "dm_order_stats")


def refresh_marts(
    spark: SparkSession,
    source,
    target,
    as_of,
    tables: dict[str, DataFrame] | None = None,
    marts_to_build=MART_NAMES,
) -> DataFrame:
    """Rebuild the chosen marts (all four by default) from one read of the
    sources and write them.

    Each source table is scanned once: orders are pre-aggregated per
    (user, status) and lines per product, and both aggregates, checkpointed
    in the shared folder, feed two marts each.  All marts therefore see the
    same state of the sources.  Returns (table_name, row_count) read back
    from the target.
    """
    unknown = set(marts_to_build) - set(MART_NAMES)
    if unknown:
        raise ValueError(f"unknown marts: {sorted(unknown)}")
    src = tables or {t: load(spark, source, t) for t in ("shop_users", "categories", "products", "shop_orders", "order_details")}
    store = as_store(target)
    need_orders = {"dm_user_stats", "dm_order_stats"} & set(marts_to_build)
    need_lines = {"dm_product_stats", "dm_category_stats"} & set(marts_to_build)
    order_totals = marts.order_status_totals(src["shop_orders"])
    product_totals = marts.product_line_totals(src["order_details"]).join(
        src["products"].select("product_id", "name", "stock_quantity", "category_id"), "product_id", "inner"
    )
    categories = src["categories"].select("category_id")
    users = src["shop_users"].select("user_id", "first_name", "last_name")
    need_users = "dm_user_stats" in marts_to_build
    # Every source is read once, at the start and side by side, so all marts
    # see the same state of the sources.
    order_totals, product_totals, categories, users = run_all(
        [
            lambda: cut_lineage(order_totals) if need_orders else order_totals,
            lambda: cut_lineage(product_totals) if need_lines else product_totals,
            lambda: cut_lineage(categories) if need_lines else categories,
            lambda: cut_lineage(users) if need_users else users,
        ]
    )

    user_mart = marts.user_stats_from_totals(order_totals, users)
    product_mart = product_totals.select(
        "product_id", "name", "stock_quantity", "order_count", "count_quantity_sold", "sum_price_sold"
    )
    category_mart = marts.keep_known_categories(
        product_totals.groupBy("category_id").agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("count_quantity_sold").cast("bigint").alias("count_quantity_sold"),
            F.sum("sum_price_sold").cast("decimal(20,2)").alias("sum_price_sold"),
        ),
        categories,
    )
    order_mart = marts.order_stats_from_totals(order_totals)


    def replace(table: str, df: DataFrame, schema):
        def task():
            overwrite_table(df, store, table)
            return table, read_table(spark, store, table, schema).count()

        return task

    def snapshot():
        name = write_snapshot(order_mart, store, "dm_order_stats", as_of)
        return name, read_snapshot(spark, store, "dm_order_stats", as_of, ORDER_STATS).count()

    tasks = [
        replace(table, df, schema)
        for table, df, schema in (
            ("dm_user_stats", user_mart, USER_STATS),
            ("dm_product_stats", product_mart, PRODUCT_STATS),
            ("dm_category_stats", category_mart, CATEGORY_STATS),
        )
        if table in marts_to_build
    ]
    if "dm_order_stats" in marts_to_build:
        tasks.append(snapshot)
    counts = run_all(tasks)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_refresh_marts(spark: SparkSession, source, target=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the four marts of the source store into the target store."""
    return refresh_marts(spark, source, target_store(spark, target, "marts"), as_of)


def mart_revenue_consistency(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Revenue of each mart against the revenue of the (deduplicated) lines."""
    totals = cut_lineage(marts.order_status_totals(tables["shop_orders"]))
    product_totals = cut_lineage(marts.product_line_totals(tables["order_details"]))
    user_rev = marts.user_stats_from_totals(totals, tables["shop_users"]).agg(F.sum("total").alias("revenue"))
    product_rev = marts.product_stats_from_totals(product_totals, tables["products"]).agg(
        F.sum("sum_price_sold").alias("revenue")
    )
    category_rev = marts.category_stats_from_totals(product_totals, tables["products"], tables["categories"]).agg(
        F.sum("sum_price_sold").alias("revenue")
    )
    order_rev = marts.order_stats_from_totals(totals).agg(F.sum("total_sum").alias("revenue"))
    line_rev = product_totals.agg(F.sum("sum_price_sold").alias("line_revenue"))
    money = "decimal(38,2)"
    zero = F.lit(0).cast(money)
    # Five one-row aggregates stacked into one five-row frame; the line
    # revenue is spread to every mart row by a window over those five rows.
    stacked = (
        user_rev.select(F.lit("dm_user_stats").alias("mart"), "revenue")
        .unionByName(product_rev.select(F.lit("dm_product_stats").alias("mart"), "revenue"))
        .unionByName(category_rev.select(F.lit("dm_category_stats").alias("mart"), "revenue"))
        .unionByName(order_rev.select(F.lit("dm_order_stats").alias("mart"), "revenue"))
        .unionByName(line_rev.select(F.lit(None).cast("string").alias("mart"), F.col("line_revenue").alias("revenue")))
        .select("mart", F.coalesce(F.col("revenue").cast(money), zero).alias("revenue"))
    )
    line_revenue = F.max(F.when(F.col("mart").isNull(), F.col("revenue"))).over(Window.partitionBy())
    return (
        stacked.withColumn("line_revenue", line_revenue)
        .filter(F.col("mart").isNotNull())
        .select("mart", "revenue", "line_revenue", (F.col("revenue") - F.col("line_revenue")).cast(money).alias("difference"))
    )


def run_mart_revenue_consistency(spark: SparkSession, source) -> DataFrame:
    """Revenue per mart, the lines' revenue and each mart's gap."""
    tables = {t: load(spark, source, t) for t in ("shop_users", "categories", "products", "shop_orders", "order_details")}
    return mart_revenue_consistency(spark, tables)




# Reference SQL (DuckDB) for the marts, over the source tables as views.
# avg_check is computed in whole cents so that its half-up rounding is exact.
USER_STATS_SQL = """
SELECT o.user_id, u.first_name, u.last_name, o.status,
       count(*) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total,
       CAST(CAST(sign(sum(o.total_amount)) * ((abs(CAST(sum(o.total_amount) * 100 AS HUGEINT)) * 20000 + count(*))
            // (2 * count(*))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS avg_check
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY o.user_id, u.first_name, u.last_name, o.status
"""

USER_STATS_WITHOUT_TOTAL_SQL = """
SELECT user_id, first_name, last_name, status, order_count, avg_check FROM (
""" + USER_STATS_SQL + """
)
"""

PRODUCT_STATS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT p.product_id, p.name, p.stock_quantity,
       count(*) AS order_count,
       CAST(sum(l.quantity) AS BIGINT) AS count_quantity_sold,
       CAST(sum(l.total_price) AS DECIMAL(20,2)) AS sum_price_sold
FROM lines l JOIN products p ON l.product_id = p.product_id
GROUP BY p.product_id, p.name, p.stock_quantity
"""

CATEGORY_STATS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT p.category_id,
       count(*) AS order_count,
       CAST(sum(l.quantity) AS BIGINT) AS count_quantity_sold,
       CAST(sum(l.total_price) AS DECIMAL(20,2)) AS sum_price_sold
FROM lines l JOIN products p ON l.product_id = p.product_id
WHERE p.category_id IN (SELECT category_id FROM categories)
GROUP BY p.category_id
"""

ORDER_STATS_SQL = """
SELECT status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_sum
FROM shop_orders GROUP BY status
"""

REFRESH_MARTS_SQL = (
    "SELECT 'dm_user_stats' AS table_name, count(*) AS row_count FROM (" + USER_STATS_SQL + ")"
    " UNION ALL SELECT 'dm_product_stats', count(*) FROM (" + PRODUCT_STATS_SQL + ")"
    " UNION ALL SELECT 'dm_category_stats', count(*) FROM (" + CATEGORY_STATS_SQL + ")"
    " UNION ALL SELECT 'dm_order_stats_2025_01_02', count(*) FROM (" + ORDER_STATS_SQL + ")"
)

MART_REVENUE_CONSISTENCY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
line_rev AS (SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS line_revenue FROM lines),
marts AS (
  SELECT 'dm_user_stats' AS mart, CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS revenue FROM (""" + USER_STATS_SQL + """)
  UNION ALL SELECT 'dm_product_stats', CAST(coalesce(sum(sum_price_sold), 0) AS DECIMAL(38,2)) FROM (""" + PRODUCT_STATS_SQL + """)
  UNION ALL SELECT 'dm_category_stats', CAST(coalesce(sum(sum_price_sold), 0) AS DECIMAL(38,2)) FROM (""" + CATEGORY_STATS_SQL + """)
  UNION ALL SELECT 'dm_order_stats', CAST(coalesce(sum(total_sum), 0) AS DECIMAL(38,2)) FROM (""" + ORDER_STATS_SQL + """)
)
SELECT mart, revenue, line_revenue, CAST(revenue - line_revenue AS DECIMAL(38,2)) AS difference
FROM marts, line_rev
"""
