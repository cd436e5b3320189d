"""Jobs that keep the target store's copy of the orders in step with the source."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import cdc
from shopmarts.operators.facts import order_line_facts, order_month
from shopmarts.plans.marts import target_store
from shopmarts.schemas import ORDERS
from shopmarts.sources.store import overwrite_table, read_table
from shopmarts.sources.tables import as_store, load
from shopmarts.sources.workspace import cut_lineage, discard

BUCKET = "_bucket"
FILES_PER_MONTH = 8


def run_replica_diff(spark: SparkSession, source) -> DataFrame:
    """Orders inserted, updated or deleted since the target's copy was taken."""
    return cdc.order_changes(load(spark, source, "shop_orders"), load(spark, source, "replica_orders"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias(BUCKET)


def write_in_buckets(orders: DataFrame, path: str, buckets: int) -> None:
    """Lay out a copy of the orders in hash buckets of their id, so that a merge can replace single buckets."""
    orders.select("*", _bucket(buckets)).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def merge_orders(spark: SparkSession, source, target, table: str = "replica_orders", buckets: int = 64) -> DataFrame:
    """Upsert the target's copy of the orders to match the source, in place.

    A parquet copy lies in hash buckets of the order id (a copy without
    buckets gets them first).  One comparison finds what changed; buckets
    without changes keep their files, the others are replaced one folder at
    a time.  After a stop some buckets are new and the rest still old, so a
    rerun finds and merges just the rest.  A database table is replaced
    whole.  Returns the counts of inserted, updated and deleted orders, also
    written as ``{table}_merge_report``.
    """
    dst = as_store(target)
    orders = load(spark, source, "shop_orders")
    if dst.kind == "parquet" and BUCKET not in spark.read.parquet(dst.table_path(table)).columns:
        plain = cut_lineage(read_table(spark, dst, table, ORDERS))
        write_in_buckets(plain, dst.table_path(table), buckets)
    compared = cdc.compare_with_replica(orders, read_table(spark, dst, table, ORDERS))
    compared = cut_lineage(compared.select("*", _bucket(buckets)))
    # At most five numbers per bucket reach the driver.
    found = compared.groupBy(BUCKET, "change").count().collect()
    touched = {r[BUCKET] for r in found if r["change"] != "same"}
    left = {r[BUCKET] for r in found if r["change"] != "delete"}
    merged = compared.filter(F.col("change") != "delete").drop("change")
    if dst.kind == "jdbc":
        overwrite_table(merged.drop(BUCKET), dst, table)
    else:
        if touched & left:
            changed = merged.filter(F.col(BUCKET).isin(sorted(touched & left))).repartition(BUCKET)
            changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(dst.table_path(table))
        for bucket in sorted(touched - left):  # all its orders are gone
            merged.drop(BUCKET).limit(0).write.mode("overwrite").parquet(f"{dst.table_path(table)}/{BUCKET}={bucket}")
    totals = Counter()
    for r in found:
        totals[r["change"]] += r["count"]
    counts = spark.createDataFrame([(c, totals[c]) for c in ("delete", "insert", "update") if totals[c]], "change string, rows bigint")
    overwrite_table(counts, dst, f"{table}_merge_report")
    discard(compared)
    return counts


def run_merge_orders_into_replica(spark: SparkSession, source, target=None) -> DataFrame:
    """Start a target from the source store's replica_orders, merge, and read it back."""
    dst = target_store(spark, target, "replica")
    overwrite_table(load(spark, source, "replica_orders"), dst, "replica_orders")
    merge_orders(spark, source, dst)
    return read_table(spark, dst, "replica_orders", ORDERS)


def spread_by_month(facts: DataFrame) -> DataFrame:
    """``facts`` with a month's rows in a few tasks, so that a month has few files.

    The month follows from the order date, so it is added after the shuffle.
    """
    share = F.pmod(F.xxhash64("order_detail_id"), F.lit(FILES_PER_MONTH))
    return facts.drop("order_month").repartition(F.trunc("order_date", "month"), share).withColumn("order_month", order_month())


def run_order_line_facts(spark: SparkSession, source, target=None) -> DataFrame:
    """Write the wide order-line table partitioned by order month; read it back.

    A database gets one plain table.
    """
    dst = target_store(spark, target, "facts")
    facts = order_line_facts(
        load(spark, source, "order_details"),
        load(spark, source, "shop_orders"),
        load(spark, source, "shop_users"),
        load(spark, source, "products"),
        load(spark, source, "categories"),
    )
    if dst.kind == "jdbc":
        overwrite_table(facts, dst, "order_line_facts")
        return read_table(spark, dst, "order_line_facts", facts.schema)
    spread_by_month(facts).write.mode("overwrite").partitionBy("order_month").parquet(dst.table_path("order_line_facts"))
    back = spark.read.schema(facts.schema).parquet(dst.table_path("order_line_facts"))
    return back.select(*facts.columns)


REPLICA_DIFF_SQL = """
WITH r AS (SELECT DISTINCT * FROM replica_orders),
j AS (SELECT coalesce(s.order_id, r.order_id) AS order_id, s.order_id IS NOT NULL AS in_s, r.order_id IS NOT NULL AS in_r,
             list_filter([CASE WHEN s.delivery_date IS DISTINCT FROM r.delivery_date THEN 'delivery_date' END,
                          CASE WHEN s.order_date IS DISTINCT FROM r.order_date THEN 'order_date' END,
                          CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
                          CASE WHEN s.total_amount IS DISTINCT FROM r.total_amount THEN 'total_amount' END,
                          CASE WHEN s.user_id IS DISTINCT FROM r.user_id THEN 'user_id' END], lambda x: x IS NOT NULL) AS diffs
      FROM shop_orders s FULL OUTER JOIN r ON s.order_id = r.order_id)
SELECT order_id,
       CASE WHEN NOT in_r THEN 'insert' WHEN NOT in_s THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN in_r AND in_s THEN diffs ELSE CAST([] AS VARCHAR[]) END AS columns_changed
FROM j WHERE NOT in_r OR NOT in_s OR len(diffs) > 0
"""

MERGE_ORDERS_INTO_REPLICA_SQL = "SELECT order_id, user_id, order_date, total_amount, status, delivery_date FROM shop_orders"

ORDER_LINE_FACTS_SQL = """
SELECT l.order_detail_id, l.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month, o.status,
       o.user_id, u.loyalty_status, l.product_id, p.name AS product_name, p.category_id, c.name AS category_name,
       l.quantity, l.price_per_unit, l.total_price
FROM (SELECT DISTINCT * FROM order_details) l
JOIN shop_orders o ON l.order_id = o.order_id
LEFT JOIN shop_users u ON o.user_id = u.user_id
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
"""
