"""Data-quality jobs: key and constraint checks, quarantine, consistency findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import checks, integrity
from shopmarts.plans.concurrency import run_all
from shopmarts.plans.marts import DEFAULT_AS_OF, target_store
from shopmarts.schemas import PRIMARY_KEYS, SOURCE_TABLES, TABLE_SCHEMAS, as_nullable
from shopmarts.sources.store import Store, overwrite_table, read_table
from shopmarts.sources.tables import as_store, load
from shopmarts.sources.workspace import cut_lineage


def _raw(spark: SparkSession, source, table: str) -> DataFrame:
    """A table exactly as stored, without casting to the declared types."""
    return read_table(spark, as_store(source), table)


def run_duplicate_keys(spark: SparkSession, source) -> DataFrame:
    """Repeated or NULL primary keys in the source tables and the target's orders copy."""
    tables = list(SOURCE_TABLES) + ["replica_orders"]
    parts = [integrity.duplicate_keys(_raw(spark, source, t), PRIMARY_KEYS[t], t) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def run_orphan_rows(spark: SparkSession, source) -> DataFrame:
    """Rows whose foreign key matches no parent, on the four foreign-key edges."""
    return integrity.all_orphan_rows({t: _raw(spark, source, t) for t in SOURCE_TABLES})


def run_column_violations(spark: SparkSession, source) -> DataFrame:
    """Per table, column and rule, the stored rows the source database would reject."""
    parts = [integrity.column_violations(_raw(spark, source, t), t) for t in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def run_quarantine_bad_rows(spark: SparkSession, source, target=None) -> DataFrame:
    """Validate the five tables; write clean rows onward and set bad rows aside.

    Each table's distinct rows are checked in one pass and written once,
    split by row_status into ``clean`` and ``quarantined`` folders of
    ``validated_{table}``; the rules broken per key are then gathered from
    the quarantined folders into ``quarantined_rows``.  A database gets the
    clean rows as ``validated_{table}`` and the others as
    ``quarantined_{table}``.  Bad rows never fail the run.
    """
    dst = target_store(spark, target, "quarantine")
    flagged = integrity.flag_rows({t: _raw(spark, source, t) for t in SOURCE_TABLES})

    def validate(table: str, df: DataFrame):
        def task() -> DataFrame:
            if dst.kind == "jdbc":
                return _split_in_database(table, df, dst)
            status = F.when(F.size("_rules") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
            path = dst.table_path(f"validated_{table}")
            split = df.withColumn("row_status", status)
            split.write.mode("overwrite").partitionBy("row_status").parquet(path)
            # An empty table leaves no file to take the schema from.
            written = spark.read.schema(split.schema).parquet(path).filter(F.col("row_status") == "quarantined")
            return integrity.broken_rules(table, written)

        return task

    parts = run_all([validate(t, df) for t, df in flagged.items()])
    overwrite_table(reduce(DataFrame.unionByName, parts), dst, "quarantined_rows")
    return read_table(spark, dst, "quarantined_rows")


def _split_in_database(table: str, flagged: DataFrame, dst: Store) -> DataFrame:
    """Write clean and bad rows to a table each; the rules broken per key."""
    checked = cut_lineage(flagged)
    clean = F.size("_rules") == 0
    overwrite_table(checked.filter(clean).drop("_rules"), dst, f"validated_{table}")
    overwrite_table(checked.filter(~clean).drop("_rules"), dst, f"quarantined_{table}")
    return integrity.broken_rules(table, checked)


def clean_rows(spark: SparkSession, target, table: str) -> DataFrame:
    """The clean rows of ``table`` written by :func:`run_quarantine_bad_rows`."""
    if as_store(target).kind == "jdbc":
        return read_table(spark, as_store(target), f"validated_{table}", TABLE_SCHEMAS[table])
    path = as_store(target).table_path(f"validated_{table}")
    schema = as_nullable(TABLE_SCHEMAS[table]).add("row_status", "string")
    return spark.read.schema(schema).parquet(path).filter(F.col("row_status") == "clean").drop("row_status")


def run_order_total_mismatches(spark: SparkSession, source) -> DataFrame:
    return checks.order_total_mismatches(load(spark, source, "shop_orders"), load(spark, source, "order_details"))


def run_line_price_mismatches(spark: SparkSession, source) -> DataFrame:
    return checks.line_price_mismatches(load(spark, source, "order_details"), load(spark, source, "products"))


def run_delivery_date_violations(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    return checks.delivery_date_violations(load(spark, source, "shop_orders"), as_of)


def run_unsold_products(spark: SparkSession, source) -> DataFrame:
    return checks.unsold_products(load(spark, source, "products"), load(spark, source, "order_details"))


def run_inactive_users(spark: SparkSession, source) -> DataFrame:
    return checks.inactive_users(load(spark, source, "shop_users"), load(spark, source, "shop_orders"))


def run_product_sell_through(spark: SparkSession, source) -> DataFrame:
    return checks.product_sell_through(load(spark, source, "products"), load(spark, source, "order_details"))


# Reference SQL (DuckDB) for the jobs above, over the source tables as views.

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in [
        ("shop_users", "user_id"),
        ("categories", "category_id"),
        ("products", "product_id"),
        ("shop_orders", "order_id"),
        ("order_details", "order_detail_id"),
        ("replica_orders", "order_id"),
    ]
)

ORPHAN_ROWS_SQL = """
SELECT DISTINCT 'products.category_id' AS edge, product_id AS child_key, category_id AS missing_id FROM products
 WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_orders.user_id', order_id, user_id FROM shop_orders
 WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_details.order_id', order_detail_id, order_id FROM order_details
 WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_details.product_id', order_detail_id, product_id FROM order_details
 WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""


def _violation_sql() -> str:
    rules = {
        "shop_users": [("user_id", "not_null", "user_id IS NULL")]
        + [(c, "max_length", f"length({c}) > {n}") for c, n in
           [("first_name", 50), ("last_name", 50), ("email", 60), ("phone", 14), ("loyalty_status", 10)]],
        "categories": [("category_id", "not_null", "category_id IS NULL"), ("name", "not_null", "name IS NULL"),
                       ("name", "max_length", "length(name) > 120")],
        "products": [("product_id", "not_null", "product_id IS NULL"), ("name", "not_null", "name IS NULL"),
                     ("name", "max_length", "length(name) > 100")]
        + [(c, "not_null", f"{c} IS NULL") for c in
           ["description", "category_id", "price", "stock_quantity", "creation_date"]]
        + [("price", "decimal_range", "abs(price) >= 100000000")],
        "shop_orders": [(c, "not_null", f"{c} IS NULL") for c in
                        ["order_id", "user_id", "order_date", "total_amount", "status", "delivery_date"]]
        + [("status", "max_length", "length(status) > 20"), ("total_amount", "decimal_range", "abs(total_amount) >= 100000000")],
        "order_details": [(c, "not_null", f"{c} IS NULL") for c in
                          ["order_detail_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price"]]
        + [("price_per_unit", "decimal_range", "abs(price_per_unit) >= 100000000"),
           ("total_price", "decimal_range", "abs(total_price) >= 100000000")],
    }
    parts = []
    for table, rs in rules.items():
        for col, rule, cond in rs:
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
                f"count(*) AS violations FROM {table} WHERE {cond} HAVING count(*) > 0"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_VIOLATIONS_SQL = _violation_sql()

ORDER_TOTAL_MISMATCHES_SQL = """
WITH t AS (SELECT order_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS line_total
           FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id)
SELECT o.order_id, o.total_amount, t.line_total, CAST(o.total_amount - t.line_total AS DECIMAL(21,2)) AS difference
FROM shop_orders o JOIN t ON o.order_id = t.order_id
WHERE o.total_amount IS DISTINCT FROM t.line_total
"""

LINE_PRICE_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT l.order_detail_id, l.product_id, l.quantity, l.price_per_unit, p.price AS current_price, l.total_price,
         coalesce(p.price IS NOT NULL AND p.price IS DISTINCT FROM l.price_per_unit, false) AS price_changed,
         (l.total_price IS DISTINCT FROM l.price_per_unit * l.quantity) AS total_wrong
  FROM (SELECT DISTINCT * FROM order_details) l JOIN products p ON l.product_id = p.product_id
) WHERE price_changed OR total_wrong
"""

DELIVERY_DATE_VIOLATIONS_SQL = """
SELECT order_id, status, order_date, delivery_date,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE)) AS INTEGER) AS days_after
FROM shop_orders
WHERE NOT coalesce(CASE WHEN status IS NOT DISTINCT FROM 'Completed'
        THEN date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE)) BETWEEN 3 AND 6
        ELSE date_diff('day', DATE '2025-01-02', CAST(delivery_date AS DATE)) BETWEEN 6 AND 8 END, false)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, name, category_id, stock_quantity FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_details l WHERE l.product_id = p.product_id)
"""

INACTIVE_USERS_SQL = """
SELECT user_id, first_name, last_name, registration_date FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.user_id)
"""

PRODUCT_SELL_THROUGH_SQL = """
WITH s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM (SELECT DISTINCT * FROM order_details) GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, coalesce(s.units, 0) AS units_sold,
       CASE WHEN coalesce(s.units, 0) + p.stock_quantity = 0 THEN NULL
            ELSE coalesce(s.units, 0) / (coalesce(s.units, 0) + p.stock_quantity) END AS sell_through
FROM products p LEFT JOIN s ON p.product_id = s.product_id
"""


def _quarantine_sql() -> str:
    not_null = {
        "shop_users": ["user_id"],
        "categories": ["category_id", "name"],
        "products": ["product_id", "name", "description", "category_id", "price", "stock_quantity", "creation_date"],
        "shop_orders": ["order_id", "user_id", "order_date", "total_amount", "status", "delivery_date"],
        "order_details": ["order_detail_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price"],
    }
    lengths = {
        "shop_users": [("first_name", 50), ("last_name", 50), ("email", 60), ("phone", 14), ("loyalty_status", 10)],
        "categories": [("name", 120)],
        "products": [("name", 100)],
        "shop_orders": [("status", 20)],
        "order_details": [],
    }
    parents = {
        "products": [("category_id", "categories", "category_id")],
        "shop_orders": [("user_id", "shop_users", "user_id")],
        "order_details": [("order_id", "shop_orders", "order_id"), ("product_id", "products", "product_id")],
    }
    keys = dict(PRIMARY_KEYS)
    parts = []
    for table in SOURCE_TABLES:
        key = keys[table]
        rules = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in not_null[table]]
        rules += [f"CASE WHEN length({c}) > {n} THEN 'max_length:{c}' END" for c, n in lengths[table]]
        rules += [
            f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) THEN 'orphan:{c}' END"
            for c, p, pk in parents.get(table, [])
        ]
        rules.append(
            f"CASE WHEN {key} IN (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1) THEN 'duplicate_key' END"
        )
        parts.append(
            f"SELECT DISTINCT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, rule FROM "
            f"(SELECT {key}, unnest([{', '.join(rules)}]) AS rule FROM (SELECT DISTINCT * FROM {table})) WHERE rule IS NOT NULL"
        )
    return "\nUNION ALL ".join(parts)


QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()
