"""Load-time jobs: replicate, append, deduplicate, price, reconcile, prune.

Jobs that change rows write their result to a new location (never over the
tables they read) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import lines as L
from shopmarts.operators.cascade import cascade_delete
from shopmarts.operators.keys import assign_keys
from shopmarts.operators.orders import conform, derive_delivery_date, truncate_to_day
from shopmarts.plans.concurrency import run_all
from shopmarts.plans.marts import DEFAULT_AS_OF, REFRESH_MARTS_SQL, refresh_marts, target_store
from shopmarts.schemas import ORDER_DETAILS, ORDERS, PRODUCTS, SOURCE_TABLES, TABLE_SCHEMAS, USERS
from shopmarts.sources.store import append_table, overwrite_table, read_table, same_table
from shopmarts.sources.tables import as_store, load


def replace_elsewhere(rows: DataFrame, source, target, table: str) -> None:
    """Write a changed table to the target; refuse when that is the table it was read from."""
    src, dst = as_store(source), as_store(target)
    if same_table(src, dst, table):
        raise ValueError(f"refusing to overwrite {src.describe(table)}: the job reads from it")
    overwrite_table(rows, dst, table)


# ---------------------------------------------------------------- replication


def replicate_table(spark: SparkSession, source, target, table: str) -> int:
    """Copy one table whole, unchanged, replacing the target's copy.

    An identical source and target is rejected before anything is written.
    Returns the number of rows read back from the target.
    """
    src, dst = as_store(source), as_store(target)
    if same_table(src, dst, table):
        raise ValueError(f"source and target of {table} are the same table: {src.describe(table)}")
    overwrite_table(read_table(spark, src, table, TABLE_SCHEMAS.get(table)), dst, table)
    return read_table(spark, dst, table, TABLE_SCHEMAS.get(table)).count()


def replicate_tables(spark: SparkSession, source, target, tables=SOURCE_TABLES) -> DataFrame:
    """Copy each table independently; (table_name, row_count) read back."""
    src, dst = as_store(source), as_store(target)
    for table in tables:
        if same_table(src, dst, table):
            raise ValueError(f"source and target of {table} are the same table")
    counts = run_all([lambda t=t: (t, replicate_table(spark, src, dst, t)) for t in tables])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_replicate_table(spark: SparkSession, source, target=None, table: str = "shop_orders") -> DataFrame:
    """Copy one table (by default shop_orders) and return the copy read back."""
    dst = target_store(spark, target, "replica")
    replicate_table(spark, source, dst, table)
    return read_table(spark, dst, table, TABLE_SCHEMAS.get(table))


def run_replicate_shop_tables(spark: SparkSession, source, target=None) -> DataFrame:
    """Copy the five shop tables; rows copied per table."""
    return replicate_tables(spark, source, target_store(spark, target, "replica"))


def run_daily_refresh(spark: SparkSession, source, target=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Nightly run: copy the five tables, then rebuild the marts from the copies.

    Every write replaces its table whole, so a run restarted after a stop
    ends with the same nine tables as an uninterrupted one.
    """
    dst = target_store(spark, target, "daily")
    copies = replicate_tables(spark, source, dst)
    built = refresh_marts(spark, dst, dst, as_of)
    return copies.unionByName(built)


def run_append_rows(spark: SparkSession, source, target=None) -> DataFrame:
    """Append all users to a new table, then again those registered before
    2022-07-01; the table read back."""
    dst = target_store(spark, target, "append")
    users = load(spark, source, "shop_users")
    append_table(users, dst, "shop_users")
    early = users.filter(F.col("registration_date") < F.lit("2022-07-01").cast("timestamp_ntz"))
    append_table(early, dst, "shop_users")
    return read_table(spark, dst, "shop_users", USERS)


# ------------------------------------------------------------ lines and totals


def run_dedupe_order_lines(spark: SparkSession, source, target=None) -> DataFrame:
    """Write the order lines with repeats collapsed to one row per line id."""
    dst = target_store(spark, target, "dedupe")
    replace_elsewhere(L.dedupe_lines(load(spark, source, "order_details")), source, dst, "order_details")
    return read_table(spark, dst, "order_details", ORDER_DETAILS)


def run_order_totals(spark: SparkSession, source) -> DataFrame:
    """Line count and summed line totals per order that has lines."""
    return L.order_totals(load(spark, source, "order_details"))


def run_price_order_lines(spark: SparkSession, source, target=None) -> DataFrame:
    """Price every line from its product; fail without writing when a
    line's product or price is missing."""
    lines = load(spark, source, "order_details")
    products = load(spark, source, "products")
    priced_products = products.filter(F.col("price").isNotNull()).select("product_id")
    missing = lines.select("order_detail_id", "product_id").join(priced_products, "product_id", "left_anti")
    first = missing.limit(1).collect()
    if first:
        raise ValueError(
            f"order line {first[0]['order_detail_id']} has no priced product {first[0]['product_id']}; nothing written"
        )
    dst = target_store(spark, target, "priced")
    replace_elsewhere(L.price_lines(lines, products), source, dst, "order_details")
    return read_table(spark, dst, "order_details", ORDER_DETAILS)


def run_reconcile_order_totals(spark: SparkSession, source, target=None) -> DataFrame:
    """Orders with their totals set to the sum of their lines, written anew."""
    dst = target_store(spark, target, "reconciled")
    out = L.reconcile_order_totals(load(spark, source, "shop_orders"), load(spark, source, "order_details"))
    replace_elsewhere(out, source, dst, "shop_orders")
    return read_table(spark, dst, "shop_orders", ORDERS)


def run_drop_empty_orders(spark: SparkSession, source, target=None) -> DataFrame:
    """Delete orders whose stored total is 0.00 with their lines; kept orders."""
    dst = target_store(spark, target, "pruned")
    orders, lines = L.drop_empty_orders(load(spark, source, "shop_orders"), load(spark, source, "order_details"))
    replace_elsewhere(orders, source, dst, "shop_orders")
    replace_elsewhere(lines, source, dst, "order_details")
    return read_table(spark, dst, "shop_orders", ORDERS)


def run_settle_orders(spark: SparkSession, source, target=None) -> DataFrame:
    """Reconcile totals, then delete orders left at zero; remaining orders."""
    dst = target_store(spark, target, "settled")
    orders, lines = L.settle_orders(load(spark, source, "shop_orders"), load(spark, source, "order_details"))
    replace_elsewhere(orders, source, dst, "shop_orders")
    replace_elsewhere(lines, source, dst, "order_details")
    return read_table(spark, dst, "shop_orders", ORDERS)


def run_derive_delivery_dates(spark: SparkSession, source, as_of=DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Each order's delivery date recomputed from its status."""
    orders = load(spark, source, "shop_orders")
    return derive_delivery_date(orders, as_of, seed).select("order_id", "status", "order_date", "delivery_date")


def run_truncate_to_day(spark: SparkSession, source) -> DataFrame:
    """Orders with order_date and delivery_date moved to midnight."""
    return truncate_to_day(load(spark, source, "shop_orders"), ["order_date", "delivery_date"])


def run_conform_to_schema(spark: SparkSession, source) -> DataFrame:
    """Products as stored, brought to the declared columns, order and types."""
    raw = read_table(spark, as_store(source), "products")
    return conform(raw, PRODUCTS)


def run_cascade_delete(spark: SparkSession, source, target=None, user_ids=(2,), category_ids=(1,)) -> DataFrame:
    """Delete users and categories with their dependants; rows and key sums left."""
    dst = target_store(spark, target, "cascade")
    tables = {t: load(spark, source, t) for t in SOURCE_TABLES}
    left = cascade_delete(tables, list(user_ids), list(category_ids))

    def write(table: str, df: DataFrame):
        def task() -> DataFrame:
            overwrite_table(df, dst, table)
            key = df.columns[0]
            return read_table(spark, dst, table).agg(
                F.count(F.lit(1)).alias("rows_left"),
                F.sum(F.col(key).cast("decimal(38,0)")).cast("decimal(38,0)").alias("key_sum"),
            ).select(F.lit(table).alias("table_name"), "rows_left", "key_sum")

        return task

    out = run_all([write(t, df) for t, df in left.items()])
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def run_assign_keys(spark: SparkSession, source, start: int = 1) -> DataFrame:
    """New consecutive line ids in (order_id, order_detail_id) order."""
    lines = L.dedupe_lines(load(spark, source, "order_details").select("order_detail_id", "order_id"))
    return assign_keys(lines, "new_line_id", ["order_id", "order_detail_id"], start).select(
        "order_detail_id", "order_id", "new_line_id"
    )


# Reference SQL (DuckDB) for the jobs above, over the source tables as views.
_ORDER_COLS = "order_id, user_id, order_date, total_amount, status, delivery_date"

ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS line_count, CAST(sum(total_price) AS DECIMAL(20,2)) AS order_total
FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id
"""

RECONCILE_ORDER_TOTALS_SQL = """
WITH t AS (SELECT order_id, sum(total_price) AS s FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id)
SELECT o.order_id, o.user_id, o.order_date,
       CAST(CASE WHEN t.s IS NOT NULL THEN t.s ELSE o.total_amount END AS DECIMAL(10,2)) AS total_amount,
       o.status, o.delivery_date
FROM shop_orders o LEFT JOIN t ON o.order_id = t.order_id
"""

DROP_EMPTY_ORDERS_SQL = f"SELECT {_ORDER_COLS} FROM shop_orders WHERE total_amount IS DISTINCT FROM 0"

SETTLE_ORDERS_SQL = (
    "SELECT * FROM (" + RECONCILE_ORDER_TOTALS_SQL + ") WHERE total_amount IS DISTINCT FROM 0"
)

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_details"

TRUNCATE_TO_DAY_SQL = """
SELECT order_id, user_id, CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS order_date, total_amount, status,
       CAST(CAST(delivery_date AS DATE) AS TIMESTAMP) AS delivery_date
FROM shop_orders
"""

CONFORM_TO_SCHEMA_SQL = """
SELECT CAST(product_id AS BIGINT) AS product_id, name, description, CAST(category_id AS BIGINT) AS category_id,
       CAST(price AS DECIMAL(10,2)) AS price, CAST(stock_quantity AS INTEGER) AS stock_quantity, creation_date
FROM products
"""

REPLICATE_TABLE_SQL = f"SELECT {_ORDER_COLS} FROM shop_orders"

REPLICATE_SHOP_TABLES_SQL = """
SELECT 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_details', count(*) FROM order_details
"""

APPEND_ROWS_SQL = """
SELECT * FROM shop_users
UNION ALL SELECT * FROM shop_users WHERE registration_date < TIMESTAMP '2022-07-01'
"""

CASCADE_DELETE_SQL = """
WITH u AS (SELECT * FROM shop_users WHERE user_id IS NULL OR user_id <> 2),
c AS (SELECT * FROM categories WHERE category_id IS NULL OR category_id <> 1),
p AS (SELECT * FROM products WHERE category_id IS NULL OR category_id <> 1),
o AS (SELECT * FROM shop_orders WHERE user_id IS NULL OR user_id <> 2),
l AS (SELECT * FROM order_details
      WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE user_id = 2)
        AND product_id NOT IN (SELECT product_id FROM products WHERE category_id = 1))
SELECT 'shop_users' AS table_name, count(*) AS rows_left, CAST(sum(user_id) AS DECIMAL(38,0)) AS key_sum FROM u
UNION ALL SELECT 'categories', count(*), CAST(sum(category_id) AS DECIMAL(38,0)) FROM c
UNION ALL SELECT 'products', count(*), CAST(sum(product_id) AS DECIMAL(38,0)) FROM p
UNION ALL SELECT 'shop_orders', count(*), CAST(sum(order_id) AS DECIMAL(38,0)) FROM o
UNION ALL SELECT 'order_details', count(*), CAST(sum(order_detail_id) AS DECIMAL(38,0)) FROM l
"""

ASSIGN_KEYS_SQL = """
SELECT order_detail_id, order_id, row_number() OVER (ORDER BY order_id, order_detail_id) AS new_line_id
FROM (SELECT DISTINCT order_detail_id, order_id FROM order_details)
"""


# ------------------------------------------- single operators over the stores


def run_orders_with_users(spark: SparkSession, source) -> DataFrame:
    """Each order with its customer's columns (inner join on user_id)."""
    from shopmarts.operators.marts import orders_with_users

    return orders_with_users(load(spark, source, "shop_orders"), load(spark, source, "shop_users"))


def run_lines_with_products(spark: SparkSession, source) -> DataFrame:
    """Each order line with its product's columns (inner join on product_id)."""
    from shopmarts.operators.marts import lines_with_products

    products = load(spark, source, "products").withColumnRenamed("name", "product_name")
    return lines_with_products(load(spark, source, "order_details"), products)


def run_keep_known_categories(spark: SparkSession, source) -> DataFrame:
    """Per-category line totals kept only for categories that exist."""
    from shopmarts.operators.marts import category_stats

    return category_stats(load(spark, source, "order_details"), load(spark, source, "products"), load(spark, source, "categories"))


def run_read_table(spark: SparkSession, source, table: str = "shop_orders") -> DataFrame:
    """A whole table read with its declared schema."""
    return load(spark, source, table)


def run_overwrite_table(spark: SparkSession, source, target=None, table: str = "shop_users") -> DataFrame:
    """Replace a target table twice with the source rows; the table read back
    holds exactly one copy."""
    dst = target_store(spark, target, "overwrite")
    rows = load(spark, source, table)
    overwrite_table(rows, dst, table)
    overwrite_table(rows, dst, table)
    return read_table(spark, dst, table, TABLE_SCHEMAS[table])


def run_write_snapshot(spark: SparkSession, source, target=None) -> DataFrame:
    """Write the order mart for two dates, rewrite the second, and read both
    back with their snapshot_date."""
    from shopmarts.operators.marts import order_stats
    from shopmarts.sources.store import read_snapshots, write_snapshot

    dst = target_store(spark, target, "snapshots")
    mart = order_stats(load(spark, source, "shop_orders"))
    write_snapshot(mart, dst, "dm_order_stats", "2025-01-01")
    write_snapshot(mart.limit(0), dst, "dm_order_stats", "2025-01-02")
    write_snapshot(mart, dst, "dm_order_stats", "2025-01-02")
    return read_snapshots(spark, dst, "dm_order_stats").select(
        "snapshot_date", "status", "order_count", "total_sum"
    )


ORDERS_WITH_USERS_SQL = """
SELECT o.user_id, o.order_id, o.order_date, o.total_amount, o.status, o.delivery_date,
       u.first_name, u.last_name, u.email, u.phone, u.registration_date, u.loyalty_status
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
"""

LINES_WITH_PRODUCTS_SQL = """
SELECT l.product_id, l.order_detail_id, l.order_id, l.quantity, l.price_per_unit, l.total_price,
       p.name AS product_name, p.description, p.category_id, p.price, p.stock_quantity, p.creation_date
FROM order_details l JOIN products p ON l.product_id = p.product_id
"""

READ_TABLE_SQL = "SELECT order_id, user_id, order_date, total_amount, status, delivery_date FROM shop_orders"

OVERWRITE_TABLE_SQL = "SELECT * FROM shop_users"

WRITE_SNAPSHOT_SQL = """
SELECT d.snapshot_date, s.status, count(*) AS order_count, CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS total_sum
FROM shop_orders s, (VALUES (DATE '2025-01-01'), (DATE '2025-01-02')) d(snapshot_date)
GROUP BY d.snapshot_date, s.status
"""

DAILY_REFRESH_SQL = REPLICATE_SHOP_TABLES_SQL + " UNION ALL " + REFRESH_MARTS_SQL
