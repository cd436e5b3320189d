"""Generation jobs: synthetic shop tables shaped like a store's tables.

The store's tables are read only for their column names and types; their
rows never affect the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import generate as G
from shopmarts.plans.concurrency import run_all
from shopmarts.plans.marts import DEFAULT_AS_OF, target_store
from shopmarts.schemas import SOURCE_TABLES, TABLE_SCHEMAS
from shopmarts.sources.store import overwrite_table, read_table
from shopmarts.sources.tables import load
from shopmarts.sources.workspace import cut_lineage


def _shaped_like(spark: SparkSession, source, table: str, df: DataFrame) -> DataFrame:
    schema = load(spark, source, table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_generate_users(spark: SparkSession, source, n: int = 100_000, seed: int = 42) -> DataFrame:
    return _shaped_like(spark, source, "shop_users", G.generate_users(spark, n, seed))


def run_generate_categories(spark: SparkSession, source, n_children: int = 60, seed: int = 42) -> DataFrame:
    return _shaped_like(spark, source, "categories", G.generate_categories(spark, n_children, seed))


def run_generate_products(
    spark: SparkSession, source, n: int = 20_000, n_categories: int = 70, seed: int = 42
) -> DataFrame:
    return _shaped_like(spark, source, "products", G.generate_products(spark, n, n_categories, seed))


def run_generate_orders(
    spark: SparkSession, source, n: int = 1_500_000, n_users: int = 100_000, as_of=DEFAULT_AS_OF, seed: int = 42
) -> DataFrame:
    return _shaped_like(spark, source, "shop_orders", G.generate_orders(spark, n, n_users, as_of, seed))


def run_generate_order_details(
    spark: SparkSession,
    source,
    n: int = 4_000_000,
    n_orders: int = 1_500_000,
    n_products: int = 20_000,
    n_categories: int = 70,
    seed: int = 42,
) -> DataFrame:
    products = G.generate_products(spark, n_products, n_categories, seed)
    lines = G.generate_order_details(spark, n, n_orders, products, seed, n_products=n_products)
    return _shaped_like(spark, source, "order_details", lines)


def run_generate_shop(
    spark: SparkSession,
    source,
    target=None,
    sizes: tuple[int, int, int, int, int] = (100_000, 60, 20_000, 1_500_000, 4_000_000),
    as_of=DEFAULT_AS_OF,
    seed: int = 42,
) -> DataFrame:
    """Generate and write five consistent tables; row counts read back.

    ``sizes`` = (users, child categories, products, orders, lines).
    """
    dst = target_store(spark, target, "generated_shop")
    tables = G.generate_shop(spark, *sizes, as_of=as_of, seed=seed, materialize=cut_lineage)

    def write(table: str):
        def task():
            overwrite_table(_shaped_like(spark, source, table, tables[table]), dst, table)
            return table, read_table(spark, dst, table, TABLE_SCHEMAS[table]).count()

        return task

    counts = run_all([write(t) for t in SOURCE_TABLES])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
