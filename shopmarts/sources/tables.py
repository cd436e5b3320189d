"""Reading the shop's tables from a store with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.schemas import SOURCE_TABLES, TABLE_SCHEMAS
from shopmarts.sources.store import Store, parquet_store, read_table


def as_store(source: Store | str) -> Store:
    """A folder path stands for a parquet store rooted there."""
    return source if isinstance(source, Store) else parquet_store(source)


def load(spark: SparkSession, source: Store | str, table: str) -> DataFrame:
    """One shop table, read with its declared schema."""
    return read_table(spark, as_store(source), table, TABLE_SCHEMAS.get(table))


def load_all(spark: SparkSession, source: Store | str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {t: load(spark, source, t) for t in tables}
