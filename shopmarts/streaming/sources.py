"""Streaming reads of the shop's tables as files land in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopmarts.schemas import TABLE_SCHEMAS, as_nullable
from shopmarts.sources.store import Store
from shopmarts.sources.tables import as_store


def table_stream(
    spark: SparkSession, source: Store | str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of ``table`` in a parquet store.

    New files of the table (a folder of parquet files, or a single
    ``{table}.parquet`` file beside other tables) are picked up as they
    land.  The declared schema is always given: streams never infer one.
    """
    store = as_store(source)
    if store.kind != "parquet":
        raise ValueError("streams read parquet stores")
    reader = spark.readStream.schema(as_nullable(TABLE_SCHEMAS[table]))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = store.table_path(table)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
