"""Idempotent micro-batch sinks for parquet targets.

A micro-batch that fails is replayed with the same id and the same rows
after a restart, so every sink here gives the same table whether a batch
ran once or several times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopmarts.sources.buckets import BUCKET, bucket_of, finish_replacement, replace_buckets
from shopmarts.sources.workspace import cut_lineage, discard


def replace_all(batch: DataFrame, path: str) -> None:
    """Overwrite the target with the batch (for complete-mode results, where
    every batch carries the whole current answer)."""
    batch.write.mode("overwrite").parquet(path)


def _existing(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest(rows: DataFrame, key: list[str], newest: list[str]) -> DataFrame:
    values = [*newest, *[c for c in rows.columns if c not in (*newest, *key)]]
    return rows.groupBy(*key).agg(F.max(F.struct(*values)).alias("_row")).select(*key, "_row.*").select(*rows.columns)


def merge_by_key(batch: DataFrame, path: str, key: list[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int = 64) -> None:
    """Merge ``batch`` into a keyed parquet table in place.

    The table lies in ``buckets`` hash buckets of the key.  Only the buckets
    that the batch touches are read and replaced; ``merge`` makes their new
    rows from the stored ones (none at first) and the batch's, both with
    their bucket.  A stop at any moment loses nothing: what it interrupted is
    finished first, and then the batch is replayed.
    """
    spark, log = batch.sparkSession, f"{path}_pending"
    finish_replacement(spark, log)
    # The batch feeds several actions below; materializing it once keeps the
    # stateful operators behind it from running twice.
    updates = cut_lineage(batch.withColumn(BUCKET, bucket_of(key, buckets)))
    # At most ``buckets`` small integers reach the driver.
    touched = [r[0] for r in updates.select(BUCKET).distinct().collect()]
    if touched:
        current = _existing(spark, path)
        stored = None if current is None else current.filter(F.col(BUCKET).isin(touched))
        replace_buckets(spark, log, {path: (merge(stored, updates), touched)})
    discard(updates)


def upsert_by_key(batch: DataFrame, path: str, key: list[str], buckets: int = 64, newest: list[str] | None = None) -> None:
    """Upsert the rows of ``batch`` into a keyed table (see :func:`merge_by_key`).

    The batch's row wins.  Its rows carry full new values, so replaying a
    batch is harmless.  With ``newest``, rows of one key compete instead, in
    the batch and with the table: the one with the greatest values in those
    columns stays, so late and repeated rows never replace a later one.
    """

    def merge(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
        if stored is None:
            return updates
        if newest:
            return _latest(stored.unionByName(updates), [*key, BUCKET], newest)
        return stored.join(updates.select(*key), key, "left_anti").unionByName(updates)

    merge_by_key(_latest(batch, key, newest) if newest else batch, path, key, merge, buckets)


def read_keyed(spark, path: str) -> DataFrame:
    """A keyed table written by :func:`merge_by_key`, without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET)
