"""Parquet tables in hash buckets, single ones of which are replaced without loss.

A table lies in folders ``_bucket=0``, ``_bucket=1`` and so on, by a hash of
its key, so that a change rewrites only the buckets it touches.  Spark deletes
a replaced folder before it moves the new files in; a stop in between would
lose the bucket's rows.  New buckets are therefore written beside the tables
first, with a plan of what they replace.  As long as a plan exists, the
replacement can be made again, and :func:`finish_replacement` does so before
anything else reads the tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKET = "_bucket"
PLAN = "step int, path string, bucket int, filled boolean"


def bucket_of(key: Iterable[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias(BUCKET)


def write_buckets(rows: DataFrame, path: str, key: Iterable[str], buckets: int) -> None:
    """Replace a whole table by ``rows``, laid out in buckets of ``key``."""
    rows.select("*", bucket_of(key, buckets)).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def replace_buckets(spark: SparkSession, log: str, changes: Mapping[str, tuple[DataFrame, Iterable[int]]]) -> None:
    """Replace buckets of one or several tables, all or none of them.

    ``changes`` maps a table's path to its new rows, with their ``BUCKET``, and
    the buckets they replace; a bucket without new rows becomes empty.
    ``log`` is the folder that keeps rows and plan until all is done.
    """
    plan = []
    for step, (path, (rows, touched)) in enumerate(changes.items()):
        rows.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{log}/{step}")
        new = _existing(spark, f"{log}/{step}")
        filled = set() if new is None else {r[0] for r in new.select(BUCKET).distinct().collect()}
        plan += [(step, path, bucket, bucket in filled) for bucket in sorted(touched)]
    _write_plan(spark, log, plan)
    finish_replacement(spark, log)


def _write_plan(spark: SparkSession, log: str, plan: list[tuple]) -> None:
    # One file, which appears whole or not at all.
    spark.createDataFrame(plan, PLAN).coalesce(1).write.mode("overwrite").parquet(f"{log}/plan")


def finish_replacement(spark: SparkSession, log: str) -> None:
    """Carry out the plan in ``log``, if there is one; repeating it changes nothing."""
    written = _existing(spark, f"{log}/plan")
    plan = [] if written is None else written.collect()
    for step, path in sorted({(r["step"], r["path"]) for r in plan}):
        mine = [r for r in plan if r["step"] == step]
        if any(r["filled"] for r in mine):
            new = spark.read.parquet(f"{log}/{step}").repartition(BUCKET)
            new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
        for r in mine:
            if not r["filled"]:
                empty = spark.read.parquet(path).drop(BUCKET).limit(0)
                empty.write.mode("overwrite").parquet(f"{path}/{BUCKET}={r['bucket']}")
    if plan:
        _write_plan(spark, log, [])
