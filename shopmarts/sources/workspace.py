"""Shared folders for intermediate tables and job outputs.

Intermediate results and run outputs go below the folder the session names
in ``spark.checkpoint.dir``: every executor can reach it and it survives the
loss of any one machine.  There is no machine-local fallback: a session that
names no folder gets an error, unless the caller chose one with
:func:`use_shared_dir` (as tests and notebooks do).

Every intermediate table is deleted when the session's JVM ends; loops and
stream batches that know when a table has had its last reader drop it
earlier with :func:`discard`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_chosen: str | None = None


def use_shared_dir(path: str) -> None:
    """The folder for sessions whose settings name none."""
    global _chosen
    _chosen = path


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or _chosen
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/shopmarts-runs/{job}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a parquet table in the shared folder and read it back.

    Used where one intermediate feeds several outputs (read once, use many)
    and inside iterative jobs, so that a lost executor recomputes from the
    written table instead of from the first step.  A columnar table is
    cheaper to write and read than a row-serialized RDD checkpoint.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shopmarts-work/{uuid.uuid4().hex}"
    schema = df.schema
    df.write.parquet(path)
    fs, hadoop_path = _file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    table = spark.read.schema(schema).parquet(path)
    table._work_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by :func:`cut_lineage` once nothing will read them again.

    Only the very DataFrames that ``cut_lineage`` returned are accepted, so
    no other folder can be deleted.
    """
    for table in tables:
        fs, hadoop_path = _file_system(table.sparkSession, table._work_path)
        fs.delete(hadoop_path, True)
