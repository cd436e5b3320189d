"""Consecutive surrogate keys, as a load assigns serial ids, at any scale.

A global ``row_number()`` would run in a single task, and
``monotonically_increasing_id`` leaves gaps.  Instead rows are range
partitioned on the sort keys and sorted within each partition; each row's
position in its partition plus the number of rows in all earlier partitions
gives its rank.  The partitioned rows are checkpointed once so that the
counting pass and the numbering pass see the same partitions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.sources.workspace import cut_lineage


def spread_by_key(key: str, *tables: DataFrame, rows: int = 300_000) -> list[DataFrame]:
    """The tables, dealt out alike by ``key`` in parts of about ``rows`` rows of the largest.

    The number of parts grows with the tables, so the memory that one task
    needs for grouping, sorting and joining by that key does not.
    """
    parts = max(tables[0].sparkSession.sparkContext.defaultParallelism, *[ceil(t.count() / rows) for t in tables])
    return [t.repartition(parts, key) for t in tables]


def assign_keys(df: DataFrame, key: str, order_by: list[str], start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start, start+1, ... following the ascending order of ``order_by``.

    ``order_by`` must identify rows uniquely for the numbering to be
    deterministic.  The result does not depend on the partitioning.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    positioned = cut_lineage(
        ranged.select(
            "*",
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"),
        )
    )
    # One row per partition: how many rows precede it.  Its size is bounded
    # by the partition count, never by the data.
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    return positioned.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.lit(start).cast("bigint") + F.col("_before") + F.col("_pos")).alias(key),
    )
