"""Previous-row lookups over per-key sequences that stay balanced under skew.

``lag() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to
one task; a wholesale account with a third of all orders would then sort a
third of the table in a single task.  Here rows are range partitioned on
(key, order...) instead, so a hot key spans several partitions of bounded
size.  Within a partition the previous row comes from a window over the
partition's rows; the first row of each partition takes the last row of the
partition before it, from a table of one row per partition (its size is
bounded by the partition count, so it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.sources.workspace import cut_lineage


def with_previous(
    df: DataFrame, key: str, order_by: list[str], carry: list[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: the value of the row
    before in the same ``key`` sequence (sorted by ``order_by``, which must
    make rows unique within a key), NULL for a key's first row."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order_by]
    positioned = cut_lineage(
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "*",
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"),
        )
    )
    w = Window.partitionBy("_part").orderBy("_pos")
    within = positioned.select(
        "*",
        F.lag(key).over(w).alias("_prev_key"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in carry],
    )
    # The last row of every non-empty partition, handed to the next
    # non-empty partition.  One row per partition: bounded, broadcast.
    tails = (
        positioned.groupBy("_part")
        .agg(F.max_by(F.struct(key, *carry), F.col("_pos")).alias("_last"))
        .select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_tail"))
    )
    joined = within.join(F.broadcast(tails), "_part", "left")
    first_in_part = F.col("_pos") == 0
    prev_key = F.when(first_in_part, F.col(f"_tail.{key}")).otherwise(F.col("_prev_key"))
    same_key = prev_key.isNotNull() & (prev_key == F.col(key))
    out = [F.col(c) for c in df.columns]
    for c in carry:
        prev = F.when(first_in_part, F.col(f"_tail.{c}")).otherwise(F.col(f"_prev_{c}"))
        out.append(F.when(same_key, prev).alias(f"prev_{c}"))
    return joined.select(*out)


def running_before(
    df: DataFrame, key: str, order_by: list[str], value: str, name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``key``.

    As in :func:`with_previous`, a hot key spans several partitions; what its
    earlier partitions add up to is kept for such keys only, at most one
    row per partition.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order_by]
    placed = cut_lineage(df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy("_part", key)
        .agg(F.sum(value).alias("_sum"))
        .select("_part", F.col(key).alias("_key"), F.sum("_sum").over(earlier).alias("_carried"))
        .filter("_carried is not null")
    )
    within = Window.partitionBy("_part", key).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = summed.join(F.broadcast(carried.withColumnRenamed("_part", "_p")), (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(*df.columns, (F.col("_within") + F.coalesce("_carried", F.lit(0))).alias(name))
