"""Change data capture between the source orders and the target's copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.lines import ORDER_COLUMNS

VALUE_COLUMNS = sorted(c for c in ORDER_COLUMNS if c != "order_id")


def order_changes(source: DataFrame, replica: DataFrame, key: str = "order_id") -> DataFrame:
    """Every order inserted, updated or deleted since the replica was taken.

    The replica's identical repeats are collapsed first.  Values compare
    exactly (NULL equals NULL); ``columns_changed`` lists the differing
    columns of an update in alphabetical order.
    """
    s = source.select(key, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_in_s"))
    r = replica.distinct().select(key, *[F.col(c).alias(f"r_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_in_r"))
    both = s.join(r, key, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_in_r").isNull(), F.lit("insert"))
        .when(F.col("_in_s").isNull(), F.lit("delete"))
        .when(F.size(diffs) > 0, F.lit("update"))
    )
    empty = F.array().cast("array<string>")
    return (
        both.select(key, change.alias("change"), diffs.alias("_diffs"))
        .filter(F.col("change").isNotNull())
        .select(key, "change", F.when(F.col("change") == "update", F.col("_diffs")).otherwise(empty).alias("columns_changed"))
    )


def compare_with_replica(source: DataFrame, replica: DataFrame, key: str = "order_id") -> DataFrame:
    """Each order's state after an upsert, with its ``change``.

    One full outer join tells insert, update, delete, repeat (unchanged, but
    stored more than once) and same apart.  All columns are the source's;
    those of a deleted order are null but for its key.
    """
    values = [c for c in source.columns if c != key]
    new = source.select(key, F.struct(*values).alias("_new"))
    old = replica.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("_copies")).select(key, F.struct(*values).alias("_old"), "_copies")
    change = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "delete")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "update")
        .when(F.col("_copies") > 1, "repeat")
        .otherwise("same")
    )
    both = new.join(old, key, "full_outer").withColumn("change", change)
    return both.select(*[F.col(c) if c == key else F.col("_new")[c].alias(c) for c in source.columns], "change")
