"""Keys and constraints that the source database enforces and Parquet does not.

Each check returns the violations as rows instead of rejecting a write, so
that a nightly run can report them and carry on.  All checks run on the
tables as stored (read without casting to the declared types).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_SCHEMAS, max_length

MONEY_LIMIT = 10**8  # decimal(10,2) holds absolute values below 10^8


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that occur in more than one row, and NULL keys, with counts."""
    return (
        df.groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit(table_name).alias("table_name"), "key_value", "row_count")
    )


def orphan_rows(child: DataFrame, child_key: str, fk: str, parent: DataFrame, pk: str, edge: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key.

    Identical repeated child rows give one row.
    """
    parent_keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull())
    return (
        child.select(F.col(child_key).cast("bigint").alias("child_key"), F.col(fk).cast("bigint").alias("missing_id"))
        .filter(F.col("missing_id").isNotNull())
        .join(parent_keys, F.col("missing_id") == F.col("_pk"), "left_anti")
        .distinct()
        .select(F.lit(edge).alias("edge"), "child_key", "missing_id")
    )


def all_orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        orphan_rows(tables[child], PRIMARY_KEYS[child], fk, tables[parent], pk, f"{child}.{fk}")
        for child, fk, parent, pk in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def _rule_checks(df: DataFrame, schema: T.StructType) -> list[tuple[str, str, Column]]:
    """(column, rule, violated?) for every declared rule of a table."""
    present = set(df.columns)
    checks = []
    for f in schema.fields:
        if f.name not in present:
            continue
        c = F.col(f.name)
        if not f.nullable:
            checks.append((f.name, "not_null", c.isNull()))
        limit = max_length(f)
        if limit is not None:
            checks.append((f.name, "max_length", c.isNotNull() & (F.length(c) > limit)))
        if isinstance(f.dataType, T.DecimalType):
            wide = c.try_cast(T.DecimalType(38, 2))  # null for numbers that are wider still
            checks.append((f.name, "decimal_range", c.isNotNull() & F.coalesce(F.abs(wide) >= F.lit(MONEY_LIMIT), F.lit(True))))
    return checks


def column_violations(df: DataFrame, table_name: str, schema: T.StructType | None = None) -> DataFrame:
    """Per column and rule, the number of stored rows the database would reject.

    One aggregation pass over the table computes every counter; the result
    is unpivoted to one row per (column, rule) with at least one violation.
    """
    schema = schema or TABLE_SCHEMAS[table_name]
    checks = _rule_checks(df, schema)
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, violations bigint")
    counters = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = counters.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
                    for i, (col, rule, _) in enumerate(checks)
                ]
            )
        ).alias("v")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"), "v.column_name", "v.rule", F.col("v.violations").cast("bigint").alias("violations")
    ).filter(F.col("violations") > 0)


def flag_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every distinct stored row of each table with ``_rules``, the rules it breaks.

    Rules per row: ``not_null:COL``, ``max_length:COL``, ``orphan:COL`` for
    the four foreign keys (checked against the stored parent tables) and
    ``duplicate_key`` when the row's key occurs in rows that are not all
    identical.  Identical repeats collapse to one row.
    """
    flagged_tables = {}
    for table, df in tables.items():
        key = PRIMARY_KEYS[table]
        distinct_rows = df.distinct()
        rules = [
            F.when(cond, F.lit(f"{rule}:{col}")) for col, rule, cond in _rule_checks(df, TABLE_SCHEMAS[table]) if rule != "decimal_range"
        ]
        conflicting = (
            distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter((F.col("_n") > 1) & F.col(key).isNotNull())
            .select(key, F.lit(True).alias("_dup"))
        )
        flagged = distinct_rows.join(conflicting, key, "left")
        rules.append(F.when(F.col("_dup"), F.lit("duplicate_key")))
        for child, fk, parent, pk in FOREIGN_KEYS:
            if child != table:
                continue
            parent_keys = tables[parent].select(F.col(pk).alias(f"_p_{fk}")).filter(F.col(f"_p_{fk}").isNotNull()).distinct()
            flagged = flagged.join(parent_keys, F.col(fk) == F.col(f"_p_{fk}"), "left")
            rules.append(F.when(F.col(fk).isNotNull() & F.col(f"_p_{fk}").isNull(), F.lit(f"orphan:{fk}")))
        flagged_tables[table] = flagged.select(*df.columns, F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("_rules"))
    return flagged_tables


def broken_rules(table: str, flagged: DataFrame) -> DataFrame:
    """(table_name, key_value, rule), one row per key and broken rule."""
    return (
        flagged.filter(F.size("_rules") > 0)
        .select(
            F.lit(table).alias("table_name"),
            F.col(PRIMARY_KEYS[table]).cast("bigint").alias("key_value"),
            F.explode("_rules").alias("rule"),
        )
        .distinct()
    )


def quarantine(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split every table into clean distinct rows and the rules its bad rows break.

    Returns ({table: clean distinct rows}, rows of (table_name, key_value, rule)).
    Clean and quarantined rows together cover every distinct stored row.
    """
    flagged = flag_rows(tables)
    clean = {t: df.filter(F.size("_rules") == 0).drop("_rules") for t, df in flagged.items()}
    bad = reduce(DataFrame.unionByName, [broken_rules(t, df) for t, df in flagged.items()])
    return clean, bad
