"""Row-level fixes of orders and other tables on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions.casts import checked_cast
from shopmarts.functions.dates import day_literal, midnight, plus_days
from shopmarts.functions.draws import uniform_int


def delivery_date_rule(status: str = "status", order_date: str = "order_date", as_of=None, seed: int = 0, key: str = "order_id"):
    """The delivery date the shop promises for an order.

    Status exactly 'Completed': midnight of the order day plus 3 to 6 days.
    Any other status, NULL included: midnight of the run date plus 6 to 8
    days.  The number of days is a keyed draw on (seed, order_id), so reruns
    and any partitioning give the same dates.
    """
    completed = F.col(status).eqNullSafe(F.lit("Completed"))
    after_order = plus_days(midnight(order_date), uniform_int(seed, "orders.delivery_completed", key, 3, 6))
    after_run = plus_days(
        day_literal(as_of).cast("timestamp_ntz"), uniform_int(seed, "orders.delivery_open", key, 6, 8)
    )
    return F.when(completed, after_order).otherwise(after_run)


def derive_delivery_date(orders: DataFrame, as_of, seed: int) -> DataFrame:
    """Recompute delivery_date from status, order_date and the run date."""
    return orders.withColumn("delivery_date", delivery_date_rule(as_of=as_of, seed=seed))


def truncate_to_day(df: DataFrame, columns) -> DataFrame:
    """Replace the given timestamp columns by midnight of the same day."""
    cols = set(columns)
    return df.select(*[midnight(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring ``df`` to ``schema``: its columns, in its order, with its types.

    Money (decimal columns) is rounded half up to the declared scale; a
    declared nullable column missing from the input is added as NULL; extra
    columns are dropped.  Strings are not trimmed or cut.  A value that
    cannot be represented fails the job (ANSI casts).
    """
    present = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name not in present:
            if not f.nullable:
                raise ValueError(f"column {f.name} is required by the schema but missing")
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = F.round(checked_cast(c, T.DecimalType(38, max(f.dataType.scale, 10)), f.name), f.dataType.scale)
        elif isinstance(f.dataType, T.IntegralType) and isinstance(df.schema[f.name].dataType, T.FractionalType):
            c = F.when(c.isNull() | (c == F.floor(c)), c).otherwise(
                F.raise_error(F.concat(F.lit(f"{f.name} is no whole number: "), c.cast("string")))
            )
        out.append(checked_cast(c, f.dataType, f.name).alias(f.name))
    return df.select(*out)
