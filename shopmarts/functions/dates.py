"""Date helpers on ``timestamp_ntz`` columns (no time zone is ever applied)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def midnight(col: Column | str) -> Column:
    """The same calendar day at 00:00, still a ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date").cast("timestamp_ntz")


def day_literal(value: date | datetime | str) -> Column:
    return F.lit(as_date(value))


def plus_days(ts: Column, days: Column) -> Column:
    """``ts`` plus a whole number of days, keeping the ``timestamp_ntz`` type."""
    return ts + F.make_dt_interval(days.cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier``'s day to ``later``'s day."""
    return F.datediff(later.cast("date"), earlier.cast("date"))
