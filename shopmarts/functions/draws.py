"""Keyed pseudo-random draws.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster would draw other values.  A keyed draw hashes the seed, a
stream name (typically ``table.column``) and the row's key instead: the same
key always gets the same value, whatever the partitioning, and different
streams are independent.  Everything stays a JVM-side column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, stream: str, key: Column | str) -> Column:
    """A 64-bit hash of (seed, stream, key)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), F.lit(stream), key_col)


def uniform_int(seed: int, stream: str, key: Column | str, lo: int, hi: int) -> Column:
    """An integer uniform in [lo, hi], bounds inclusive."""
    span = hi - lo + 1
    return (F.lit(lo).cast("bigint") + F.pmod(draw(seed, stream, key), F.lit(span).cast("bigint"))).cast("bigint")


def uniform_unit(seed: int, stream: str, key: Column | str) -> Column:
    """A double uniform in [0, 1)."""
    return F.pmod(draw(seed, stream, key), F.lit(1 << 53).cast("bigint")).cast("double") / float(1 << 53)


def pick(seed: int, stream: str, key: Column | str, values: list[str]) -> Column:
    """One of ``values``, each equally likely."""
    idx = uniform_int(seed, stream, key, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
