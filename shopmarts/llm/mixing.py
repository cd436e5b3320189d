"""Mixing sources to target weights by entropy balancing.

Every source gets a number of words to contribute.  Among all ways to repeat
or thin out its documents that reach this number, entropy balancing takes the
one closest (in relative entropy, every document counting alike) to using each
document once.  The convex dual of that problem has one multiplier per source.
Newton's method solves it, and a document's rate is the exponential of the
multiplier times its size, up to the most copies allowed: a source that has to
give more repeats its long documents first, one that has to give less keeps
its short ones.  Rates are then rounded to whole copies, at random by their
fractions, so that each source misses its target by less than one document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.operators.keys import assign_keys
from shopmarts.sources.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are dealt to so many slots; only one slot per source is ever sorted.
SLOTS = 4096
NEWTON_STEPS = 200
#: Files of tables with one row per source, which are small.
FILES = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per source: source, source_size.  Sources in
    ascending order (null last) weigh ``weights``, repeating, and share
    ``volume`` times all words.  A target stops at ``most`` times its
    source's size; the excess is shared by weight among the others until
    none is above its limit.
    """
    ranked = assign_keys(sizes.withColumn("_last", F.col("source").isNull()), "_rank", ["_last", "source"], start=0, num_partitions=FILES)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    weighed = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
    weighed = cut_lineage(weighed.coalesce(FILES))
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * volume
    level, full = 0.0, None
    while True:  # each pass fills more sources or is the last
        at_limit = F.col("weight") * level >= F.col("limit")
        count, taken, open_weight = weighed.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, F.col("limit"))), F.sum(F.when(~at_limit, F.col("weight")))
        ).first()
        if count == full or not open_weight:
            break
        full, level = count, (total - (taken or 0.0)) / open_weight
    return weighed.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def solve_multiplier(sizes: np.ndarray, counts: np.ndarray, target: float, most: float) -> float:
    """The multiplier t at which documents used exp(t * size) times, ``most`` times at most, reach ``target``.

    Newton's step sums the words reached (the dual's gradient) and how fast
    they grow with t (its curvature) over all documents, ``counts`` of each
    size.  A step out of the interval known to hold t is replaced by its middle.
    """
    words = sizes * counts
    low, high, t = -700.0 / sizes[sizes > 0].min(), math.log(most) / sizes[sizes > 0].min(), 0.0
    for _ in range(NEWTON_STEPS):
        rates = np.exp(np.minimum(t * sizes, math.log(most)))
        gap = float(words @ rates) - target
        if abs(gap) <= 1e-9 * max(target, 1.0):
            break
        low, high = (low, t) if gap > 0 else (t, high)
        slope = float((words * sizes) @ np.where(rates < most, rates, 0.0))
        step = t - gap / slope if slope > 0 else math.inf
        t = step if low < step < high else (low + high) / 2
    return t


def multipliers(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """(source, source_size, target, multiplier) per source.

    ``sizes`` counts the documents per source and size, so a source's table
    grows with the lengths of its texts, not with their number; all sources
    are solved in parallel.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        first, spoken = rows.iloc[:1], rows[rows["size"] > 0].sort_values("size")
        t = solve_multiplier(spoken["size"].to_numpy(float), spoken["n"].to_numpy(float), float(first["target"].iloc[0]), most) if len(spoken) else 0.0
        return first[["source", "source_size", "target"]].assign(multiplier=t)

    given = targets.withColumnRenamed("source", "_s")
    joined = sizes.join(given, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    source = sizes.schema["source"].dataType.simpleString()
    return joined.groupBy("source").applyInPandas(solve, f"source {source}, source_size double, target double, multiplier double")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide how many copies of each document the mixture takes.

    Returns a struct column ``row`` with all columns of ``docs``, and size
    (its words), source_size, target, rate and copies.  ``most`` must be a
    whole number for copies to keep to it.  Null texts have no words; a null
    source is a source of its own; documents without words are kept once.
    The rounding draws from a hash of the doc_id, so reruns agree.
    """
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id").alias("_hash"),
    )
    sizes = cut_lineage(sized.groupBy(F.col("_source").alias("source"), "size").agg(F.count(F.lit(1)).alias("n")))
    targets = source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, volume, most)
    solved = cut_lineage(multipliers(sizes, targets, most).coalesce(FILES))
    # A document gets its rate's whole part in copies, and one more if its draw
    # lies below the fraction.  The sum of such draws only comes near the target,
    # so documents are lined up by draw less fraction, in slots, and the extra
    # copies go to the first of them until the target is reached.
    rated = sized.join(solved, F.col("_source").eqNullSafe(F.col("source")))
    rate = F.when(F.col("size") > 0, F.least(F.lit(float(most)), F.exp(F.least(F.col("multiplier") * F.col("size"), F.lit(math.log(most)))))).otherwise(F.lit(1.0))
    rated = rated.withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9))
    draw = F.shiftrightunsigned("_hash", 11) / float(1 << 53)
    slot = F.floor((draw - (F.col("rate") - F.col("whole")) + 1) / 2 * SLOTS).cast("int")
    placed = rated.withColumn("_slot", F.when((F.col("size") > 0) & (F.col("whole") < most), F.least(slot, F.lit(SLOTS - 1))).otherwise(F.lit(SLOTS)))
    slots = cut_lineage(
        placed.groupBy(F.col("_source").alias("source"), F.col("_slot").alias("slot")).agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("sure"))
    )
    sure = slots.groupBy("source").agg(F.sum("sure").alias("_sure")).withColumnRenamed("source", "_s")
    extra = solved.join(sure, F.col("source").eqNullSafe(F.col("_s"))).select("source", (F.col("target") - F.col("_sure")).alias("extra"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = (
        slots.filter(F.col("slot") < SLOTS)
        .select("source", "slot", "words", before.alias("before"))
        .join(extra.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .filter((F.col("before") < F.col("extra")) & (F.col("before") + F.col("words") >= F.col("extra")))
        .select(F.col("source").alias("_r"), "slot", (F.col("extra") - F.col("before")).alias("rest"))
    )
    edge = F.coalesce("slot", F.when(F.col("extra") > 0, SLOTS).otherwise(-1)).alias("edge")
    plan = cut_lineage(extra.join(reached, F.col("source").eqNullSafe(F.col("_r")), "left").select(F.col("source").alias("_s"), edge, "rest").coalesce(FILES))
    dealt = placed.join(plan, F.col("_source").eqNullSafe(F.col("_s")))
    columns = ["row", "size", "source_size", "target", "rate"]
    apart = (F.col("_slot") != F.col("edge")) | (F.col("_slot") == SLOTS)
    more = (F.col("_slot") < F.col("edge")).cast("int")
    plain = dealt.filter(apart).select(*columns, (F.col("whole") + more).alias("copies"))
    running = F.sum("size").over(
        Window.partitionBy("_source").orderBy("_hash", "size", "row.doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last = dealt.filter(~apart).select(*columns, "whole", "rest", running.alias("_sum"))
    return plain.unionByName(last.select(*columns, (F.col("whole") + (F.col("_sum") - F.col("size") / 2 <= F.col("rest")).cast("int")).alias("copies")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixture itself: each document as many times as :func:`mix` takes it."""
    return mix(docs, weights, volume, most).filter("copies > 0").select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
