"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.workspace import cut_lineage, discard


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least"))
    hung = both.join(least, F.col("high") == F.col("_node")).filter(F.col("low") > F.col("high"))
    return hung.select(F.col("low").alias("high"), F.least("_least", "_node").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least"))
    moved = links.join(least, F.col("high") == F.col("_node")).filter(F.col("low") != F.col("_least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("_least").alias("low"))
        .unionByName(least.select(F.col("_node").alias("high"), F.col("_least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link, root being the smallest
    node of its component.

    ``links`` holds pairs (a, b) of one comparable type; direction, repeats
    and links to itself do not matter.  Alternating large and small stars
    turn each component into one star in a number of rounds that grows with
    the logarithm of its size.  A node with very many links is reduced
    map-side (a minimum per node) and joined, never gathered in a group.
    """
    state = cut_lineage(
        links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    before, now = None, state.agg(mark).first()[0]
    while now != before:
        stars = cut_lineage(_small_star(_large_star(state)))
        discard(state)
        state, before, now = stars, now, stars.agg(mark).first()[0]
    return state.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        state.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
