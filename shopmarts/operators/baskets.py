"""Rules of the form "who buys these products also buys that one"."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.workspace import cut_lineage, discard

SETS = "items array<bigint>, freq bigint"


def frequent_sets(bought: DataFrame, min_support: int) -> DataFrame:
    """(items, freq): the sets of products that ``min_support`` baskets or more hold.

    ``bought`` has one row per basket and product.  Sets grow by one product
    per round: two frequent sets of one basket that differ in their last
    product only make a longer one.  Sets that are too rare are dropped before
    they grow, so a large basket of rare products costs no more than its length.
    """
    sets = [bought.sparkSession.createDataFrame([], SETS)]
    held = cut_lineage(bought.select("basket", F.array("product_id").alias("items")))
    while True:
        frequent = cut_lineage(held.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_support))
        if frequent.isEmpty():
            discard(held)
            return reduce(DataFrame.unionByName, sets)
        sets.append(frequent)
        kept = held.join(frequent.select("items"), "items", "left_semi")
        a = kept.select("basket", F.expr("slice(items, 1, size(items) - 1)").alias("head"), F.element_at("items", -1).alias("a"))
        pairs = a.join(a.withColumnRenamed("a", "b"), ["basket", "head"]).filter("a < b")
        longer = cut_lineage(pairs.select("basket", F.concat("head", F.array("a", "b")).alias("items")))
        discard(held)
        held = longer


def association_rules(lines: DataFrame, min_support: int, min_confidence: float) -> DataFrame:
    """All rules that ``min_support`` baskets or more bear out, from sets of any size.

    A basket is the set of products of one order.  Each set of products that
    is frequently bought together is split into a rule for each of its products.
    """
    # In a struct, a missing order id is a basket like any other.
    bought = lines.select(F.struct("order_id").alias("basket"), "product_id").distinct()
    total = F.lit(lines.select("order_id").distinct().count())
    sets = cut_lineage(frequent_sets(bought.filter("product_id is not null"), min_support))
    split = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("support"), F.explode("items").alias("also_bought"))
    rules = split.select(F.array_remove("items", F.col("also_bought")).alias("bought"), "also_bought", "support")
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("also_bought"), F.col("freq").alias("also_support"))
    confidence = F.col("support") / F.col("freq")
    return (
        rules.join(sets.withColumnRenamed("items", "bought"), "bought")
        .filter(confidence >= min_confidence)
        .join(alone, "also_bought")
        .select("bought", "also_bought", "support", confidence.alias("confidence"), (confidence / (F.col("also_support") / total)).alias("lift"))
    )
