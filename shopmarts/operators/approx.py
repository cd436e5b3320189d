"""Approximate answers in bounded memory, and reproducible samples.

* distinct buyers per product: HyperLogLog sketches (``hll_sketch_agg``);
* order value quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* best-selling products: a frequent-items sketch (``approx_top_k``);
* a stratified sample decided per order by a keyed draw.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.draws import uniform_unit
from shopmarts.operators.lines import dedupe_lines


def approx_distinct_buyers_per_product(order_details: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of different customers per product (relative
    standard deviation ``rsd``).  The sketch ignores repeats, so repeated
    lines need no removal first.  It grows with the buyers it has seen, so
    the many products with few buyers take little memory."""
    size = min(max(ceil(2 * log2(1.04 / rsd)), 4), 21)
    pairs = order_details.select("order_id", "product_id")
    return (
        pairs.join(orders.select("order_id", "user_id"), "order_id", "inner")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).cast("double").alias("buyers_estimate"))
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stored status: exact order count and approximate p50, p90, p99 of
    total_amount (rank error about 1/accuracy of the group)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q")).select(
        "status",
        "order_count",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_top_products(order_details: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products holding at least ``share`` of all (distinct) lines.

    One aggregation keeps a frequent-items sketch of ``tracked`` counters per
    task and merges them; counts are exact as long as no more products than
    that occur, and off by a small multiple of lines / ``tracked`` beyond.
    """
    lines = dedupe_lines(order_details.select("order_detail_id", "product_id"))
    most = min(tracked, 2 * ceil(1 / share))
    summary = lines.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top")
    )
    found = summary.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= share * F.col("n"))
    return found.select(F.col("t.item").alias("product_id"), F.col("t.count").cast("double").alias("line_count_estimate"))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided
    by a keyed draw on (seed, key): reruns and any partitioning keep the
    same rows.  Every stratum (e.g. status) is then sampled at ``fraction``."""
    return df.filter(uniform_unit(seed, "sample", key) < F.lit(fraction))
