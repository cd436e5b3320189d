"""Analytical jobs against DuckDB, approximate answers against exact ones."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from conftest import assert_matches_sql, assert_same_rows
from pyspark.sql import functions as F

from shopmarts.operators import approx
from shopmarts.operators.sequence import with_previous
from shopmarts.plans import analytics as A


@pytest.mark.parametrize(
    "job, sql",
    [
        (A.run_daily_revenue, A.DAILY_REVENUE_SQL),
        (A.run_monthly_category_revenue, A.MONTHLY_CATEGORY_REVENUE_SQL),
        (A.run_customer_rfm, A.CUSTOMER_RFM_SQL),
        (A.run_registration_cohort_retention, A.REGISTRATION_COHORT_RETENTION_SQL),
        (A.run_top_products_per_category, A.TOP_PRODUCTS_PER_CATEGORY_SQL),
        (A.run_frequently_bought_together, A.FREQUENTLY_BOUGHT_TOGETHER_SQL),
        (A.run_reorder_intervals, A.REORDER_INTERVALS_SQL),
        (A.run_order_size_histogram, A.ORDER_SIZE_HISTOGRAM_SQL),
        (A.run_price_percentiles_by_category, A.PRICE_PERCENTILES_BY_CATEGORY_SQL),
        (A.run_loyalty_tier_revenue, A.LOYALTY_TIER_REVENUE_SQL),
        (A.run_repeat_purchase_rate, A.REPEAT_PURCHASE_RATE_SQL),
        (A.run_delivery_lead_time_stats, A.DELIVERY_LEAD_TIME_STATS_SQL),
    ],
)
def test_analytics_match_sql_on_dirty_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_previous_row_with_a_hot_key_spanning_partitions(spark):
    # One key holds most rows, so it is split over several range partitions.
    rows = [(i, 1 if i % 10 else 2 + i % 7, i * 3 % 1000) for i in range(1, 3000)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, t bigint")
    out = with_previous(df, "k", ["t", "id"], ["id"], num_partitions=6)
    pdf = pd.DataFrame(rows, columns=["id", "k", "t"]).sort_values(["k", "t", "id"])
    pdf["prev"] = pdf.groupby("k")["id"].shift(1)
    want = [(int(r.id), int(r.k), int(r.t), None if math.isnan(r.prev) else int(r.prev)) for r in pdf.itertuples()]
    assert_same_rows(out, want)


def test_approx_distinct_buyers_within_five_percent(spark, sf01):
    est = A.run_approx_distinct_buyers_per_product(spark, sf01)
    lines = spark.read.parquet(f"{sf01}/order_details.parquet")
    orders = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    exact = lines.join(orders, "order_id").groupBy("product_id").agg(F.countDistinct("user_id").alias("n"))
    joined = est.join(exact, "product_id", "full_outer")
    assert joined.filter(F.col("n").isNull() | F.col("buyers_estimate").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("buyers_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_approx_quantiles_within_rank_error(spark, odd):
    out = A.run_approx_order_value_quantiles(spark, odd).collect()
    pdf = pd.read_parquet(f"{odd}/shop_orders.parquet")
    for row in out:
        group = pdf[pdf.status.isna()] if row["status"] is None else pdf[pdf.status == row["status"]]
        n = len(group)
        assert row["order_count"] == n
        values = group.total_amount.dropna()
        for p, v in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[p] in set(values)
            below = int((values < row[p]).sum())
            assert abs(below - v * n) <= 0.01 * n + 1
        assert row["p50"] <= row["p90"] <= row["p99"]


def test_approx_top_products_bounds(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/order_details.parquet").dropDuplicates(["order_detail_id"])
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    # With few counters the sketch evicts, and only larger shares are sure to be found.
    for tracked, share in ((10_000, 0.01), (128, 0.05)):
        got = {r[0]: r[1] for r in approx.approx_top_products(lines, share, tracked).collect()}
        assert got and {p for p, c in exact.items() if c >= share * n} <= set(got)
        slack = 0 if tracked > len(exact) else 3.5 * n / tracked
        assert all(abs(est - exact[p]) <= slack for p, est in got.items())


def test_sample_is_reproducible_and_stratified(spark, sf01):
    a = A.run_sample_orders_by_status(spark, sf01, fraction=0.01, seed=5)
    b = approx.sample_by_key(spark.read.parquet(f"{sf01}/shop_orders.parquet").repartition(5), "order_id", 0.01, 5)
    assert sorted(r[0] for r in a.select("order_id").collect()) == sorted(r[0] for r in b.select("order_id").collect())
    orders = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    sizes = {r[0]: r[1] for r in orders.groupBy("status").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("status").count().collect()}
    for status, n in sizes.items():
        k = kept.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    other = A.run_sample_orders_by_status(spark, sf01, fraction=0.01, seed=6)
    assert sorted(r[0] for r in other.select("order_id").collect()) != sorted(r[0] for r in a.select("order_id").collect())


def test_sketches_of_few_buyers_are_small(spark):
    lines = spark.range(600).selectExpr("id order_id", "id % 200 product_id")
    orders = spark.range(600).selectExpr("id order_id", "id user_id")
    found = approx.approx_distinct_buyers_per_product(lines, orders)
    # A sketch of fixed size for each product would need a hash table of them.
    assert "hllsketchagg" in found._jdf.queryExecution().optimizedPlan().toString().replace("_", "").lower()
    assert {r.buyers_estimate for r in found.collect()} == {3.0}
