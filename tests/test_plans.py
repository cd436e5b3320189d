"""Plan shape: pruned scans, map-side partial aggregation, no cartesian
products and no Python in the hot path of the marts and analytics."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopmarts.operators import analytics, approx, checks, marts
from shopmarts.operators import lines as L
from shopmarts.sources.tables import load


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def t(spark, sf01):
    return {name: load(spark, sf01, name) for name in ["shop_users", "categories", "products", "shop_orders", "order_details"]}


def test_user_mart_prunes_columns_and_aggregates_before_shuffle(t):
    text = plan(marts.user_stats(t["shop_orders"], t["shop_users"]))
    assert "partial_count" in text and "partial_sum" in text
    reads = [line for line in text.splitlines() if "ReadSchema" in line]
    assert reads and all("delivery_date" not in r and "email" not in r and "order_date" not in r for r in reads)


def test_product_mart_reads_only_needed_line_columns(t):
    text = plan(marts.product_stats(t["order_details"], t["products"]))
    reads = [line for line in text.splitlines() if "ReadSchema" in line]
    assert all("price_per_unit" not in r and "description" not in r for r in reads)


def test_filters_reach_the_scan(spark, sf01):
    orders = load(spark, sf01, "shop_orders")
    text = plan(orders.filter("status = 'Paid'").select("order_id"))
    assert "PushedFilters" in text and "EqualTo(status,Paid)" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda t: marts.user_stats(t["shop_orders"], t["shop_users"]),
        lambda t: marts.category_stats(t["order_details"], t["products"], t["categories"]),
        lambda t: marts.order_stats(t["shop_orders"]),
        lambda t: L.reconcile_order_totals(t["shop_orders"], t["order_details"]),
        lambda t: analytics.monthly_category_revenue(t["order_details"], t["shop_orders"], t["products"]),
        lambda t: analytics.frequently_bought_together(t["order_details"], 3),
        lambda t: analytics.top_products_per_category(t["order_details"], t["products"]),
        lambda t: analytics.loyalty_tier_revenue(t["shop_users"], t["shop_orders"]),
        lambda t: checks.order_total_mismatches(t["shop_orders"], t["order_details"]),
        lambda t: checks.unsold_products(t["products"], t["order_details"]),
        lambda t: approx.approx_top_products(t["order_details"]),
    ],
)
def test_no_cartesian_product_or_python(t, build):
    text = plan(build(t))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in text


def test_top_k_is_cut_before_the_shuffle(t):
    text = plan(analytics.top_products_per_category(t["order_details"], t["products"]))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "build, key",
    [
        (lambda t: checks.unsold_products(t["products"], t["order_details"]), "product_id"),
        (lambda t: checks.inactive_users(t["shop_users"], t["shop_orders"]), "user_id"),
    ],
)
def test_hot_keys_are_one_row_before_the_anti_join(t, build, key):
    text = build(t)._jdf.queryExecution().executedPlan().toString()
    right = text[text.rindex("Exchange" if text.count("Exchange") else "HashAggregate") :]
    assert f"HashAggregate(keys=[{key}" in right


def test_settled_orders_read_the_lines_twice_at_most(t):
    orders, lines = L.settle_orders(t["shop_orders"], t["order_details"])
    assert "order_details" not in plan(orders)
    assert plan(lines).count("order_details.parquet") == 1
