"""The four marts on the hand-made shop, edge cases, and against DuckDB."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
import shop_example as ex
from conftest import assert_matches_sql, assert_same_rows

from shopmarts.operators import marts
from shopmarts.operators.lines import price_lines, settle_orders
from shopmarts.plans import marts as mart_jobs
from shopmarts.schemas import CATEGORY_STATS, ORDER_STATS, PRODUCT_STATS, USER_STATS


@pytest.fixture(scope="module")
def settled(spark):
    priced = price_lines(ex.lines(spark), ex.products(spark))
    orders, lines = settle_orders(ex.orders(spark), priced)
    return orders, lines


def test_golden_user_stats(spark, settled):
    orders, _ = settled
    out = marts.user_stats(orders, ex.users(spark))
    assert out.schema == USER_STATS or [f.dataType for f in out.schema] == [f.dataType for f in USER_STATS]
    assert_same_rows(
        out,
        [
            (1, "Ann", "Lee", "Paid", 3, D("100.99"), D("33.663333")),
            (1, "Ann", "Lee", "Completed", 1, D("59.97"), D("59.970000")),
            (2, None, None, "Delivery", 1, D("50.00"), D("50.000000")),
            (3, "Ann", "Lee", "Paid", 1, D("25.50"), D("25.500000")),
        ],
        [f.name for f in USER_STATS],
    )


def test_golden_user_stats_without_total(spark, settled):
    orders, _ = settled
    out = marts.user_stats(orders, ex.users(spark), include_total=False)
    assert out.columns == ["user_id", "first_name", "last_name", "status", "order_count", "avg_check"]


def test_golden_product_and_category_stats(spark, settled):
    _, lines = settled
    prod = marts.product_stats(lines, ex.products(spark))
    assert_same_rows(
        prod,
        [(10, "atlas", 5, 3, 8, D("80.00")), (11, "verse", 7, 2, 4, D("79.96")), (12, "atlas", 1, 2, 3, D("76.50"))],
        [f.name for f in PRODUCT_STATS],
    )
    cat = marts.category_stats(lines, ex.products(spark), ex.categories(spark))
    assert_same_rows(cat, [(1, 5, 11, D("156.50")), (3, 2, 4, D("79.96"))], [f.name for f in CATEGORY_STATS])


def test_golden_order_stats(spark, settled):
    orders, _ = settled
    out = marts.order_stats(orders)
    assert_same_rows(
        out,
        [("Paid", 4, D("126.49")), ("Completed", 1, D("59.97")), ("Delivery", 1, D("50.00"))],
        [f.name for f in ORDER_STATS],
    )


def test_empty_inputs_keep_schema(spark):
    def empty(df):
        return df.limit(0)

    out = marts.user_stats(empty(ex.orders(spark)), empty(ex.users(spark)))
    assert out.count() == 0 and out.columns == [f.name for f in USER_STATS]
    assert marts.product_stats(empty(ex.lines(spark)), ex.products(spark)).count() == 0
    assert marts.order_stats(empty(ex.orders(spark))).count() == 0


def test_unknown_user_cancelled_and_null_status(spark, settled):
    orders, _ = settled
    extra = ex.orders(
        spark,
        extra=[(200, 99, ex.T0, D("5.00"), "Paid", ex.T0), (201, 4, ex.T0, D("7.00"), "Cancelled", ex.T0),
               (202, 4, ex.T0, D("1.00"), None, ex.T0)],
    )
    users = marts.user_stats(extra, ex.users(spark))
    assert users.filter("user_id = 99").count() == 0
    assert users.filter("user_id = 4 and status = 'Cancelled'").count() == 1
    assert users.filter("user_id = 4 and status is null").count() == 1
    stats = {r["status"]: r["order_count"] for r in marts.order_stats(extra).collect()}
    assert stats["Cancelled"] == 1 and stats[None] == 1 and stats["Paid"] == 6


def test_category_removed_product_kept(spark, settled):
    _, lines = settled
    cats = ex.categories(spark).filter("category_id <> 3")
    assert marts.product_stats(lines, ex.products(spark)).filter("product_id = 11").count() == 1
    assert marts.category_stats(lines, ex.products(spark), cats).filter("category_id = 3").count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (mart_jobs.run_user_stats_mart, mart_jobs.USER_STATS_SQL),
        (mart_jobs.run_user_stats_without_total, mart_jobs.USER_STATS_WITHOUT_TOTAL_SQL),
        (mart_jobs.run_product_stats_mart, mart_jobs.PRODUCT_STATS_SQL),
        (mart_jobs.run_category_stats_mart, mart_jobs.CATEGORY_STATS_SQL),
        (mart_jobs.run_order_stats_snapshot, mart_jobs.ORDER_STATS_SQL),
        (mart_jobs.run_refresh_marts, mart_jobs.REFRESH_MARTS_SQL),
        (mart_jobs.run_mart_revenue_consistency, mart_jobs.MART_REVENUE_CONSISTENCY_SQL),
    ],
)
def test_mart_jobs_match_sql_on_dirty_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_refresh_rerun_keeps_other_snapshot_dates(spark, sf001, tmp_path):
    target = str(tmp_path / "marts")
    mart_jobs.refresh_marts(spark, sf001, target, "2025-01-01")
    first = mart_jobs.refresh_marts(spark, sf001, target, "2025-01-02")
    again = mart_jobs.refresh_marts(spark, sf001, target, "2025-01-02")
    assert sorted(first.collect()) == sorted(again.collect())
    snaps = spark.read.parquet(f"{target}/dm_order_stats.parquet")
    days = {str(r[0]) for r in snaps.select("snapshot_date").distinct().collect()}
    assert days == {"2025-01-01", "2025-01-02"}


def test_refresh_marts_revenue_agrees_after_settling(spark, settled):
    orders, lines = settled
    tables = {
        "shop_users": ex.users(spark),
        "categories": ex.categories(spark),
        "products": ex.products(spark),
        "shop_orders": orders,
        "order_details": lines,
    }
    rows = mart_jobs.mart_revenue_consistency(spark, tables).collect()
    assert {r["mart"] for r in rows} == {"dm_user_stats", "dm_product_stats", "dm_category_stats", "dm_order_stats"}
    assert all(r["revenue"] == D("236.46") and r["difference"] == 0 for r in rows)


def test_refresh_a_subset_of_marts(spark, sf001, tmp_path):
    out = mart_jobs.refresh_marts(spark, sf001, str(tmp_path), "2025-01-02", marts_to_build=("dm_product_stats",))
    assert [r[0] for r in out.collect()] == ["dm_product_stats"]
    assert not (tmp_path / "dm_user_stats.parquet").exists()
    with pytest.raises(ValueError, match="unknown marts"):
        mart_jobs.refresh_marts(spark, sf001, str(tmp_path), "2025-01-02", marts_to_build=("dm_sales",))
