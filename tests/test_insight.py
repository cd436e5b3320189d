"""Drill-downs, histories, habits and outlooks against SQL and brute force."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from conftest import assert_matches_sql, assert_same_rows, duck_views
from pyspark.sql import functions as F

from shopmarts.operators import baskets, retention, revenue, typos
from shopmarts.operators.keys import spread_by_key
from shopmarts.plans import insight

SQL_JOBS = {
    "cube": (insight.run_revenue_cube, insight.REVENUE_CUBE_SQL),
    "restatement": (insight.run_revenue_restatement, insight.REVENUE_RESTATEMENT_SQL),
    "prices": (insight.run_price_history, insight.PRICE_HISTORY_SQL),
    "survival": (insight.run_reorder_survival, insight.REORDER_SURVIVAL_SQL),
    "expiry": (insight.run_expire_customer_data, insight.EXPIRE_CUSTOMER_DATA_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job", SQL_JOBS)
def test_matches_sql(spark, data_root, job, sample):
    folder = os.path.join(data_root, sample)
    run, sql = SQL_JOBS[job]
    assert_matches_sql(run(spark, folder), folder, sql)


def test_subtotals_tell_missing_values_from_all_values(spark, sf001):
    t0 = datetime(2024, 5, 3)
    lines = spark.createDataFrame([(1, 1, 10, 2, 5, 10), (2, 1, 11, 1, 5, 5)], "order_detail_id long, order_id long, product_id long, quantity int, price_per_unit int, total_price int")
    orders = spark.createDataFrame([(1, 7, t0)], "order_id long, user_id long, order_date timestamp_ntz")
    products = spark.createDataFrame([(10, 1), (11, None)], "product_id long, category_id long")
    users = spark.createDataFrame([(8, "Gold")], "user_id long, loyalty_status string")
    rows = [(r.category_id, r.orders, r.units) for r in revenue.revenue_cube(lines, orders, products, users).filter("order_month is null and tier is null").collect()]
    assert sorted(rows, key=str) == sorted([(1, 1, 2), (None, 1, 1), (None, 1, 3)], key=str)


def test_a_best_sellers_prices_span_partitions(spark):
    rng, prices = random.Random(4), []
    while len(prices) < 4000:
        prices += [rng.randint(1, 3)] * rng.randint(1, 900)
    t0 = datetime(2024, 1, 1)
    rows = [(i, i, 1, p, 1) for i, p in enumerate(prices)]
    lines = spark.createDataFrame(rows, "order_detail_id long, order_id long, product_id long, price_per_unit int, quantity int")
    orders = spark.createDataFrame([(i, t0 + timedelta(minutes=i)) for i in range(len(prices))], "order_id long, order_date timestamp_ntz")
    found = revenue.price_history(lines, orders).orderBy("span_number").collect()
    spans = [(p, len(list(g))) for p, g in itertools.groupby(prices)]
    assert [(r.price_per_unit, r.line_count) for r in found] == spans
    assert [r.span_number for r in found] == list(range(1, len(spans) + 1))


def test_survival_on_a_worked_example(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    # Waits: 2 days, 2 days, 5 days, unfinished after 3 and after 9 days.
    rows = [(1, 1, day(0)), (2, 1, day(2)), (3, 2, day(1)), (4, 2, day(3)), (5, 3, day(0)), (6, 3, day(5)), (7, 4, day(7)), (8, 5, day(1)), (9, 5, day(10))]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, order_date timestamp_ntz")
    users = spark.createDataFrame([(9, "Gold")], "user_id long, loyalty_status string")
    found = retention.reorder_survival(orders, users, day(10)).orderBy("days").collect()
    assert [(r.tier, r.days, r.at_risk, r.reordered) for r in found] == [("Unknown", 2, 5, 2), ("Unknown", 5, 2, 1)]
    assert [r.still_waiting for r in found] == pytest.approx([3 / 5, 3 / 5 * 1 / 2])


@pytest.mark.parametrize("as_of", ["2024-10-01", "2024-06-15"])
def test_completion_chances_predict_what_happened(spark, data_root, as_of):
    folder = os.path.join(data_root, "sf0.1")
    happened = dict(
        duck_views(folder).execute(
            f"""SELECT o.order_id, CAST(coalesce(bool_or(lower(trim(status)) = 'completed' AND changed_at >= DATE '{as_of}'
                                                  AND changed_at < DATE '{as_of}' + 30), false) AS INT)
                FROM (SELECT order_id FROM shop_orders WHERE order_date < DATE '{as_of}') o LEFT JOIN order_status_log l ON o.order_id = l.order_id
                GROUP BY o.order_id
                HAVING NOT coalesce(bool_or(lower(trim(status)) IN ('completed', 'cancelled', 'refunded') AND changed_at < DATE '{as_of}'), false)"""
        ).fetchall()
    )
    chance = {r.order_id: r.completion_chance for r in insight.run_open_order_outcomes(spark, folder, as_of).collect()}
    assert chance.keys() == happened.keys()
    share = sum(happened.values()) / len(happened)
    assert 0.75 < sum(chance.values()) / sum(happened.values()) < 1.25
    error = sum((chance[o] - happened[o]) ** 2 for o in happened)
    assert error <= 0.8 * sum((share - h) ** 2 for h in happened.values())


def test_completion_chances_do_not_look_ahead(spark, sf01):
    orders, log = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("shop_orders", "order_status_log"))
    known = retention.open_order_outcomes(orders, log, "2024-10-01")
    blind = retention.open_order_outcomes(orders.filter("order_date < '2024-10-01'"), log.filter("changed_at < '2024-10-01'"), "2024-10-01")
    assert_same_rows(blind, known.collect())
    assert retention.open_order_outcomes(orders.limit(0), log, "2024-10-01").count() == 0


def test_expiry_is_final_and_keeps_figures(spark, sf01, tmp_path):
    once = insight.run_expire_customer_data(spark, sf01, str(tmp_path / "a"))
    mart = spark.read.parquet(str(tmp_path / "a" / "dm_user_stats.parquet"))
    plain = spark.read.parquet(f"{sf01}/shop_orders.parquet").join(once, "user_id").groupBy("user_id", "status").count()
    assert_same_rows(mart.select("user_id", "status", "order_count"), plain.collect())
    again = retention.expired_customers(once, spark.read.parquet(f"{sf01}/shop_orders.parquet"), "2024-07-01")
    assert_same_rows(again, once.collect())


def one_error_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) + 1 == len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def test_every_typing_error_is_found_once(spark):
    rng = random.Random(5)
    emails = ["".join(rng.choice("abé😀") for _ in range(rng.randint(1, 5))) for _ in range(260)]
    rows = [(i, f" {e.upper()} " if i % 3 else e) for i, e in enumerate(emails)] + [(900, None), (901, ""), (902, "  ")]
    least, count = {}, Counter(emails)
    for i, e in enumerate(emails):
        least.setdefault(e, i)
    want = [
        (least[a], least[b], a, b, count[a], count[b]) for a in least for b in least if least[a] < least[b] and one_error_apart(a, b)
    ]
    found = typos.misspelled_accounts(spark.createDataFrame(rows, "user_id long, email string"))
    assert_same_rows(found, want, ["user_a", "user_b", "email_a", "email_b", "accounts_a", "accounts_b"])


def plain_rules(orders: dict[int, set[int]], min_support: int, min_confidence: float):
    support = Counter()
    for items in orders.values():
        for n in range(1, len(items) + 1):
            support.update(itertools.combinations(sorted(items), n))
    for items, n in support.items():
        for item in items if n >= min_support and len(items) > 1 else ():
            bought = tuple(i for i in items if i != item)
            if n / support[bought] >= min_confidence:
                yield bought, item, n, n / support[bought], n / support[bought] / (support[item,] / len(orders))


def test_rules_equal_brute_force(spark):
    rng = random.Random(6)
    orders = {o: {min(int(rng.expovariate(0.3)), 12) for _ in range(rng.randint(1, 6))} for o in range(150)}
    rows = [(o, p) for o, items in orders.items() for p in items for _ in range(rng.randint(1, 2))]
    found = baskets.association_rules(spark.createDataFrame(rows, "order_id long, product_id long"), 3, 0.25)
    assert_same_rows(found, list(plain_rules(orders, 3, 0.25)), ["bought", "also_bought", "support", "confidence", "lift"])


def test_one_huge_basket_makes_no_rules(spark):
    huge = spark.range(20_000).selectExpr("0L order_id", "id product_id")
    small = spark.createDataFrame([(o, p) for o in (1, 2, 3) for p in (1, 2)], "order_id long, product_id long")
    found = baskets.association_rules(huge.unionByName(small), 3, 0.25)
    assert {(tuple(r.bought), r.also_bought, r.support) for r in found.collect()} == {((1,), 2, 4), ((2,), 1, 4)}
    assert baskets.association_rules(small.limit(0), 3, 0.25).count() == 0


def test_shortened_addresses_are_not_broadcast(spark):
    users = spark.createDataFrame([(1, "ann@shop.example"), (2, "anm@shop.example")], "user_id long, email string")
    found = typos.misspelled_accounts(users)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 1


def test_sets_grow_from_frequent_sets(spark):
    rows = [(o, p) for o in range(3) for p in (1, 2, 3, 4)] + [(3, 1), (3, 9), (None, 1), (None, 2)]
    bought = spark.createDataFrame(rows, "order_id long, product_id long").select(F.struct("order_id").alias("basket"), "product_id")
    found = {tuple(r["items"]): r.freq for r in baskets.frequent_sets(bought, 3).collect()}
    assert len(found) == 15 and found[1, 2, 3, 4] == 3 and found[1,] == 5 and found[1, 2] == 4


def test_more_rows_make_more_parts(spark):
    small, large = spread_by_key("id", spark.range(10), spark.range(1000), rows=20)
    assert small.rdd.getNumPartitions() == large.rdd.getNumPartitions() == 50


def test_open_orders_are_dealt_out_by_order(spark, sf01, monkeypatch):
    dealt = []
    monkeypatch.setattr(retention, "spread_by_key", lambda key, *tables: dealt.append(key) or spread_by_key(key, *tables))
    assert insight.run_open_order_outcomes(spark, sf01).count() and dealt == ["order_id"]
