"""Hot keys: one customer with a third of the orders, one product with a
third of the lines, one line copied many times, one e-mail shared by a third
of the users.  Results must stay exact.  All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

import pandas as pd
import pytest
from conftest import assert_same_rows

from shopmarts.operators import analytics, marts
from shopmarts.operators.lines import dedupe_lines, order_totals
from shopmarts.schemas import ORDER_DETAILS, ORDERS, USERS, as_nullable

N_ORDERS = 3000
T0 = datetime(2024, 1, 1)


def _orders():
    rows = []
    for i in range(1, N_ORDERS + 1):
        user = 7 if i % 3 == 0 else 100 + i % 97
        rows.append((i, user, T0 + timedelta(days=i % 211, hours=i % 5), D(f"{i % 50}.{i % 100:02d}"), ["Paid", "Completed", None][i % 3], T0))
    return rows


def _lines():
    rows = []
    for i in range(1, 3 * N_ORDERS + 1):
        product = 1 if i % 3 == 0 else 2 + i % 50
        rows.append((i, 1 + i % N_ORDERS, product, 1 + i % 5, D("2.50"), D("2.50") * (1 + i % 5)))
    rows += [rows[0]] * 500  # one line re-sent many times
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    orders = spark.createDataFrame(_orders(), as_nullable(ORDERS)).repartition(6)
    lines = spark.createDataFrame(_lines(), as_nullable(ORDER_DETAILS)).repartition(6)
    users = spark.createDataFrame(
        [(u, f"F{u}", f"L{u}", None, None, None, None) for u in [7] + list(range(100, 197))], as_nullable(USERS)
    )
    return orders, lines, users


def test_user_stats_with_a_hot_customer(spark, skewed):
    orders, _, users = skewed
    pdf = pd.DataFrame(_orders(), columns=["order_id", "user_id", "d", "total", "status", "dd"])
    want = []
    for (user, status), g in pdf.groupby(["user_id", pdf["status"].fillna("<null>")]):
        total = sum(g["total"], D("0.00"))
        want.append((user, f"F{user}", f"L{user}", None if status == "<null>" else status, len(g), total,
                     (total / len(g)).quantize(D("0.000001"))))
    assert_same_rows(marts.user_stats(orders, users), want)


def test_line_totals_with_a_hot_product_and_copies(spark, skewed):
    _, lines, _ = skewed
    distinct = pd.DataFrame(_lines(), columns=["id", "order_id", "product_id", "q", "p", "t"]).drop_duplicates()
    assert dedupe_lines(lines).count() == len(distinct)
    want = [(o, len(g), sum(g["t"], D("0.00"))) for o, g in distinct.groupby("order_id")]
    assert_same_rows(order_totals(lines), want)
    per_product = {r["product_id"]: r["order_count"] for r in marts.product_line_totals(lines).collect()}
    assert per_product[1] == int((distinct.product_id == 1).sum())


def test_reorder_intervals_with_a_hot_customer(spark, skewed):
    orders, _, _ = skewed
    pdf = pd.DataFrame(_orders(), columns=["order_id", "user_id", "d", "total", "status", "dd"]).sort_values(["user_id", "d", "order_id"])
    pdf["prev"] = pdf.groupby("user_id")["order_id"].shift(1)
    pdf["prev_d"] = pdf.groupby("user_id")["d"].shift(1)
    repeat = pdf[pdf.prev.notna()]
    want = [(int(r.order_id), int(r.user_id), int(r.prev), (r.d.date() - r.prev_d.date()).days) for r in repeat.itertuples()]
    assert_same_rows(analytics.reorder_intervals(orders), want)
