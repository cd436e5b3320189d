"""Invariants on small random shops: reconciling and settling are
idempotent, consecutive keys have no gap, marts agree with a plain Python
reference.  Rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopmarts.operators import lines as L
from shopmarts.operators import marts
from shopmarts.operators.keys import assign_keys
from shopmarts.schemas import ORDER_DETAILS, ORDERS, as_nullable

T0 = datetime(2024, 1, 1)
STATUSES = st.sampled_from(["Paid", "paid ", "Delivery", "Completed", "Cancelled", None])
MONEY = st.decimals(min_value=D("0.00"), max_value=D("999.99"), places=2)

orders_st = st.lists(
    st.tuples(st.integers(1, 40), st.integers(1, 6), MONEY, STATUSES), min_size=0, max_size=30,
    unique_by=lambda r: r[0],
)
lines_st = st.lists(
    st.tuples(st.integers(1, 80), st.integers(1, 45), st.integers(1, 5), st.integers(0, 5), MONEY), min_size=0, max_size=40
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, orders, lines):
    o = spark.createDataFrame([(i, u, T0, t, s, T0) for i, u, t, s in orders], as_nullable(ORDERS))
    # repeated line ids are exact copies, as in the landing tables
    seen = {}
    for lid, oid, pid, q, p in lines:
        seen.setdefault(lid, (lid, oid, pid, q, p, p))
    rows = list(seen.values()) + list(seen.values())[:3]
    ln = spark.createDataFrame(rows, as_nullable(ORDER_DETAILS))
    return o, ln, list(seen.values())


@SETTINGS
@given(orders=orders_st, lines=lines_st)
def test_reconcile_and_settle_are_idempotent(spark, orders, lines):
    o, ln, _ = _frames(spark, orders, lines)
    once = L.reconcile_order_totals(o, ln)
    assert sorted(once.collect()) == sorted(L.reconcile_order_totals(once, ln).collect())
    settled, kept = L.settle_orders(o, ln)
    again, _ = L.settle_orders(settled, kept)
    assert sorted(settled.collect()) == sorted(again.collect())


@SETTINGS
@given(orders=orders_st, lines=lines_st)
def test_order_stats_match_pandas(spark, orders, lines):
    o, _, _ = _frames(spark, orders, lines)
    got = {(r["status"], r["order_count"], r["total_sum"]) for r in marts.order_stats(o).collect()}
    groups: dict = {}
    for _, _, total, status in orders:
        count, value = groups.get(status, (0, D("0.00")))
        groups[status] = (count + 1, value + total)
    assert got == {(status, n, value) for status, (n, value) in groups.items()}


@SETTINGS
@given(lines=lines_st, start=st.integers(1, 1000), parts=st.integers(1, 6))
def test_assign_keys_consecutive(spark, lines, start, parts):
    _, ln, distinct = _frames(spark, [], lines)
    deduped = L.dedupe_lines(ln).select("order_detail_id", "order_id")
    out = assign_keys(deduped, "new_line_id", ["order_id", "order_detail_id"], start, num_partitions=parts).collect()
    expected = sorted(((r[1], r[0]) for r in distinct))
    by_id = {r["order_detail_id"]: r["new_line_id"] for r in out}
    assert [by_id[lid] for _, lid in expected] == list(range(start, start + len(expected)))
