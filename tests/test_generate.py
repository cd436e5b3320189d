"""Generated shops: value domains, reproducibility under any partitioning,
and the invariants of a consistent shop."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopmarts.operators import generate as G
from shopmarts.operators import integrity
from shopmarts.plans.marts import mart_revenue_consistency
from shopmarts.schemas import PRIMARY_KEYS, SOURCE_TABLES


def _rows(df):
    return sorted(df.collect())


def test_users_domain_and_reproducibility(spark):
    users = G.generate_users(spark, 3000, seed=1)
    again = G.generate_users(spark, 3000, seed=1, partitions=7)
    other = G.generate_users(spark, 3000, seed=2)
    assert _rows(users) == _rows(again)
    assert _rows(users) != _rows(other)
    assert users.count() == 3000 and users.agg(F.min("user_id"), F.max("user_id")).first() == (1, 3000)
    bad = users.filter(
        (F.length("first_name") == 0) | (F.length("first_name") > 50) | (F.length("last_name") > 50)
        | (F.length("email") > 60) | (F.size(F.split("email", "@")) != 2) | (F.length("phone") > 10)
        | (F.col("registration_date") < datetime(2022, 1, 1)) | (F.col("registration_date") >= datetime(2023, 1, 1))
        | (F.col("registration_date") != F.col("registration_date").cast("date").cast("timestamp_ntz"))
    )
    assert bad.count() == 0
    assert all(c is not None for c in users.first())
    tiers = {r[0]: r[1] for r in users.groupBy("loyalty_status").count().collect()}
    assert set(tiers) == {"Diamond", "Gold", "Silver", "Bronze"} and min(tiers.values()) > 600


def test_categories_roots_and_children(spark):
    cats = G.generate_categories(spark, 60, seed=3)
    rows = sorted(cats.collect())
    assert [r[1] for r in rows[:10]] == G.ROOT_CATEGORIES and all(r[2] is None for r in rows[:10])
    assert [r[0] for r in rows] == list(range(1, 71))
    assert all(1 <= r[2] <= 10 and " " not in r[1] and len(r[1]) <= 120 for r in rows[10:])


def test_products_domain(spark):
    products = G.generate_products(spark, 5000, 70, seed=4)
    stats = products.agg(
        F.min("price"), F.max("price"), F.min("stock_quantity"), F.max("stock_quantity"),
        F.min("category_id"), F.max("category_id"), F.max(F.length("description")),
        F.min("creation_date"), F.max("creation_date"),
    ).first()
    assert stats[0] >= 10 and stats[1] <= 10000 and stats[2] >= 1 and stats[3] <= 10000
    assert stats[4] >= 1 and stats[5] <= 70 and stats[6] <= 500
    assert stats[7] >= datetime(2023, 1, 1) and stats[8] < datetime(2023, 6, 10)
    assert _rows(products) == _rows(G.generate_products(spark, 5000, 70, seed=4, partitions=3))


def test_orders_and_lines_domains(spark):
    orders = G.generate_orders(spark, 4000, 300, "2025-01-02", seed=5)
    assert orders.filter(F.col("total_amount") != 0).count() == 0
    statuses = {r[0]: r[1] for r in orders.groupBy("status").count().collect()}
    assert set(statuses) == {"Paid", "Delivery", "Completed"} and min(statuses.values()) > 1100
    products = G.generate_products(spark, 200, 70, seed=5)
    lines = G.generate_order_details(spark, 6000, 4000, products, seed=5)
    priced = lines.join(products.select("product_id", "price"), "product_id")
    assert priced.filter((F.col("price") != F.col("price_per_unit")) | (F.col("total_price") != F.col("price") * F.col("quantity"))).count() == 0
    assert lines.agg(F.min("quantity"), F.max("quantity")).first() == (1, 5)


@pytest.fixture(scope="module")
def shop(spark):
    return G.generate_shop(spark, 500, 60, 300, 3000, 6000, "2025-01-02", seed=9)


def test_generated_shop_is_consistent(spark, shop):
    for table in SOURCE_TABLES:
        assert integrity.duplicate_keys(shop[table], PRIMARY_KEYS[table], table).count() == 0
        assert integrity.column_violations(shop[table], table).count() == 0
    assert integrity.all_orphan_rows(shop).count() == 0
    assert shop["shop_users"].count() == 500 and shop["categories"].count() == 70
    assert shop["products"].count() == 300 and shop["order_details"].count() == 6000
    empty = shop["shop_orders"].join(shop["order_details"], "order_id", "left_anti").count()
    assert empty == 0
    for row in mart_revenue_consistency(spark, shop).collect():
        assert row["difference"] == 0


def test_generated_shop_does_not_depend_on_partitions(spark, shop):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = G.generate_shop(spark, 500, 60, 300, 3000, 6000, "2025-01-02", seed=9)
        assert _rows(again["shop_orders"]) == _rows(shop["shop_orders"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
