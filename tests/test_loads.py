"""Load steps and stores: pricing, reconciling, pruning, cascades, keys,
replication, appends and snapshots."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
import shop_example as ex
from conftest import assert_matches_sql, assert_same_rows
from pyspark.sql import functions as F

from shopmarts.operators import lines as L
from shopmarts.operators.cascade import cascade_delete
from shopmarts.operators.keys import assign_keys
from shopmarts.operators.orders import conform, truncate_to_day
from shopmarts.plans import loads
from shopmarts.schemas import PRODUCTS
from shopmarts.sources.store import parquet_store, read_snapshot, read_table, write_snapshot


def test_price_lines_fails_on_unknown_product(spark):
    bad = ex.lines(spark, extra=[(8, 100, 99, 1, D("0.00"), D("0.00"))])
    with pytest.raises(Exception, match="no priced product"):
        L.price_lines(bad, ex.products(spark)).collect()


def test_price_order_lines_writes_nothing_on_unknown_product(spark, sf01):
    with pytest.raises(ValueError, match="nothing written"):
        loads.run_price_order_lines(spark, sf01)


def test_price_lines_values(spark):
    priced = L.price_lines(ex.lines(spark), ex.products(spark))
    row = priced.filter("order_detail_id = 5").first()
    assert row["price_per_unit"] == D("19.99") and row["total_price"] == D("59.97")


def test_reconcile_keeps_total_of_orders_without_lines_and_is_idempotent(spark):
    orders = ex.orders(spark, extra=[(300, 4, ex.T0, D("5.00"), "Paid", ex.T0)])
    priced = L.price_lines(ex.lines(spark), ex.products(spark))
    once = L.reconcile_order_totals(orders, priced)
    twice = L.reconcile_order_totals(once, priced)
    assert once.filter("order_id = 300").first()["total_amount"] == D("5.00")
    assert once.filter("order_id = 100").first()["total_amount"] == D("30.00")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_drop_empty_orders_tests_the_stored_total(spark):
    orders = ex.orders(spark, extra=[(300, 4, ex.T0, D("5.00"), "Paid", ex.T0)])
    kept, kept_lines = L.drop_empty_orders(orders, ex.lines(spark))
    assert [r[0] for r in kept.select("order_id").collect()] == [300]
    assert kept_lines.count() == 0


def test_settle_removes_orders_left_at_zero_and_is_stable(spark):
    priced = L.price_lines(ex.lines(spark), ex.products(spark))
    orders, lines = L.settle_orders(ex.orders(spark), priced)
    assert sorted(r[0] for r in orders.select("order_id").collect()) == [100, 101, 102, 103, 104, 105]
    again, _ = L.settle_orders(orders, lines)
    assert sorted(orders.collect()) == sorted(again.collect())


def test_cascade_delete_category_keeps_children_and_orders(spark):
    left = cascade_delete(ex.tables(spark), [], [1])
    assert sorted(r[0] for r in left["products"].collect()) == [11, 13]
    assert sorted(r[0] for r in left["order_details"].collect()) == [3, 5]
    assert sorted(r[0] for r in left["categories"].collect()) == [2, 3]
    assert left["shop_orders"].count() == 7


def test_cascade_delete_user_removes_orders_and_lines(spark):
    left = cascade_delete(ex.tables(spark), [1], [])
    assert sorted(r[0] for r in left["shop_orders"].collect()) == [104, 105, 106]
    assert sorted(r[0] for r in left["order_details"].collect()) == [6, 7]


def test_assign_keys_is_consecutive_and_partition_independent(spark):
    rows = [(i, (i * 7919) % 101, None) for i in range(1, 400)] + [(1000, 5, None)]
    df = spark.createDataFrame(rows, "order_detail_id bigint, order_id bigint, x string").drop("x")
    a = assign_keys(df, "new_line_id", ["order_id", "order_detail_id"], start=1, num_partitions=1)
    b = assign_keys(df.repartition(7), "new_line_id", ["order_id", "order_detail_id"], start=1, num_partitions=5)
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    want = [(r[0], r[1], i + 1) for i, r in enumerate(expected)]
    assert_same_rows(a, want)
    assert_same_rows(b, want)


def test_derive_delivery_dates_follow_the_rule(spark, sf01):
    out = loads.run_derive_delivery_dates(spark, sf01, as_of="2025-01-02", seed=7)
    days = out.select(
        "status",
        F.datediff(F.col("delivery_date").cast("date"), F.col("order_date").cast("date")).alias("after_order"),
        F.datediff(F.col("delivery_date").cast("date"), F.lit("2025-01-02").cast("date")).alias("after_run"),
        (F.col("delivery_date") == F.col("delivery_date").cast("date").cast("timestamp_ntz")).alias("midnight"),
    )
    completed = days.filter(F.col("status").eqNullSafe("Completed"))
    others = days.filter(~F.col("status").eqNullSafe("Completed"))
    assert {r[0] for r in completed.select("after_order").distinct().collect()} == {3, 4, 5, 6}
    assert {r[0] for r in others.select("after_run").distinct().collect()} == {6, 7, 8}
    assert days.filter(~F.col("midnight")).count() == 0
    again = loads.run_derive_delivery_dates(spark, sf01, as_of="2025-01-02", seed=7)
    assert sorted(out.collect()) == sorted(again.repartition(3).collect())


def test_truncate_to_day_is_idempotent(spark, odd):
    once = loads.run_truncate_to_day(spark, odd)
    twice = truncate_to_day(once, ["order_date", "delivery_date"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_conform_rounds_money_and_adds_missing_columns(spark):
    df = spark.createDataFrame(
        [(1, "lamp", 2, 10.005, 3)], "product_id int, name string, category_id int, price double, stock_quantity int"
    ).withColumn("description", F.lit("d")).withColumn("extra", F.lit(1))
    with pytest.raises(ValueError):
        conform(df, PRODUCTS)
    out = conform(df.withColumn("creation_date", F.lit(None).cast("timestamp")), PRODUCTS)
    assert out.columns == [f.name for f in PRODUCTS]
    assert out.first()["price"] == D("10.01")


def test_replicate_rejects_same_source_and_target(spark, sf001):
    with pytest.raises(ValueError, match="same table"):
        loads.replicate_table(spark, sf001, sf001, "shop_orders")


def test_replicate_and_append_round_trip(spark, odd, tmp_path):
    target = str(tmp_path / "copy")
    copy = loads.run_replicate_table(spark, odd, target)
    assert_matches_sql(copy, odd, loads.REPLICATE_TABLE_SQL)
    appended = loads.run_append_rows(spark, odd, str(tmp_path / "append"))
    assert_matches_sql(appended, odd, loads.APPEND_ROWS_SQL)


def test_snapshot_rerun_with_no_rows_empties_that_day_only(spark, tmp_path):
    store = parquet_store(str(tmp_path))
    df = spark.createDataFrame([("Paid", 1, D("1.00"))], "status string, order_count bigint, total_sum decimal(20,2)")
    write_snapshot(df, store, "dm_order_stats", "2025-01-01")
    write_snapshot(df, store, "dm_order_stats", "2025-01-02")
    write_snapshot(df.limit(0), store, "dm_order_stats", "2025-01-02")
    assert read_snapshot(spark, store, "dm_order_stats", "2025-01-02").count() == 0
    assert read_snapshot(spark, store, "dm_order_stats", "2025-01-01").count() == 1


@pytest.mark.parametrize(
    "job, sql",
    [
        (loads.run_order_totals, loads.ORDER_TOTALS_SQL),
        (loads.run_reconcile_order_totals, loads.RECONCILE_ORDER_TOTALS_SQL),
        (loads.run_drop_empty_orders, loads.DROP_EMPTY_ORDERS_SQL),
        (loads.run_settle_orders, loads.SETTLE_ORDERS_SQL),
        (loads.run_dedupe_order_lines, loads.DEDUPE_ORDER_LINES_SQL),
        (loads.run_truncate_to_day, loads.TRUNCATE_TO_DAY_SQL),
        (loads.run_conform_to_schema, loads.CONFORM_TO_SCHEMA_SQL),
        (loads.run_cascade_delete, loads.CASCADE_DELETE_SQL),
        (loads.run_assign_keys, loads.ASSIGN_KEYS_SQL),
        (loads.run_replicate_shop_tables, loads.REPLICATE_SHOP_TABLES_SQL),
    ],
)
def test_load_jobs_match_sql_on_dirty_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflowing_totals_fail_in_any_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        big = ex.lines(spark, extra=[(9, 106, 10, 5, D("0.00"), D("0.00"))])
        pricey = ex.products(spark, extra=[(14, "yacht", "big", 2, D("99999999.99"), 1, ex.T0)])
        lines = big.union(spark.createDataFrame([(10, 106, 14, 5, D("0.00"), D("0.00"))], big.schema))
        with pytest.raises(Exception, match="does not fit"):
            L.price_lines(lines, pricey).collect()
        heavy = spark.createDataFrame(
            [(11, 106, 14, 1, D("99999999.99"), D("99999999.99")), (12, 106, 14, 1, D("99999999.99"), D("99999999.99"))],
            big.schema,
        )
        with pytest.raises(Exception, match="does not fit"):
            L.reconcile_order_totals(ex.orders(spark), heavy).collect()
        wide = spark.createDataFrame([(1, "n", "d", 1, D("123456789.00"), 1, ex.T0)], "product_id long, name string, description string, category_id long, price decimal(12,2), stock_quantity int, creation_date timestamp_ntz")
        with pytest.raises(Exception, match="does not fit"):
            conform(wide, PRODUCTS).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_apostrophes_and_null_names_round_trip(spark, tmp_path):
    from shopmarts.schemas import USERS
    from shopmarts.sources.store import append_table

    store = parquet_store(str(tmp_path))
    users = ex.users(spark)
    append_table(users, store, "shop_users")
    back = read_table(spark, store, "shop_users", USERS)
    assert sorted(back.collect()) == sorted(users.collect())
    assert back.filter("last_name = \"O'Neil\"").count() == 1
    assert back.filter("first_name is null").count() == 1


def test_price_order_lines_writes_clean_lines(spark, sf01, tmp_path):
    read = lambda t: spark.read.parquet(f"{sf01}/{t}.parquet")
    priced = read("products").filter("price is not null")
    lines = read("order_details").join(priced.select("product_id"), "product_id", "left_semi").select(read("order_details").columns)
    priced.write.parquet(f"{tmp_path}/in/products.parquet")
    lines.write.parquet(f"{tmp_path}/in/order_details.parquet")
    out = loads.run_price_order_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    both = out.join(priced, "product_id")
    assert out.count() == both.filter("price_per_unit = price and total_price = price * quantity").count() > 0


def test_conform_refuses_to_cut_fractions(spark):
    row = (1, "x", "", 1, D("10.00"), 3.7, None)
    schema = "product_id bigint, name string, description string, category_id bigint, price decimal(10,2), stock_quantity double, creation_date timestamp"
    with pytest.raises(Exception, match="no whole number"):
        conform(spark.createDataFrame([row], schema), PRODUCTS).collect()
    assert conform(spark.createDataFrame([(*row[:5], 3.0, None)], schema), PRODUCTS).first().stock_quantity == 3
