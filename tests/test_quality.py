"""Key and constraint checks find planted faults exactly; findings match DuckDB."""

from __future__ import annotations

from decimal import Decimal as D

import pandas as pd
import pytest
import shop_example as ex
from conftest import assert_matches_sql, assert_same_rows

from shopmarts.operators import integrity
from shopmarts.plans import quality


def test_planted_duplicate_and_null_keys(spark):
    products = ex.products(spark, extra=[(10, "atlas", "maps", 1, D("10.00"), 5, ex.T0), (None, "x", "y", 1, D("1.00"), 1, ex.T0)])
    out = integrity.duplicate_keys(products, "product_id", "products")
    assert_same_rows(out, [("products", 10, 2), ("products", None, 1)])


def test_planted_orphans(spark):
    orders = ex.orders(spark, extra=[(200, 99, ex.T0, D("5.00"), "Paid", ex.T0)])
    lines = ex.lines(spark, extra=[(8, 100, 99, 1, D("1.00"), D("1.00")), (8, 100, 99, 1, D("1.00"), D("1.00"))])
    tables = dict(ex.tables(spark), shop_orders=orders, order_details=lines)
    out = integrity.all_orphan_rows(tables)
    assert_same_rows(out, [("shop_orders.user_id", 200, 99), ("order_details.product_id", 8, 99)])


def test_planted_column_violations(spark):
    users = ex.users(spark, extra=[(5, "A" * 51, "Lee", None, None, None, None)])
    orders = ex.orders(spark, extra=[(200, 1, ex.T0, D("0.00"), None, ex.T0)])
    wide = orders.selectExpr("order_id", "user_id", "order_date", "cast(total_amount as decimal(12,2)) as total_amount", "status", "delivery_date")
    wide = wide.unionByName(
        spark.createDataFrame([(201, 1, ex.T0, D("100000000.00"), "Paid", ex.T0)], wide.schema)
    )
    assert_same_rows(integrity.column_violations(users, "shop_users"), [("shop_users", "first_name", "max_length", 1)])
    assert_same_rows(
        integrity.column_violations(wide, "shop_orders"),
        [("shop_orders", "status", "not_null", 1), ("shop_orders", "total_amount", "decimal_range", 1)],
    )


def _brute_force_quarantine(tables: dict[str, pd.DataFrame]) -> set[tuple]:
    """Row-by-row reference of the quarantine rules, for small tables."""
    from shopmarts.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_SCHEMAS, max_length

    found = set()
    for table, pdf in tables.items():
        key = PRIMARY_KEYS[table]
        distinct = pdf.drop_duplicates()
        counts = distinct[key].value_counts(dropna=True)
        parents = {fk: set(tables[p][pk].dropna()) for c, fk, p, pk in FOREIGN_KEYS if c == table}
        for _, row in distinct.iterrows():
            k = None if pd.isna(row[key]) else int(row[key])
            for f in TABLE_SCHEMAS[table].fields:
                v = row[f.name]
                if not f.nullable and (v is None or (not isinstance(v, str) and pd.isna(v))):
                    found.add((table, k, f"not_null:{f.name}"))
                n = max_length(f)
                if n is not None and isinstance(v, str) and len(v) > n:
                    found.add((table, k, f"max_length:{f.name}"))
            if k is not None and counts.get(k, 0) > 1:
                found.add((table, k, "duplicate_key"))
            for fk, keys in parents.items():
                v = row[fk]
                if not pd.isna(v) and v not in keys:
                    found.add((table, k, f"orphan:{fk}"))
    return found


def test_quarantine_matches_brute_force(spark, odd):
    clean, bad = integrity.quarantine({t: spark.read.parquet(f"{odd}/{t}.parquet") for t in ["shop_users", "categories", "products", "shop_orders", "order_details"]})
    got = {(r[0], r[1], r[2]) for r in bad.collect()}
    pdfs = {t: pd.read_parquet(f"{odd}/{t}.parquet") for t in ["shop_users", "categories", "products", "shop_orders", "order_details"]}
    assert got == _brute_force_quarantine(pdfs)
    # Clean and quarantined rows split every distinct stored row: keys of
    # clean rows never appear among the quarantined keys.
    for t, df in clean.items():
        bad_keys = {k for (table, k, _) in got if table == t}
        distinct = pdfs[t].drop_duplicates()
        key = distinct.columns[0]
        in_bad = distinct[key].map(lambda v: (None if pd.isna(v) else int(v)) in bad_keys)
        assert df.count() + int(in_bad.sum()) == len(distinct)


SOURCES = ["shop_users", "categories", "products", "shop_orders", "order_details"]


def test_quarantine_job_writes_clean_and_bad_rows(spark, odd, tmp_path):
    found = {(r[0], r[1], r[2]) for r in quality.run_quarantine_bad_rows(spark, odd, str(tmp_path)).collect()}
    tables = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in SOURCES}
    assert found == _brute_force_quarantine({t: pd.read_parquet(f"{odd}/{t}.parquet") for t in SOURCES})
    for name, clean in integrity.quarantine(tables)[0].items():
        assert quality.clean_rows(spark, str(tmp_path), name).count() == clean.count()


def test_quarantine_job_accepts_empty_tables(spark, odd, tmp_path):
    for t in SOURCES:
        rows = spark.read.parquet(f"{odd}/{t}.parquet")
        (rows.limit(0) if t in ("order_details", "categories") else rows).write.parquet(f"{tmp_path}/in/{t}.parquet")
    found = quality.run_quarantine_bad_rows(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert found.filter("table_name = 'order_details'").count() == 0
    assert found.filter("table_name = 'products'").count() > 0
    assert quality.clean_rows(spark, f"{tmp_path}/out", "order_details").count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (quality.run_duplicate_keys, quality.DUPLICATE_KEYS_SQL),
        (quality.run_orphan_rows, quality.ORPHAN_ROWS_SQL),
        (quality.run_column_violations, quality.COLUMN_VIOLATIONS_SQL),
        (quality.run_order_total_mismatches, quality.ORDER_TOTAL_MISMATCHES_SQL),
        (quality.run_line_price_mismatches, quality.LINE_PRICE_MISMATCHES_SQL),
        (quality.run_delivery_date_violations, quality.DELIVERY_DATE_VIOLATIONS_SQL),
        (quality.run_unsold_products, quality.UNSOLD_PRODUCTS_SQL),
        (quality.run_inactive_users, quality.INACTIVE_USERS_SQL),
        (quality.run_product_sell_through, quality.PRODUCT_SELL_THROUGH_SQL),
    ],
)
def test_quality_jobs_match_sql_on_dirty_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
