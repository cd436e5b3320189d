"""Jobs that write to a database give the same rows as with a parquet target.

No database runs here: tables of the database store are kept in a folder instead.
"""

from __future__ import annotations

import os
from datetime import date

import pytest
from conftest import assert_matches_sql, assert_same_rows
from pyspark.sql import functions as F

from shopmarts.plans import changes, lifecycle, quality
from shopmarts.schemas import SOURCE_TABLES
from shopmarts.sources import store

DATABASE = store.jdbc_store("jdbc:postgresql://db/marts")


@pytest.fixture
def tables(monkeypatch, tmp_path):
    folder = store.parquet_store(str(tmp_path), suffix="")
    write, read = store.overwrite_table, store.read_table

    def overwrite_table(df, dst, table, keep_ddl=False):
        assert not [t for _, t in df.dtypes if t.startswith(("array", "map", "struct"))], "databases take plain columns only"
        write(df, folder if dst == DATABASE else dst, table, keep_ddl)

    def read_table(spark, src, table, schema=None, partitioning=None):
        return read(spark, folder if src == DATABASE else src, table, schema, partitioning)

    for module in (store, changes, lifecycle, quality):
        monkeypatch.setattr(module, "overwrite_table", overwrite_table)
        monkeypatch.setattr(module, "read_table", read_table)
    return tmp_path


def test_one_table_per_past_day(spark, odd, tables):
    days = ("2023-12-30", "2024-01-08")
    found = lifecycle.run_backfill_order_snapshots(spark, odd, DATABASE, *days)
    sql = f"SELECT * FROM ({lifecycle.BACKFILL_ORDER_SNAPSHOTS_SQL}) WHERE snapshot_date BETWEEN '{days[0]}' AND '{days[1]}'"
    assert_matches_sql(found, odd, sql)
    assert sorted(os.listdir(tables))[0] == "dm_order_stats_2023_12_30" and len(os.listdir(tables)) == 10
    before = found.filter(F.col("snapshot_date") == F.lit(date(2023, 12, 30))).collect()
    lifecycle.run_backfill_order_snapshots(spark, odd, DATABASE, "2024-01-08", "2024-01-09")
    assert len(os.listdir(tables)) == 11
    again = store.read_snapshots(spark, DATABASE, "dm_order_stats", [days[0]]).select(*found.columns)
    assert_same_rows(again, before)


def test_clean_and_bad_rows_get_a_table_each(spark, odd, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parquet"))
    want = quality.run_quarantine_bad_rows(spark, odd, folder).collect()
    assert_same_rows(quality.run_quarantine_bad_rows(spark, odd, DATABASE), want)
    for table in SOURCE_TABLES:
        clean = quality.clean_rows(spark, DATABASE, table)
        assert_same_rows(clean, quality.clean_rows(spark, folder, table).collect())
        stored = spark.read.parquet(f"{odd}/{table}.parquet").distinct().count()
        assert clean.count() + spark.read.parquet(f"{tables}/quarantined_{table}").count() == stored


def test_order_lines_are_one_table(spark, odd, tables):
    assert_matches_sql(changes.run_order_line_facts(spark, odd, DATABASE), odd, changes.ORDER_LINE_FACTS_SQL)
    assert os.listdir(tables) == ["order_line_facts"]
