"""Store addressing and guards (JDBC naming is checked without a database)."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from shopmarts.plans import loads
from shopmarts.sources import workspace
from shopmarts.sources.store import (
    JdbcPartitioning,
    jdbc_read_options,
    jdbc_store,
    overwrite_table,
    parquet_store,
    partition_key,
    qualified_name,
    read_table,
    same_table,
    snapshot_name,
)
from shopmarts.sources.workspace import cut_lineage, discard, new_run_dir, shared_dir


def test_jdbc_names_are_quoted_per_database():
    # Made-up connection settings for the test.
    pg = jdbc_store("jdbc:postgresql://db:5432/shop", user="u", password="p", schema="public")
    my = jdbc_store("jdbc:mysql://db:3306/shop")
    assert qualified_name(pg, "Orders") == 'public."Orders"'
    assert qualified_name(my, "Orders") == "`Orders`"
    assert qualified_name(jdbc_store("jdbc:derby:memory:x"), "ORDERS") == "ORDERS"
    assert pg.options["user"] == "u" and "__schema" in pg.options


def test_same_table_detection(spark, tmp_path):
    a = parquet_store(str(tmp_path))
    b = parquet_store(str(tmp_path) + "/")
    assert same_table(a, b, "shop_orders")
    assert not same_table(a, parquet_store(str(tmp_path / "other")), "shop_orders")
    url = "jdbc:postgresql://db:5432/shop"
    assert same_table(jdbc_store(url), jdbc_store(url), "Orders")
    assert not same_table(jdbc_store(url), jdbc_store("jdbc:mysql://db:3306/shop"), "Orders")


def test_overwriting_a_table_the_plan_reads_is_refused(spark, sf001, tmp_path):
    store = parquet_store(str(tmp_path))
    overwrite_table(read_table(spark, parquet_store(sf001), "shop_orders"), store, "shop_orders")
    again = read_table(spark, store, "shop_orders").filter("total_amount > 0")
    with pytest.raises(ValueError, match="reads from it"):
        overwrite_table(again, store, "shop_orders")
    assert read_table(spark, store, "shop_orders").count() > 0


def test_snapshot_names():
    assert snapshot_name("dm_order_stats", "2025-01-02") == "dm_order_stats_2025_01_02"


def test_run_folders_live_below_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(base) and second.startswith(base) and first != second


def test_other_spellings_of_a_path_do_not_destroy_the_source(spark, sf001, tmp_path):
    store = parquet_store(str(tmp_path / "src"))
    overwrite_table(read_table(spark, parquet_store(sf001), "shop_orders"), store, "shop_orders")
    rows = read_table(spark, store, "shop_orders").count()
    os.symlink(tmp_path / "src", tmp_path / "link")
    for other in (f"file://{tmp_path}/src", f"file:{tmp_path}/src/", f"{tmp_path}/x/../src", str(tmp_path / "link")):
        with pytest.raises(ValueError, match="same table"):
            loads.replicate_table(spark, store, other, "shop_orders")
        with pytest.raises(ValueError, match="reads from it"):
            overwrite_table(read_table(spark, store, "shop_orders"), parquet_store(other), "shop_orders")
    assert read_table(spark, store, "shop_orders").count() == rows


def test_database_jobs_refuse_to_write_over_their_input(spark):
    url = "jdbc:postgresql://db:5432/shop"
    with pytest.raises(ValueError, match="reads from it"):
        loads.replace_elsewhere(None, jdbc_store(url), jdbc_store(f"{url}?ssl=true"), "shop_orders")


def test_database_tables_are_read_in_key_ranges():
    store = jdbc_store("jdbc:postgresql://db:5432/shop", user="u", partitions=64, keys={"Users": "id"})
    assert partition_key(store, "Users") == "id" and partition_key(store, "shop_orders") == "order_id"
    with pytest.raises(ValueError, match="key column of Invoices"):
        partition_key(store, "Invoices")
    options = jdbc_read_options(store, "Users", JdbcPartitioning("id", 1, 1000, 64))
    assert options["numPartitions"] == "64" and options["partitionColumn"] == "id" and options["upperBound"] == "1000"
    assert options["dbtable"] == '"Users"' and options["user"] == "u"


def test_work_tables_are_dropped_and_a_shared_folder_is_required(spark, monkeypatch):
    table = cut_lineage(spark.range(5))
    assert table.count() == 5 and os.path.isdir(table._work_path.removeprefix("file:"))
    discard(table)
    assert not os.path.exists(table._work_path.removeprefix("file:"))
    nothing = SimpleNamespace(sparkContext=SimpleNamespace(getConf=dict, getCheckpointDir=lambda: None))
    monkeypatch.setattr(workspace, "_chosen", None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(nothing)
