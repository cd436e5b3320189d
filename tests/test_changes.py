"""Replica diff and merge, and the partitioned order-line fact table."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

from conftest import assert_matches_sql
from pyspark.sql import functions as F

from shopmarts.operators.facts import order_month
from shopmarts.plans import changes
from shopmarts.sources.store import overwrite_table, parquet_store, read_table
from shopmarts.schemas import ORDERS


def test_replica_diff_matches_sql(spark, odd):
    assert_matches_sql(changes.run_replica_diff(spark, odd), odd, changes.REPLICA_DIFF_SQL)


def test_merge_is_idempotent_and_reports_counts(spark, odd, tmp_path):
    target = parquet_store(str(tmp_path / "target"))
    overwrite_table(spark.read.parquet(f"{odd}/replica_orders.parquet"), target, "replica_orders")
    diff = {r[0]: 0 for r in changes.run_replica_diff(spark, odd).select("change").distinct().collect()}
    for r in changes.run_replica_diff(spark, odd).groupBy("change").count().collect():
        diff[r[0]] = r[1]
    counts = {r[0]: r[1] for r in changes.merge_orders(spark, odd, target).collect()}
    assert counts == diff
    after_first = read_table(spark, target, "replica_orders", ORDERS)
    assert_matches_sql(after_first, odd, changes.MERGE_ORDERS_INTO_REPLICA_SQL)
    again = changes.merge_orders(spark, odd, target)
    assert again.count() == 0
    assert_matches_sql(read_table(spark, target, "replica_orders", ORDERS), odd, changes.MERGE_ORDERS_INTO_REPLICA_SQL)


def _files(folder):
    paths = [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in paths}


def test_merge_replaces_only_changed_buckets(spark, odd, tmp_path):
    target = parquet_store(str(tmp_path / "target"))
    path = target.table_path("replica_orders")
    overwrite_table(spark.read.parquet(f"{odd}/replica_orders.parquet"), target, "replica_orders")
    changes.merge_orders(spark, odd, target)
    before = _files(path)
    source = tmp_path / "source"
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    victim = orders.orderBy("order_id").first().order_id
    orders.filter(F.col("order_id") != victim).write.parquet(str(source / "shop_orders.parquet"))
    report = changes.merge_orders(spark, str(source), target)
    assert [tuple(r) for r in report.collect()] == [("delete", 1)]
    after = _files(path)
    assert len(set(before) - set(after)) == 1 and all(after[f] == before[f] for f in set(before) & set(after))
    assert read_table(spark, target, "replica_orders", ORDERS).count() == orders.count() - 1


def test_merge_resumes_after_a_stop(spark, odd, tmp_path):
    target = parquet_store(str(tmp_path / "target"))
    path = target.table_path("replica_orders")
    changes.write_in_buckets(spark.read.parquet(f"{odd}/replica_orders.parquet"), path, 64)
    shutil.copytree(path, tmp_path / "before")
    total = {r[0]: r[1] for r in changes.merge_orders(spark, odd, target).collect()}
    # As a stop would leave it: some buckets merged, the others as before.
    half = parquet_store(str(tmp_path / "half"))
    for i, bucket in enumerate(sorted(d for d in os.listdir(path) if d.startswith("_bucket="))):
        origin = tmp_path / "before" if i % 2 and (tmp_path / "before" / bucket).exists() else path
        shutil.copytree(os.path.join(origin, bucket), os.path.join(half.table_path("replica_orders"), bucket))
    rest = {r[0]: r[1] for r in changes.merge_orders(spark, odd, half).collect()}
    assert 0 < sum(rest.values()) < sum(total.values())
    assert_matches_sql(read_table(spark, half, "replica_orders", ORDERS), odd, changes.MERGE_ORDERS_INTO_REPLICA_SQL)


def test_order_month_is_not_shuffled(spark):
    dates = [datetime(2024, 5, 1 + i % 28) for i in range(40)] + [datetime(2024, 6, 1), None]
    facts = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "order_detail_id bigint, order_date timestamp_ntz")
    spread = changes.spread_by_month(facts.withColumn("order_month", order_month()))
    above, below = spread._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "order_month" in above and "order_month" not in below
    got = {r.order_detail_id: r.order_month for r in spread.collect()}
    assert got == {i: d and f"{d:%Y-%m}" for i, d in enumerate(dates)}
    tasks = {(r.order_month, r.task) for r in spread.select("order_month", F.spark_partition_id().alias("task")).collect()}
    assert sum(month == "2024-05" for month, _ in tasks) <= changes.FILES_PER_MONTH


def test_order_line_facts_partitioned_by_month(spark, odd, tmp_path):
    out = changes.run_order_line_facts(spark, odd, str(tmp_path))
    assert_matches_sql(out, odd, changes.ORDER_LINE_FACTS_SQL)
    folders = [d for d in os.listdir(tmp_path / "order_line_facts.parquet") if d.startswith("order_month=")]
    assert len(folders) == out.select("order_month").distinct().count()
