"""Tables changed in place: only what changed is rewritten, and a stop at any moment loses nothing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from conftest import assert_matches_sql, assert_same_rows
from pyspark.sql import functions as F

from shopmarts.operators import marts
from shopmarts.plans import incremental, streams
from shopmarts.plans.marts import USER_STATS_SQL
from shopmarts.sources import buckets
from shopmarts.streaming import jobs
from shopmarts.streaming.sinks import read_keyed, upsert_by_key


def mart_rows(spark, folder):
    return spark.read.parquet(f"{folder}/dm_user_stats.parquet").drop(buckets.BUCKET)


def wanted(spark, source):
    return marts.user_stats(*[spark.read.parquet(f"{source}/{t}.parquet") for t in ("shop_orders", "shop_users")]).collect()


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_updated_mart_equals_a_rebuilt_one(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    assert_matches_sql(incremental.run_incremental_user_mart(spark, folder), folder, USER_STATS_SQL)


@pytest.fixture()
def shop(spark, sf001, tmp_path):
    """A shop of which a few orders change: one moves to another customer, one vanishes, one is new."""
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    orders, users = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("shop_orders", "shop_users"))
    ids = [r.order_id for r in orders.orderBy("order_id").limit(3).collect()]
    user = users.agg(F.min("user_id")).first()[0]
    incremental.build_user_mart(orders, users, target)
    changed = orders.filter(F.col("order_id") != ids[0]).withColumn("user_id", F.when(F.col("order_id") == ids[1], user).otherwise(F.col("user_id")))
    new = orders.filter(F.col("order_id") == ids[2]).withColumn("order_id", F.lit(-5).cast("bigint")).withColumn("status", F.lit(None).cast("string"))
    changed.unionByName(new).write.parquet(f"{source}/shop_orders.parquet")
    users.write.parquet(f"{source}/shop_users.parquet")
    return source, target


def test_untouched_buckets_keep_their_files(spark, shop):
    source, target = shop
    before = files(f"{target}/dm_user_stats.parquet")
    touched = {r.table_name: r.buckets for r in incremental.update_user_mart(spark, source, target).collect()}
    assert 1 <= touched["dm_user_stats"] <= 4
    assert len(before - files(f"{target}/dm_user_stats.parquet")) <= touched["dm_user_stats"]
    assert_same_rows(mart_rows(spark, target), wanted(spark, source))
    after = files(target)
    assert {r.buckets for r in incremental.update_user_mart(spark, source, target).collect()} == {0}
    assert files(target) == after


@pytest.mark.parametrize("lost", ["before the plan", "between the tables", "in the middle of a table"])
def test_a_stop_at_any_moment_applies_nothing_twice(spark, shop, monkeypatch, lost):
    source, target = shop
    with monkeypatch.context() as patch:
        if lost == "before the plan":
            patch.setattr(buckets, "_write_plan", lambda *_: (_ for _ in ()).throw(RuntimeError("stop")))
        else:
            patch.setattr(buckets, "finish_replacement", lambda *_: (_ for _ in ()).throw(RuntimeError("stop")))
        with pytest.raises(RuntimeError):
            incremental.update_user_mart(spark, source, target)
    if lost != "before the plan":
        plan = spark.read.parquet(f"{target}/dm_user_stats_pending.parquet/plan").collect()
        done = [r for r in plan if r.filled and r.path.endswith("dm_user_stats.parquet")]
        for r in done if lost == "between the tables" else done[:1]:
            new = spark.read.parquet(f"{target}/dm_user_stats_pending.parquet/{r.step}").filter(F.col(buckets.BUCKET) == r.bucket)
            new = new.drop(buckets.BUCKET) if lost == "between the tables" else new.drop(buckets.BUCKET).limit(0)
            new.write.mode("overwrite").parquet(f"{r.path}/{buckets.BUCKET}={r.bucket}")
    incremental.update_user_mart(spark, source, target)
    assert_same_rows(mart_rows(spark, target), wanted(spark, source))


def test_a_replayed_batch_finds_the_rows_that_a_stop_deleted(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "keyed")
    upsert_by_key(spark.range(500).selectExpr("id", "'old' v"), path, ["id"], buckets=4)
    batch = spark.range(3).selectExpr("id", "'new' v")
    with monkeypatch.context() as patch:
        patch.setattr(buckets, "finish_replacement", lambda *_: (_ for _ in ()).throw(RuntimeError("stop")))
        with pytest.raises(RuntimeError):
            upsert_by_key(batch, path, ["id"], buckets=4)
    touched = batch.select(buckets.bucket_of(["id"], 4)).first()[0]
    read_keyed(spark, path).limit(0).write.mode("overwrite").parquet(f"{path}/{buckets.BUCKET}={touched}")  # what Spark deletes first
    upsert_by_key(batch, path, ["id"], buckets=4)
    rows = {r.id: r.v for r in read_keyed(spark, path).collect()}
    assert len(rows) == 500 and {i for i, v in rows.items() if v == "new"} == {0, 1, 2}


CHANGES = "change_id long, order_id long, status string, changed_at timestamp_ntz"


def test_alerts_follow_late_changes(spark, tmp_path):
    day = lambda d, hour=0: datetime(2024, 3, d, hour)
    batches = [
        [(1, 1, "Delivery", day(1)), (2, 2, " delivery ", day(2)), (1, 1, "Delivery", day(1))],
        [(3, 3, "Delivery", day(6))],  # the clock passes order 1's deadline
        [(4, 1, "Completed", day(3)), (5, 2, "Completed", day(9))],  # order 1 was in time after all
        [(6, 3, "Delivery", day(10, 1))],  # sent again: the first delivery took too long
    ]
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = spark.readStream.schema(CHANGES).parquet(str(tmp_path / "log"))
        jobs.start_overdue_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "checkpoint")).awaitTermination()
        seen.append({r.order_id: r.resolved_at for r in spark.read.parquet(str(tmp_path / "alerts")).collect()})
    assert seen == [{}, {1: None}, {2: day(9)}, {2: day(9), 3: day(10, 1)}]


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_alerts_match_sql(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    assert_matches_sql(streams.run_overdue_order_alerts(spark, folder), folder, streams.OVERDUE_ORDER_ALERTS_SQL)
