"""Stock, status history, returns, merged and masked accounts, expected orders."""

from __future__ import annotations

import os

import pytest
from conftest import assert_matches_sql
from pyspark.sql import functions as F

from shopmarts.operators.sequence import running_before
from shopmarts.plans import lifecycle as jobs
from shopmarts.plans import streams
from shopmarts.streaming.jobs import start_order_status
from shopmarts.streaming.sinks import read_keyed
from shopmarts.streaming.sources import table_stream


@pytest.mark.parametrize(
    "run, sql",
    [
        (jobs.run_allocate_stock, jobs.ALLOCATE_STOCK_SQL),
        (jobs.run_monthly_returns, jobs.MONTHLY_RETURNS_SQL),
        (jobs.run_backfill_order_snapshots, jobs.BACKFILL_ORDER_SNAPSHOTS_SQL),
        (jobs.run_merge_customer_accounts, jobs.MERGE_CUSTOMER_ACCOUNTS_SQL),
        (jobs.run_masked_shop_copy, jobs.MASKED_SHOP_COPY_SQL),
        (streams.run_stream_order_status, streams.STREAM_ORDER_STATUS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_match_sql(spark, data_root, run, sql, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(run(spark, path), path, sql)


def test_running_sum_of_a_hot_key(spark):
    rows = [(1 if i % 3 else i, i, i % 7) for i in range(2000)]
    out = running_before(spark.createDataFrame(rows, "k bigint, i bigint, v bigint"), "k", ["i"], "v", "before", 9)
    sums, want = {}, {}
    for k, i, v in rows:
        want[i] = sums.get(k, 0)
        sums[k] = want[i] + v
    assert {r.i: r.before for r in out.collect()} == want


def test_backfill_replaces_only_its_days(spark, odd, tmp_path):
    jobs.run_backfill_order_snapshots(spark, odd, str(tmp_path), "2024-01-01", "2024-01-10")
    again = jobs.run_backfill_order_snapshots(spark, odd, str(tmp_path), "2024-01-05", "2024-01-12")
    assert again.agg(F.countDistinct("snapshot_date")).first()[0] == 8
    assert spark.read.parquet(f"{tmp_path}/dm_order_stats.parquet").select("snapshot_date").distinct().count() == 12


def test_merging_again_finds_nothing(spark, odd, tmp_path):
    first = jobs.run_merge_customer_accounts(spark, odd, str(tmp_path / "a"))
    assert first.agg(F.max("accounts")).first()[0] > 1
    again = jobs.run_merge_customer_accounts(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert again.agg(F.max("accounts")).first()[0] == 1 and again.count() == first.count()


def test_masking_refuses_its_source(spark, odd):
    with pytest.raises(ValueError, match="same table"):
        jobs.run_masked_shop_copy(spark, odd, odd)


def test_order_status_stream_in_any_order(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/order_status_log.parquet")
    folder = tmp_path / "in" / "order_status_log.parquet"
    # The latest changes land first; each start resumes from the checkpoint.
    for late in (False, True):
        part = log.filter((F.col("change_id") % 2 == 0) == F.lit(late)).orderBy(F.desc("changed_at")).coalesce(1)
        part.write.mode("append").parquet(str(folder))
        query = start_order_status(table_stream(spark, str(tmp_path / "in"), "order_status_log", 1), str(tmp_path / "t"), str(tmp_path / "c"))
        query.awaitTermination()
    got = read_keyed(spark, str(tmp_path / "t")).select("order_id", "status", "changed_at", "change_id")
    assert_matches_sql(got, odd, streams.STREAM_ORDER_STATUS_SQL)


def test_expected_orders_beat_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    day = F.col("order_date").cast("date")
    actual = orders.filter((day >= "2024-10-01") & (day < "2024-12-30")).groupBy("user_id").count()
    both = jobs.run_predict_customer_orders(spark, folder).join(actual, "user_id", "left").fillna(0).toPandas()
    error, plain = (both.expected_orders - both["count"]).abs().mean(), (both["count"].mean() - both["count"]).abs().mean()
    assert both.expected_orders.min() >= 0 and error <= 0.75 * plain
    assert abs(both.expected_orders.sum() / both["count"].sum() - 1) <= 0.15
