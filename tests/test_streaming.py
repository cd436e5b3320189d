"""Streaming jobs fed in several batches with stops and restarts end with
the batch answer."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shopmarts.operators import marts
from shopmarts.operators.lines import dedupe_lines
from shopmarts.streaming import jobs
from shopmarts.streaming.sinks import read_keyed
from shopmarts.streaming.sources import table_stream


def _land(df, folder, parts):
    """Split a table into ``parts`` files that land one after another."""
    chunks = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).cache()
    for i in range(parts):
        chunks.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
    return [f"{folder}/tmp{i}" for i in range(parts)]


def _run_in_stages(spark, tmp_path, tables, start, stages):
    """Land each table's chunks stage by stage; restart the query each time."""
    landing = {t: str(tmp_path / "landing" / f"{t}.parquet") for t in tables}
    chunks = {t: _land(spark.read.parquet(src), str(tmp_path / "chunks" / t), stages) for t, src in tables.items()}
    for t in tables:
        os.makedirs(landing[t], exist_ok=True)
    for stage in range(stages):
        for t in tables:
            for f in os.listdir(chunks[t][stage]):
                if f.endswith(".parquet"):
                    os.link(os.path.join(chunks[t][stage], f), os.path.join(landing[t], f"stage{stage}-{f}"))
        streams = [table_stream(spark, str(tmp_path / "landing"), t, max_files_per_trigger=1) for t in tables]
        query = start(*streams)
        query.awaitTermination()
        assert query.exception() is None


@pytest.fixture()
def orders_path(odd):
    return f"{odd}/shop_orders.parquet"


def test_order_stats_stream_survives_restarts(spark, odd, orders_path, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    _run_in_stages(spark, tmp_path, {"shop_orders": orders_path}, lambda s: jobs.start_order_stats(s, target, ckpt), 3)
    assert_same_rows(spark.read.parquet(target), marts.order_stats(spark.read.parquet(orders_path)).collect())


def test_daily_revenue_stream_counts_late_rows(spark, odd, orders_path, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    _run_in_stages(spark, tmp_path, {"shop_orders": orders_path}, lambda s: jobs.start_daily_revenue(s, target, ckpt), 3)
    want = jobs.daily_order_totals(spark.read.parquet(orders_path)).collect()
    assert_same_rows(spark.read.parquet(target), want)


def test_product_stats_stream_ignores_resent_lines(spark, odd, tmp_path):
    lines_path = f"{odd}/order_details.parquet"
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    _run_in_stages(spark, tmp_path, {"order_details": lines_path}, lambda s: jobs.start_product_stats(s, target, ckpt), 3)
    lines = spark.read.parquet(lines_path)
    want = dedupe_lines(lines).groupBy("product_id").agg(
        F.count(F.lit(1)), F.sum("quantity").cast("bigint"), F.sum("total_price").cast("decimal(20,2)")
    )
    assert_same_rows(read_keyed(spark, target).select("product_id", "order_count", "count_quantity_sold", "sum_price_sold"), want.collect())


def test_user_spend_stream_upserts(spark, odd, orders_path, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    _run_in_stages(spark, tmp_path, {"shop_orders": orders_path}, lambda s: jobs.start_user_spend(s, target, ckpt), 3)
    want = jobs.user_spend(spark.read.parquet(orders_path)).collect()
    got = read_keyed(spark, target).select("user_id", "order_count", "spend", "last_order_date")
    assert_same_rows(got, want)


def test_replicate_stream_exactly_once(spark, odd, orders_path, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    _run_in_stages(spark, tmp_path, {"shop_orders": orders_path}, lambda s: jobs.start_replicate(s, target, ckpt), 3)
    assert_same_rows(spark.read.parquet(target), spark.read.parquet(orders_path).collect())


def test_stream_join_either_side_first(spark, odd, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    tables = {"order_details": f"{odd}/order_details.parquet", "shop_orders": f"{odd}/shop_orders.parquet"}
    _run_in_stages(spark, tmp_path, tables, lambda l, o: jobs.start_lines_with_orders(l, o, target, ckpt), 3)
    want = jobs.lines_with_orders(spark.read.parquet(tables["order_details"]), spark.read.parquet(tables["shop_orders"]))
    got = spark.read.parquet(target).select(*want.columns)
    assert_same_rows(got, want.collect())


def test_stream_join_keeps_waiting_rows_on_disk(spark, odd, tmp_path):
    streams = [table_stream(spark, odd, t) for t in ("order_details", "shop_orders")]
    query = jobs.start_lines_with_orders(*streams, str(tmp_path / "t"), str(tmp_path / "c"))
    query.awaitTermination()
    assert query.exception() is None
    assert not query.lastProgress["stateOperators"]
