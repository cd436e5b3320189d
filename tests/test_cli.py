"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from types import SimpleNamespace

from shopmarts.__main__ import jobs, main, store


def test_every_job_is_listed(capsys):
    main(["--list"])
    listed = set(capsys.readouterr().out.split())
    assert {"refresh_marts", "daily_refresh", "stream_order_stats", "generate_shop"} <= listed
    assert listed == set(jobs())


def test_runs_a_job(spark, sf001, capsys):
    main(["order_stats_snapshot", "--source", sf001, "--as-of", "2025-01-02", "--show", "50"])
    out = capsys.readouterr().out
    assert "order_count" in out and "Completed" in out


def test_copies_a_named_table(spark, sf001, tmp_path, capsys):
    main(["replicate_table", "--source", sf001, "--target", str(tmp_path), "--table", "products"])
    assert spark.read.parquet(f"{tmp_path}/products.parquet").count() == spark.read.parquet(f"{sf001}/products.parquet").count()


def test_database_source_from_options():
    args = SimpleNamespace(partitions=8, key=["Users=id"], option=["user=reader"])
    db = store("jdbc:postgresql://db/shop", args)
    assert (db.kind, db.partitions, db.keys, db.options) == ("jdbc", 8, {"Users": "id"}, {"user": "reader"})
