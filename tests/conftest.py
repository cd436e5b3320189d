"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the sample tables (sf0.001, sf0.01, sf0.1 and the small
dirty copy ``odd``) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shopmarts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows sample")
    return path


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(df, rows, columns=None):
    """``df`` holds exactly ``rows`` (any order; decimals compared as numbers)."""
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)
    if columns is not None:
        assert df.columns == list(columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), f"{g} != {w}"


def assert_matches_sql(df, folder: str, sql: str):
    """``df`` equals the result of ``sql`` run by DuckDB over ``folder``'s tables."""
    res = duck_views(folder).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert_same_rows(df, res.fetchall())
