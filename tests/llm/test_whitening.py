"""Whitening against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from shopmarts.llm.whitening import bidiagonalize, fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((400, 12)) * np.linspace(1, 4, 12) @ np.linalg.qr(rng.standard_normal((12, 12)))[0] + 1e6
    found = fit_whitening(table(spark, data), components=5)
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    assert np.allclose(found.variances, values[::-1][:5], rtol=1e-9)
    assert np.allclose(np.abs(np.sum(found.components * axes[:, ::-1].T[:5], axis=1)), 1, atol=1e-9)
    assert found.total_variance == pytest.approx(values.sum(), rel=1e-9) and found.error < 1e-9
    white = np.array([r.embedding for r in whiten(table(spark, data), found).orderBy("vec_id").collect()])
    assert np.allclose(white.mean(axis=0), 0, atol=1e-8) and np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-8)


def test_repeated_variances_and_missing_directions():
    axes = np.linalg.qr(np.random.default_rng(2).standard_normal((8, 8)))[0]
    wanted = np.array([3, 3, 3, 2, 2, 1, 0, 0.0])
    table = np.diag(wanted) @ axes
    rights, small = bidiagonalize(lambda c: table.T @ (table @ c), 8, 8)
    assert np.allclose(rights @ rights.T, np.eye(8), atol=1e-12)
    assert np.allclose(np.linalg.svd(small)[1], wanted, atol=1e-6)


def test_few_steps_find_the_leading_directions():
    table = np.random.default_rng(3).standard_normal((500, 200)) * 0.9 ** np.arange(200)
    rights, small = bidiagonalize(lambda c: table.T @ (table @ c), 200, 40)
    assert np.allclose(np.linalg.svd(small)[1][:10], np.linalg.svd(table)[1][:10], rtol=1e-6)


def test_odd_vectors(spark):
    good = np.random.default_rng(4).standard_normal((20, 3))
    odd = [None, [], [1, None, 2], [1, float("nan"), 2], [1, float("inf"), 2], [1, 2]]
    rows = table(spark, [*good, *odd]).selectExpr("if(vec_id < 2, null, vec_id) vec_id", "embedding", "'x' block", "'y' total")
    found = fit_whitening(rows, components=32)
    assert found.count == 20 and len(found.components) == 3
    white = whiten(rows, found).collect()
    assert len(white) == 26 and sum(r.embedding is None for r in white) == 6 and {r.block for r in white} == {"x"}


def test_equal_vectors_have_no_component(spark):
    for rows in ([[1e6, 2, 3]] * 9, [[1, 2, 3]], [], [None]):
        found = fit_whitening(table(spark, rows))
        assert len(found.components) == 0 and found.error == 0
        assert all(not r.embedding for r in whiten(table(spark, rows), found).collect())
