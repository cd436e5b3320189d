"""Voting by neighbours; all texts are made up for the test."""

from __future__ import annotations

import os

import numpy as np

from shopmarts.llm import jobs, neighbours

LABELS = "doc_id bigint, quality int"


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.quality_votes(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"] and scored.count() == 1000
    tested = scored.filter("held_out").join(jobs.read(spark, folder, "labels"), "doc_id").collect()
    right = {label: [r.predicted == label for r in tested if r.quality == label] for label in (0, 1)}
    assert np.mean(right[1]) > 0.95 and np.mean(right[0]) > 0.8


def test_votes_equal_a_plain_version():
    rng = np.random.default_rng(1)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    model = neighbours.NeighbourModel({}, unit(rng.standard_normal((50, 4))), rng.integers(0, 2, 50).astype(float), 7)
    vectors = np.vstack([unit(rng.standard_normal((30, 4))), np.zeros((1, 4), np.float32)])
    for vector, score in zip(vectors, neighbours.votes(vectors, model)):
        nearest = sorted(((float(v @ vector), label) for v, label in zip(model.vectors, model.labels)), reverse=True)[:7]
        weights = [max(0.0, alike) for alike, _ in nearest]
        plain = sum(w * label for w, (_, label) in zip(weights, nearest)) / sum(weights) if any(weights) else 0.0
        assert abs(plain - score) < 1e-5


def test_a_text_lies_where_its_terms_lie():
    rng = np.random.default_rng(2)
    text = "Good good words, WORDS!! 12-30 good good\nend. " * 3
    places = {term: rng.standard_normal(5).astype(np.float32) for term in neighbours.terms(text)}
    plain = sum(n * places[term] for term, n in neighbours.terms(text).items())
    forgetful = neighbours.Embedder(places, remembered_letters=1)
    for _ in range(3):
        assert np.allclose(forgetful.embed(text), plain / np.linalg.norm(plain), atol=1e-5)
    assert not neighbours.Embedder(places).embed(None).any()


def test_odd_rows(spark):
    texts = [None, "", " \n", "a" * 200_000, "word " * 50_000, "plain words stand here", "plain words stand here", "!!! ###"]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, label string, ids string")
    labels = spark.createDataFrame([(4, 0), (6, 1), (7, None), (None, 1), (99, 1)], LABELS)
    model = neighbours.fit_neighbours(docs, labels, least_documents=1)
    scored = neighbours.score_quality(docs, model).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in scored if r.doc_id in (0, 1, 2)} == {0.0}
    nothing = neighbours.fit_neighbours(docs, labels.limit(0))
    assert {r.score for r in neighbours.score_quality(docs, nothing).collect()} == {0.0}
    assert neighbours.score_quality(docs.limit(0), model).count() == 0
