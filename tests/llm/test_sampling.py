"""Bounded samples of labelled documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shopmarts.llm.sampling import labelled_sample


def test_frequent_and_rare_labels_have_equal_shares(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 5900, "a").when(F.col("doc_id") < 5990, "b").otherwise("c").alias("label"))
    found = labelled_sample(docs, labels, "label", 100, alike=True).collect()
    assert Counter(r.label for r in found) == {"a": 45, "b": 45, "c": 10}
    # The frequent label gives the documents with the lowest hashes of all.
    lowest = labels.filter("label = 'a'").orderBy(F.xxhash64("doc_id")).limit(45).collect()
    assert {r.doc_id for r in found if r.label == "a"} == {r.doc_id for r in lowest}
