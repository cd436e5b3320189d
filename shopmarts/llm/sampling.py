"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _lowest(known: DataFrame, rows: int) -> DataFrame:
    """``known`` without rows whose hash is too high to be among the ``rows`` lowest of their label.

    Hashes are spread evenly, so a share holding twice the rows on average,
    and 100 more, holds ``rows`` of them with near certainty.  The ``rows`` most
    frequent labels are broadcast; any further one is rare and stays whole.
    """
    frequent = known.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 2 * rows + 100)
    frequent = frequent.orderBy(F.desc("_n"), "label").limit(rows)
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = F.col("_n").isNull() | (place <= (2 * rows + 100) / F.col("_n"))
    return known.join(F.broadcast(frequent), "label", "left").filter(low).drop("_n")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, alike: bool = False) -> DataFrame:
    """(doc_id, text, label) for up to ``most_rows`` labelled documents, chosen
    by a hash of their id.  Rows without an id, a text or a label are left out.
    With ``alike`` rare labels are taken first, so that each has as many rows as
    the others, or all it has.

    Only ids and labels are sorted; the chosen ones, at most ``most_rows``
    small rows, are broadcast to the scan of the texts.  Of a label with many
    more rows than that, only the share with the lowest hashes is ranked, so
    that no task ranks all rows of a frequent label.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if alike:
        known = _lowest(known, most_rows)
        known = known.withColumn("_place", F.row_number().over(Window.partitionBy("label").orderBy(*order))).filter(F.col("_place") <= most_rows)
        order.insert(0, F.col("_place"))
    chosen = known.orderBy(*order).limit(most_rows).select("doc_id", "label")
    return docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
