"""Helpers of the text operators: Python functions over texts, and values computed once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """doc_id and ``columns`` for what ``run`` makes of batches with doc_id and text.

    pandas holds whole numbers as floats when a null is among them, which
    changes large ids; in ``run`` all ids are therefore strings.
    """
    schema = T.StructType([T.StructField("doc_id", T.StringType()), *T.StructType.fromDDL(columns)])
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]
