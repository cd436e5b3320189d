"""From raw documents to token files for training, in five stages.

Each stage is a function of (spark, docs, folder) that works on everything the
stage before it kept; ``folder`` has the tables ``labels`` and ``benchmark``.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.llm import decontamination, jobs, mixing, simhash, toxicity
from shopmarts.sources.workspace import new_run_dir

#: Documents that a Python worker gets at once.  Executor and worker each hold a batch several times over.
DOCUMENTS_AT_ONCE = 1_000


def bound_batches(spark: SparkSession) -> None:
    """From now on the session hands ``DOCUMENTS_AT_ONCE`` rows at most to a Python worker; a lower limit stays."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= DOCUMENTS_AT_ONCE:
        spark.conf.set(limit, str(DOCUMENTS_AT_ONCE))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labels finds toxic go."""
    bound_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, jobs.read(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    bound_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    bound_batches(spark)
    return decontamination.drop_contaminated(docs, jobs.read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out until each source has its share of words."""
    bound_batches(spark)
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents become token files; the result lists what the files hold.

    The workers still hold memory of the stages before, so they remember fewer words.
    """
    bound_batches(spark)
    return jobs.token_table(spark, folder, docs, remembered=250_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
