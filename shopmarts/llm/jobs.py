"""Jobs over the ``documents`` table of a folder: each runs one operator with
its production settings and returns one row per document (or per finding)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import decontamination, language, line_dedup, mixing, neighbours, personal_data, quality, secrets, simhash, token_files, toxicity
from shopmarts.llm.sampling import fold
from shopmarts.sources.workspace import new_run_dir

#: Byte-level BPE tokenizer used for token files; looked for in TOKENIZER_DIR unless a path is given.
TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _held_out(folds: int, kept_back: int) -> Column:
    return F.coalesce(fold(folds) == kept_back, F.lit(False))


def _count(kind: str | int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def _span_text(spans: Column, names: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kind = (lambda s: F.element_at(F.array(*map(F.lit, names)), s["kind"] + 1)) if names else (lambda s: s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out for testing."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of each document, and whether it is worth keeping."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return quality.judge_quality(docs, quality.fit_quality(docs, labels)).select("doc_id", *quality.COUNTS, "base_failed", "kept", "quality")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts per pattern and the places of all findings."""
    found = secrets.scan_secrets(read(spark, folder, "documents"))
    counts = [_count(k).alias(f"n_{k}") for k in secrets.BASE_KINDS]
    patterned = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(_span_text(patterned), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per pattern, the places of all findings, and the text without them."""
    found = personal_data.sanitize_personal_data(read(spark, folder, "documents"))
    counts = [_count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.PATTERNS)]
    patterned = F.filter("spans", lambda s: s["kind"] < len(personal_data.PATTERNS))
    text = _span_text(F.col("spans"), personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(_span_text(patterned, personal_data.KINDS), 256).alias("base_sha256"), text.alias("spans"), F.col("text").alias("sanitized"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mixture takes from each document."""
    mixed = mixing.mix(read(spark, folder, "documents").select("doc_id", "text", "source"))
    taken = (F.col("size") * F.col("copies")).cast("bigint").alias("taken")
    return mixed.select("row.doc_id", "size", F.col("source_size").cast("bigint").alias("source_size"), "target", taken, "copies")


def token_table(spark: SparkSession, folder: str, docs: DataFrame | None = None, tokenizer: str | None = None, **options) -> DataFrame:
    """Write all documents as a token table and report what it holds, read back from its files."""
    path = new_run_dir(spark, "tokens")
    docs = read(spark, folder, "documents") if docs is None else docs
    token_files.write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), **options)
    return token_files.token_index(spark, path)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items: how many, which, and the fewest edits."""
    found = decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.size("items").alias("n_items"), F.array_join(F.col("items").cast("array<string>"), ",").alias("items"), "edits")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that earlier documents already have."""
    docs = line_dedup.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "dedup.n_lines", F.size("dedup.removed").alias("n_removed"), "text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document; a third of the documents is held out for testing."""
    docs = read(spark, folder, "documents")
    model = language.fit_languages(docs.filter(fold(3) != 1))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by its nearest labelled neighbours; a fifth of the labels is held out for testing."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scored = neighbours.score_quality(docs, neighbours.fit_neighbours(docs, labels.filter(fold(5) != 0)))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
