"""Documents as files of token ids.

A token table holds the ids of all documents in ascending order of doc_id,
cut into blocks.  Each row is one block: a Re-Pair grammar (see
:mod:`shopmarts.llm.grammar`) of the ids of whole documents, the documents'
ids and lengths, and the block's place in the sequence.

Columns: part and start_in_part (ids before the block in its part), doc_ids,
n_tokens (per document, with the end id), base, rules, lengths and symbols
(little-endian 32-bit integers).  ``{path}/parts`` has the number of ids before
each part, ``{path}/blocks`` the blocks.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.llm.grammar import SYMBOL, Grammar, compress, decode_range, expand_all

#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 20
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: Longer words are encoded anew each time, which bounds the memory.
LONGEST_WORD = 64
#: A space between two visible characters always starts a new token, so the
#: text on either side of it can be encoded on its own.
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Words(dict):
    """Ids of words, as little-endian 32-bit integers, found out when first asked for."""

    def __init__(self, learn: Callable[[str], bytes | None]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes | None:
        ids = self.learn(word)
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, given as JSON.

    Words repeat, so each is encoded once and remembered: in ``spaced`` as it
    stands after a space, in ``first`` as it begins a line or text.  Such a
    tokenizer never joins letters with the punctuation or line break after
    them, so what a word is made of is remembered as well.  A special token
    in a text keeps its own id.
    """

    letters = _byte_letters()

    def __init__(self, tokenizer: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = self.tokenizer.get_added_tokens_decoder().values()
        #: Special tokens that white space is part of; texts with them are encoded whole.
        self.wide = [t.content for t in special if t.lstrip or t.rstrip or t.single_word or any(map(str.isspace, t.content))]
        self.model = self.tokenizer.model
        self.spaced, self.first = Words(self._after_space), Words(lambda word: self._learn(word, ""))
        self.marks = Words(self._encode)
        self.line_break = self._encode("\n")

    def _encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _after_space(self, word: str) -> bytes | None:
        """None where the space belongs to longer white space."""
        return None if not word or word[0].isspace() else self._learn(word, " ")

    def _learn(self, word: str, before: str) -> bytes:
        if word.isalpha():  # one piece to the tokenizer, so its model can take it directly
            text = before + word
            return _packed([token.id for token in self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))])
        known = self.spaced if before else self.first
        core = word.rstrip(punctuation)
        if core.isalpha():
            return known[core] + self.marks[word[len(core) :]]
        start, *lines = word.split("\n")
        if lines and all(line and not line[0].isspace() and not line[-1].isspace() for line in (start, *lines)):
            return self.line_break.join([known[start], *map(self.first.__getitem__, lines)])
        return self._encode(before + word)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            if any(token in text for token in self.wide):
                out.append(np.frombuffer(self._encode(text), SYMBOL))
                continue
            for words in (self.spaced, self.first, self.marks):
                if len(words) > self.remembered:
                    words.clear()
            start, *words = text.split(" ")
            try:
                ids = self.first[start] + b"".join(map(self.spaced.__getitem__, words))
            except TypeError:  # None: the text has longer white space
                first, *others = SAFE_SPACE.split(text)
                ids = self.first[first] + b"".join(map(self.spaced.__getitem__, others))
            out.append(np.frombuffer(ids, SYMBOL))
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, remembered: int) -> Encoder:
    """The encoder of this Python worker; the next task that it runs goes on with the words learned so far."""
    return Encoder(tokenizer, remembered)


def _slices(batch: pd.DataFrame, chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Parts of a batch with about ``chars`` characters each, or one longer text."""
    part = batch["text"].str.len().cumsum() // chars
    for _, rows in batch.groupby(part, sort=False):
        yield rows


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, base: int = 1 << 20, remembered: int = REMEMBERED) -> None:
    """Encode every text of ``docs`` and write the token table to ``path``.

    Null texts count as empty; every document ends with ``end_id``, so an
    empty one has just that.  Null doc_ids come first; rows with equal
    doc_ids are neighbours.  ``base`` must be above all token ids.  Workers
    hold the ids of ``remembered`` words; fewer take less memory, but time.  The
    rows are range partitioned, so a run of the job can be repeated part by
    part when an executor is lost.
    """
    id_type = docs.schema["doc_id"].dataType
    with open(tokenizer_file, encoding="utf-8") as file:  # executors need no copy of the file
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("start_in_part", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(T.StringType())),
            T.StructField("n_tokens", T.ArrayType(T.LongType())),
            T.StructField("base", T.LongType()),
            *[T.StructField(name, T.BinaryType()) for name in ("rules", "lengths", "symbols")],
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, start, part = _encoder(tokenizer.value, remembered), 0, 0
        doc_ids: list = []
        ids: list[np.ndarray] = []

        def block() -> pd.DataFrame:
            g = compress(np.concatenate(ids), base)
            packed = [g.rules.astype(SYMBOL).tobytes(), g.lengths.astype(SYMBOL).tobytes(), g.symbols.tobytes()]
            row = [part, start, list(doc_ids), [len(x) for x in ids], base, *packed]
            return pd.DataFrame([row], columns=schema.names)

        held = 0
        for batch in batches:
            for rows in _slices(batch):
                part = int(rows["part"].iloc[0])
                for doc_id, found in zip(rows["doc_id"].tolist(), encoder.encode(rows["text"].tolist())):
                    doc_ids.append(doc_id)
                    ids.append(np.append(found, np.array([end_id], SYMBOL)))
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield block()
                        start, held = start + held, 0
                        doc_ids.clear()
                        ids.clear()
        if ids:
            yield block()

    ranged = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
    ordered = ranged.sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    # pandas would turn whole numbers next to nulls into floats, so ids pass through it as strings.
    blocks = ordered.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(run, schema)
    blocks.withColumn("doc_ids", F.col("doc_ids").cast(T.ArrayType(id_type))).write.parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{path}/blocks")
    # One row per part, however many documents there are.
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).cast("bigint").alias("start")).write.parquet(f"{path}/parts")


def _grammar(row) -> Grammar:
    rules, lengths, symbols = (np.frombuffer(row[name], SYMBOL) for name in ("rules", "lengths", "symbols"))
    return Grammar(int(row["base"]), rules.reshape(-1, 2), lengths.astype(np.int64), symbols)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    blocks, parts = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/parts")
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("start_in_part")).drop("start_in_part", "part")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table: per document its start in the whole sequence, its
    number of ids, and the CRC-32 of its ids as little-endian 32-bit integers."""
    placed = _placed_blocks(spark, path)
    id_type, names = placed.schema["doc_ids"].dataType.elementType, ["doc_id", "start", "n_tokens", "ids_crc32"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                g, counts = _grammar(row), np.array(row["n_tokens"], np.int64)
                data, ends = memoryview(expand_all(g).tobytes()), np.cumsum(counts)
                crc = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                yield pd.DataFrame({"doc_id": list(row["doc_ids"]), "start": row["start"] + ends - counts, "n_tokens": counts, "ids_crc32": crc}, columns=names)

    ids = placed.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    found = ids.mapInPandas(run, "doc_id string, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def read_documents(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """(doc_id, ids) of the given documents; only their ranges are decoded."""
    placed = _placed_blocks(spark, path)
    id_type = placed.schema["doc_ids"].dataType.elementType
    placed = placed.withColumn("wanted", F.transform("doc_ids", lambda d: F.coalesce(d.isin(doc_ids), F.lit(False)))).filter(F.array_contains("wanted", True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                g, ends = _grammar(row), np.cumsum(row["n_tokens"])
                hits = [(d, int(e - n), int(e)) for d, e, n, w in zip(row["doc_ids"], ends, row["n_tokens"], row["wanted"]) if w]
                yield pd.DataFrame({"doc_id": [h[0] for h in hits], "ids": [decode_range(g, *h[1:]).tolist() for h in hits]})

    found = placed.withColumn("doc_ids", F.col("doc_ids").cast("array<string>")).mapInPandas(run, "doc_id string, ids array<bigint>")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))
