"""Quality of documents by the votes of their nearest labelled neighbours.

A text is described by its terms: its words, the shapes of its words ("Aa.",
"A!", "0-0") and how often a word repeats the one before.  Latent-semantic
vectors come from the leading singular vectors of the labelled documents'
terms.  The labelled vectors are broadcast; every document is compared with
all of them, and its nearest neighbours vote with their labels, each vote
weighing as much as the two vectors are alike (cosine).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.sampling import labelled_sample
from shopmarts.llm.texts import map_texts
from shopmarts.sources.workspace import cut_lineage, discard

MARKS = ".,;:!?\"'()[]«»“”„¿¡"
REPEAT = "~="
RUN = re.compile(r"(.)\1+")
#: Similarities computed at once, which bounds a task's memory.
SIMILARITIES_AT_ONCE = 8_000_000


def shape(word: str) -> str:
    """The kinds of characters in a word, runs written once; ``~`` keeps shapes and words apart."""
    kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return "~" + RUN.sub(r"\1", "".join(kinds))


def terms(text: str | None) -> Counter[str]:
    """How often each term occurs in a text."""
    words = (text or "").split()
    found: Counter[str] = Counter()
    for word, n in Counter(words).items():
        found[word.lower().strip(MARKS)] += n
        found[shape(word)] += n
    found[REPEAT] = sum(a == b for a, b in zip(words, words[1:]))
    return +found


@dataclass(frozen=True)
class NeighbourModel:
    """``places``: the latent vector of each known term; ``vectors`` (unit
    length) and ``labels`` of the labelled documents."""

    places: dict[str, np.ndarray]
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


class Embedder:
    """Turns texts into latent vectors of unit length; zero for a text without known terms.

    A text's vector is the mean of its words' vectors, so words are looked
    up once per worker and texts of any length take little memory.
    """

    def __init__(self, places: dict[str, np.ndarray], remembered_letters: int = 10_000_000):
        self.places, self.remembered_letters = places, remembered_letters
        self.nowhere = np.zeros(len(next(iter(places.values()), np.zeros(1))), np.float32)
        self.numbers: dict[str, int] = {}
        self.letters = 0
        self.table = np.zeros((1024, len(self.nowhere)), np.float32)

    def _learn(self, words: set[str]) -> None:
        start, end = len(self.numbers), len(self.numbers) + len(words)
        if end > len(self.table):
            self.table = np.concatenate([self.table[:start], np.zeros((2 * end - start, self.table.shape[1]), np.float32)])
        for number, word in enumerate(words, start):
            self.numbers[word] = number
            self.table[number] = self.places.get(word.lower().strip(MARKS), self.nowhere) + self.places.get(shape(word), self.nowhere)
            self.letters += len(word)

    def embed(self, text: str | None) -> np.ndarray:
        if self.letters > self.remembered_letters:
            self.numbers.clear()
            self.letters = 0
        words = (text or "").split()
        self._learn(set(words).difference(self.numbers))
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        distinct, counts = np.unique(numbers, return_counts=True)
        total = counts.astype(np.float32) @ self.table[distinct]
        total = total + np.count_nonzero(numbers[1:] == numbers[:-1]) * self.places.get(REPEAT, self.nowhere)
        return total / max(float(np.linalg.norm(total)), 1e-12)


def votes(vectors: np.ndarray, model: NeighbourModel) -> np.ndarray:
    """The neighbours' mean label per vector, weighted by cosine; 0 without any similar neighbour."""
    scores, k = np.zeros(len(vectors)), min(model.neighbours, len(model.labels))
    rows = max(1, SIMILARITIES_AT_ONCE // max(1, len(model.labels)))
    for start in range(0, len(vectors) if k else 0, rows):
        alike = vectors[start : start + rows] @ model.vectors.T
        nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(alike, nearest, axis=1), 0, None).astype(float)
        scores[start : start + rows] = (weight * model.labels[nearest]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)
    return np.clip(scores, 0, 1)


def _vocabulary(sample: DataFrame, most_terms: int, least_documents: int) -> dict[str, int]:
    """The terms that most documents of the sample have, with their numbers of documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(term for text in batch["text"] for term in terms(text))
            yield pd.DataFrame({"term": list(seen), "n": list(seen.values())})

    counted = sample.select("text").mapInPandas(run, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    rows = counted.filter(F.col("n") >= least_documents).orderBy(F.desc("n"), "term").limit(most_terms).collect()
    return {r["term"]: r["n"] for r in rows}


def latent_places(rows: list[tuple[np.ndarray, np.ndarray]], rarity: np.ndarray, dimensions: int) -> np.ndarray:
    """One latent vector per term: the leading right singular vectors of the
    documents' unit term vectors, scaled by each term's ``rarity``."""
    squares = np.zeros((len(rarity),) * 2)
    for start in range(0, len(rows), 1_000):
        block = np.zeros((len(rows[start : start + 1_000]), len(rarity)))
        for line, (ids, counts) in zip(block, rows[start : start + 1_000]):
            line[ids] = counts * rarity[ids]
        block /= np.maximum(np.linalg.norm(block, axis=1, keepdims=True), 1e-12)
        squares += block.T @ block
    _, axes = np.linalg.eigh(squares)
    return (axes[:, ::-1][:, :dimensions] * rarity[:, None]).astype(np.float32)


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    neighbours: int = 15,
    dimensions: int = 32,
    most_terms: int = 2_000,
    least_documents: int = 5,
    most_rows: int = 20_000,
) -> NeighbourModel:
    """Place up to ``most_rows`` labelled documents (``label`` 0 or 1) in the latent space.

    The space is spanned by the ``most_terms`` commonest terms of that
    sample; only their counts per sampled document reach the driver.
    """
    sample = cut_lineage(labelled_sample(docs, labels, label, most_rows).select(F.col("doc_id").cast("string").alias("doc_id"), "text", "label"))
    known = _vocabulary(sample, most_terms, least_documents)
    numbers = {term: i for i, term in enumerate(known)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [{numbers[t]: n for t, n in terms(text).items() if t in numbers} for text in batch["text"]]
            ids, counts = [list(f) for f in found], [list(f.values()) for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"].astype("float64"), "ids": ids, "counts": counts})

    rows = sample.mapInPandas(run, "doc_id string, label double, ids array<int>, counts array<int>").toPandas()
    discard(sample)
    if not known or rows.empty:
        return NeighbourModel({}, np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    rows = rows.sort_values(["doc_id", "label"], ignore_index=True)
    rarity = 1 + np.log((len(rows) + 1) / (np.array(list(known.values())) + 1))
    pairs = [(np.asarray(i, np.int64), np.asarray(c, float)) for i, c in zip(rows["ids"], rows["counts"])]
    places = latent_places(pairs, rarity, dimensions)
    vectors = np.array([c.astype(np.float32) @ places[i] for i, c in pairs])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return NeighbourModel(dict(zip(known, places)), vectors, rows["label"].to_numpy(), neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """(doc_id, score) per row of ``docs``, score from 0 to 1: the weighted
    share of neighbours labelled 1.

    Texts without any known term, null and empty ones included, resemble no
    document and score 0, as do all texts if nothing was labelled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        embedder = Embedder(shared.value.places)
        for batch in batches:
            vectors = np.array([embedder.embed(t) for t in batch["text"]], np.float32).reshape(len(batch), -1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": votes(vectors, shared.value)})

    return map_texts(docs, run, "score double")
