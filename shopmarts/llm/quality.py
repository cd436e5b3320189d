"""Quality rules: document statistics judged by boosted trees.

Two fixed rules reject what is too short or mostly repeats itself.  All other
documents are judged by gradient-boosted trees over their statistics, trained
on labelled documents.  More repetition and more symbols can only lower a
document's score; monotonic constraints on those features see to that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.boosting import Scorer, train
from shopmarts.llm.sampling import labelled_sample
from shopmarts.llm.texts import map_texts

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and in which direction it may move the score.
FEATURES = {
    "words": 0,
    "characters per word": 0,
    "symbols per character": -1,
    "repeated lines": -1,
    "repeated words": -1,
    "capitals per character": 0,
    "digits per character": 0,
    "marks per character": -1,
    "exclamations per word": -1,
    "distinct words": 0,
}


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that stand in the text more than once."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    repeated = np.zeros(len(words) + 1, np.int64)
    at = np.array([i for i, w in enumerate(windows) if times[w] > 1])
    repeated[at] += 1
    np.subtract.at(repeated, np.minimum(at + window, len(words)), 1)
    return int((repeated.cumsum()[:-1] > 0).sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the values of ``FEATURES``."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        symbols = int(np.isin(np.frombuffer(data, np.uint8), SYMBOLS).sum())
        return [0, 0, symbols, 0, 0], [0.0] * len(FEATURES)
    letters = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    # Every code point has one byte that is no continuation (0x80 to 0xBF).
    chars = int(letters.sum() - letters[0x80:0xC0].sum() - letters[SPACES].sum())
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    symbols, repeats, n = int(letters[SYMBOLS].sum()), repeated_words(words), len(words)
    doubled = len(lines) - len(set(lines))
    marks = letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum()
    values = [
        n,
        chars / n,
        symbols / chars,
        doubled / len(lines),
        repeats / n,
        letters[65:91].sum() / chars,
        letters[48:58].sum() / chars,
        marks / chars,
        letters[33] / n,
        len(set(words)) / n,
    ]
    return [n, chars, symbols, doubled, repeats], [float(v) for v in values]


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Scorer:
    """Train the trees on up to ``most_rows`` labelled documents (label ``quality``, 0 or 1).

    The statistics are computed where the documents are; only these numbers,
    one short row per sampled document, reach the driver.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].astype("float64"), "values": [statistics(t)[1] for t in batch["text"]]})

    rows = labelled_sample(docs, labels, "quality", most_rows).mapInPandas(run, "label double, values array<double>").toPandas()
    rows["values"] = rows["values"].map(tuple)
    rows = rows.sort_values(["values", "label"])  # the fit must not depend on the order of arrival
    return train(np.array(rows["values"].tolist()).reshape(-1, len(FEATURES)), rows["label"].to_numpy(), list(FEATURES.values()))


def judge_quality(docs: DataFrame, model: Scorer, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts, base_failed, quality (0 to 1) and kept.

    ``base_failed`` marks texts with fewer than ``least_words`` words or more
    than ``most_repeated`` of them in repeated windows; null and empty texts
    are among them.  ``kept`` documents pass that and score one half or more.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [statistics(t) for t in batch["text"]]
            if found:
                out = pd.DataFrame([f[0] for f in found], columns=list(COUNTS))
                out.insert(0, "doc_id", batch["doc_id"].to_numpy())
                yield out.assign(quality=model.probability(np.array([f[1] for f in found])))

    judged = map_texts(docs, run, ", ".join([*(f"{name} bigint" for name in COUNTS), "quality double"]))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5))
