"""Language of every word in code-switched text, by a linear-chain conditional random field.

A word's features are its first and last letters, its letter n-grams and the
word itself, which acts as a learned lexicon.  Learned transitions say how
likely a text changes its language between two words.  The forward-backward
algorithm turns both into the probability of each language at each word, given
the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.sampling import labelled_sample
from shopmarts.llm.texts import map_texts

BUCKETS = 1 << 16
#: Longer words, and text without spaces, are labelled in pieces of so many letters.
PIECE, TAIL = 12, 3
#: Training sequences: stretches of neighbouring words of one document each.
STRETCH, STRETCHES = 8, 4


def word_features(words: list[str]) -> np.ndarray:
    """Hashed features, one row per word: prefixes and suffixes of one to three
    letters, its bigrams and trigrams, and the word."""
    n = len(words)
    head = np.array([w[:PIECE] for w in words], f"U{PIECE}").view(np.uint32).reshape(n, PIECE).astype(np.uint64)
    tail = np.array([w[::-1][:TAIL] for w in words], f"U{TAIL}").view(np.uint32).reshape(n, TAIL).astype(np.uint64)
    length = np.array([len(w) for w in words], np.uint64)
    a, b, c, d = (np.uint64(p) for p in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    found = [head[:, 0] * a + np.uint64(1), (head[:, 0] * a + head[:, 1]) * a + np.uint64(2), ((head[:, 0] * a + head[:, 1]) * a + head[:, 2]) * a + np.uint64(3)]
    found += [tail[:, 0] * b + np.uint64(1), (tail[:, 0] * b + tail[:, 1]) * b + np.uint64(2), ((tail[:, 0] * b + tail[:, 1]) * b + tail[:, 2]) * b + np.uint64(3)]
    pairs = head[:, :-1] * c + head[:, 1:]
    found += [*(pairs * c + np.uint64(1)).T, *((pairs[:, :-1] * c + head[:, 2:]) * c + np.uint64(2)).T]
    whole = length
    for column in (*head.T, *tail.T):
        whole = whole * d + column
    found.append(whole * d)
    mixed = np.stack(found, axis=1) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (BUCKETS, languages)
    change: np.ndarray  # (languages, languages), log weight of going from one to the next

    def word_scores(self, words: list[str]) -> np.ndarray:
        ids = word_features(words)
        out = np.zeros((len(words), len(self.languages)))
        for column in ids.T:
            out += self.weights[column]
        return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each label at each word of many sequences; with it, what
    the words up to each word say about its label, and what that word and
    those after it say.

    ``scores`` holds the words of all sequences one after another.  All
    sequences advance together, one word a step; those that have ended drop out.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    local, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(change - change.max())
    ahead, behind = np.empty_like(local), np.ones_like(local)
    now = None
    for t in range(longest):
        at = first[: active[t]] + t
        now = local[at] if now is None else (now[: active[t]] @ step) * local[at]
        now /= now.sum(axis=1, keepdims=True)
        ahead[at] = now
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        back = (behind[at + 1] * local[at + 1]) @ step.T
        behind[at] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), ahead, local * behind


def spoken_words(text: str | None) -> list[str]:
    """Lower-case words in pieces of up to ``PIECE`` letters; what has no letter at a word's ends is cut off."""
    words = (token.strip("0123456789.,;:!?'\"()[]{}<>#*$%&|@+-_=/\\") for token in (text or "").lower().split())
    return [piece for w in words for piece in ([w] if len(w) <= PIECE else (w[i : i + PIECE] for i in range(0, len(w), PIECE))) if piece]


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def fit_languages(docs: DataFrame, most_rows: int = 6_000, passes: int = 4, seed: int = 7) -> LanguageModel:
    """Train on up to ``most_rows`` documents with a known ``lang``, as many of each language as there are.

    Each gives up to ``STRETCHES`` stretches of ``STRETCH`` words from all
    over its text.  Stretches of different documents are chained to
    code-switched sequences, from which the field learns its transitions.
    """
    labels = docs.select("doc_id", "lang").groupBy("doc_id").agg(F.min("lang").alias("lang"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, lang, text in zip(batch["doc_id"], batch["label"], batch["text"]):
                words = spoken_words(text)
                if 0 < len(words) < STRETCH:  # a short text is read again from its start
                    words = (words * STRETCH)[:STRETCH]
                starts = np.linspace(0, max(0, len(words) - STRETCH), STRETCHES).astype(int)
                rows += [(str(doc_id), lang, words[s : s + STRETCH]) for s in np.unique(starts) if words]
            yield pd.DataFrame(rows, columns=["doc", "lang", "words"])

    taken = labelled_sample(docs, labels, "lang", most_rows, alike=True).mapInPandas(run, "doc string, lang string, words array<string>").toPandas()
    taken["words"] = taken["words"].map(tuple)
    taken = taken.sort_values(["doc", "words"]).reset_index(drop=True)
    languages = sorted(taken["lang"].unique())
    model = LanguageModel(languages, np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2))
    if not languages:
        return model
    rng = np.random.default_rng(seed)
    label = np.searchsorted(languages, taken["lang"]).repeat(STRETCH).reshape(-1, STRETCH)
    ids = word_features([w for words in taken["words"] for w in words]).reshape(len(taken), STRETCH, -1)
    speed_w, speed_c = np.full_like(model.weights, 1e-6), np.full_like(model.change, 1e-6)
    joined = 4
    for _ in range(passes):
        # Most neighbours in a chain share their language, some do not.
        by_language = np.argsort(label[:, 0] + rng.random(len(label)) * 1.3, kind="stable")
        chains = [by_language[i : i + joined] for i in range(0, len(by_language) - joined + 1, joined)] or [by_language]
        rng.shuffle(chains)
        for k in range(0, len(chains), 128):
            chosen = np.concatenate(chains[k : k + 128])
            lengths = np.array([len(c) * STRETCH for c in chains[k : k + 128]])
            x, y = ids[chosen].reshape(-1, ids.shape[2]), label[chosen].ravel()
            scores = model.weights[x].sum(axis=1)
            p, ahead, onward = forward_backward(scores, lengths, model.change)
            wrong = p.copy()
            wrong[np.arange(len(y)), y] -= 1
            slope = np.stack([np.bincount(x.ravel(), wrong[:, j].repeat(x.shape[1]), BUCKETS) for j in range(len(languages))], axis=1)
            inner = np.setdiff1d(np.arange(len(y) - 1), np.cumsum(lengths) - 1)
            expected = ahead[inner][:, :, None] * np.exp(model.change)[None] * onward[inner + 1][:, None, :]
            expected /= expected.sum(axis=(1, 2), keepdims=True)
            turn = expected.sum(axis=0)
            np.subtract.at(turn, (y[inner], y[inner + 1]), 1)
            for values, g, speed in ((model.weights, slope, speed_w), (model.change, turn, speed_c)):
                speed += g**2
                values -= 0.3 * g / np.sqrt(speed)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """(doc_id, lang, score, shares) per row of ``docs``.

    ``shares`` maps each language to its part of the text, every word
    counting with its letters; ``lang`` has the largest part and ``score`` is
    that part.  Texts that are null or have no letter, and all texts if the
    model has no language, are ``unknown`` with score 0.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch["text"].str.len().fillna(0).cumsum() // 2_000_000
            for _, rows in batch.groupby(part, sort=False):
                yield _identify(rows, model, unknown)

    return map_texts(docs, run, "lang string, score double, shares map<string, double>")


def _identify(rows: pd.DataFrame, model: LanguageModel, unknown: str) -> pd.DataFrame:
    texts = [t if model.languages and has_letter(t) else None for t in rows["text"]]
    words = [spoken_words(t) or ([t] if t else []) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    shares = np.zeros((len(rows), max(1, len(model.languages))))
    if lengths.sum():
        place, distinct = pd.factorize(np.array([w for doc in words for w in doc], dtype=object))
        p, _, _ = forward_backward(model.word_scores(list(distinct))[place], lengths, model.change)
        p *= np.array([len(w) for w in distinct], float)[place][:, None]
        full = np.flatnonzero(lengths)
        shares[full] = np.add.reduceat(p, (np.cumsum(lengths) - lengths)[full])
        shares[full] /= shares[full].sum(axis=1, keepdims=True)
    best = shares.argmax(axis=1)
    known = lengths > 0
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"].to_numpy(),
            "lang": [model.languages[b] if k else unknown for b, k in zip(best, known)],
            "score": shares[np.arange(len(rows)), best],
            "shares": [dict(zip(model.languages, s.tolist())) if k else {} for s, k in zip(shares, known)],
        }
    )
