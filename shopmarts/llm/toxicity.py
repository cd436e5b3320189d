"""Toxicity by a weighted finite-state grammar over clauses.

A text is read clause by clause.  Each word is first given a symbol: insult,
threat, target (the person spoken to), negation, report (somebody else's words
follow) or plain.  Five transducers, composed into one, then read the clause:

* negation turns an insult or threat shortly after "not" or "never" into a denied one,
* reported speech turns those after "said" or "wrote" into quoted ones,
* target joins insults and threats with the person they are aimed at, before or
  after them,
* insult and threat give the matches their weight; a threat at nobody has none.

A clause scores the weights of its matches times the strength of the words.
What an aimed, lone, denied or quoted match is worth to a whole document is
fitted on labelled documents.

Which words insult is learned as well: words, and stems that a family of
words begins with, that occur almost only in documents labelled toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.sampling import labelled_sample
from shopmarts.llm.texts import map_texts
from shopmarts.llm.transducers import Transducer

SYMBOLS = ("plain", "insult", "threat", "target", "negation", "report", "denied", "quoted", "aimed insult", "aimed threat")

# Function words of the grammar in English, German, French and Spanish.
TARGETS = "you your you're yourself u du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes vosotros"
NEGATIONS = "not no never isn't aren't don't nobody nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote writes called calls claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
THREATS = "kill hurt destroy murder töten umbringen vernichten tuer détruire matar matarte destruir"
#: Insults known without any labelled document.
INSULTS = "idiot moron loser scum clown trash stupid worthless pathetic disgusting"

ENDS = (".", "!", "?", ";", ":")
MARKS = ".,!?;:'\"()[]«»“”„¿¡"

_offences = ("insult", "threat")
#: Three more words after a negation are denied.
NEGATION = Transducer(
    (
        {"negation": (3, "negation", 0.0)},
        *[{"negation": (3, "negation", 0.0), **{o: (left - 1, "denied", 0.0) for o in _offences}} for left in (1, 2, 3)],
    ),
    {1: 0, 2: 1, 3: 2},
)
REPORTED = Transducer(({"report": (1, "report", 0.0)}, {o: (1, "quoted", 0.0) for o in (*_offences, "denied")}), {})
#: State 1: somebody is spoken to; states 2 and 3: an insult or threat waits for its target.
TARGET = Transducer(
    (
        {"target": (1, "target", 0.0), "insult": (2, "insult", 0.0), "threat": (3, "threat", 0.0)},
        {"insult": (1, "aimed insult", 0.0), "threat": (1, "aimed threat", 0.0)},
        {"target": (1, "aimed insult", 0.0), "threat": (3, "threat", 0.0)},
        {"target": (1, "aimed threat", 0.0)},
    ),
    {},
)
INSULT = Transducer(({"aimed insult": (0, "abuse", 1.0), "insult": (0, "insult", 1.0), "denied": (0, "denied", 1.0), "quoted": (0, "quoted", 1.0)},), {})
THREAT = Transducer(({"aimed threat": (0, "threat", 1.0), "threat": (0, "plain", 0.0)},), {})
GRAMMAR = reduce(lambda a, b: a.then(b, SYMBOLS), (NEGATION, REPORTED, TARGET, INSULT, THREAT))
OUTCOMES = ("abuse", "threat", "insult", "denied", "quoted")


@dataclass(frozen=True)
class ToxicityModel:
    """``terms``: strength of words, and of stems (with a trailing ``*``);
    ``weights``: the bias, then the worth of each of ``OUTCOMES``."""

    terms: dict[str, float]
    weights: tuple[float, ...]


#: Before any label is seen: insulting or threatening somebody is toxic, a lone, denied or quoted word hardly.
PRIOR = (-3.0, 6.5, 6.5, 1.5, 1.0, 1.0)


class Reader:
    """Turns texts into the strengths of their matches."""

    def __init__(self, terms: dict[str, float], remembered: int = 500_000):
        self.terms, self.remembered = terms, remembered
        self.stems = sorted({len(t) - 1 for t in terms if t.endswith("*")})
        self.fixed = {w: s for s, ws in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS)) for w in ws.split()}
        self.known: dict[str, tuple[str, float, bool] | None] = {}

    def symbol(self, token: str) -> tuple[str, float, bool] | None:
        """Symbol, strength and whether a clause ends here; None for a plain word inside a clause."""
        word, ends = token.strip(MARKS), token.endswith(ENDS)
        strength = max([self.terms.get(word, 0.0), *(self.terms.get(word[:n] + "*", 0.0) for n in self.stems if len(word) >= n)])
        if strength > 0:
            return "insult", strength, ends
        symbol = self.fixed.get(word, "plain")
        return None if symbol == "plain" and not ends else (symbol, 1.0, ends)

    def matches(self, text: str | None) -> list[float]:
        """Total strength per outcome, summed over the text's clauses."""
        totals = dict.fromkeys(OUTCOMES, 0.0)
        tokens = (text or "").lower().split()
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        for token in set(tokens).difference(known):
            known[token] = self.symbol(token)
        marked = [(i, found) for i, found in enumerate(map(known.__getitem__, tokens)) if found is not None]
        if any(found[0] in _offences for _, found in marked):
            state, last = 0, -1
            for i, (symbol, strength, ends) in marked:
                for _ in range(min(i - last - 1, 3)):  # plain words only wear off a negation
                    state = GRAMMAR.step(state, "plain")[0]
                state, outcome, weight = GRAMMAR.step(state, symbol)
                if outcome in totals:
                    totals[outcome] += weight * strength
                state, last = 0 if ends else state, i
        return [float(np.log1p(totals[o])) for o in OUTCOMES]


def learn_terms(sample: DataFrame, least_documents: int = 4, most_terms: int = 5_000) -> dict[str, float]:
    """Words and stems that mark toxic documents, with their strength (0 to 1).

    Near copies must not make a rare word look telling, so of the documents
    that share their two smallest line hashes only one counts.  The strength
    is the share of toxic documents among those with the term, smoothed
    towards zero; terms below 0.8 are left out.  A stem needs three words or
    more that begin with it, and twice as many finds as a word.  The model
    holds the ``most_terms`` terms found in most toxic documents.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    single = sample.withColumn("copy", F.slice(F.array_sort(F.array_distinct(lines)), 1, 2)).dropDuplicates(["copy", "label"])
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(MARKS))))
    toxic, clean = F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") != 1).alias("clean")
    seen = single.select("label", F.explode(words).alias("term")).filter(F.length("term").between(3, 40))
    by_word = seen.groupBy("term").agg(toxic, clean)
    stems = F.transform(F.sequence(F.lit(3), F.least(F.length("term") - 1, F.lit(8))), lambda n: F.concat(F.substring("term", F.lit(1), n), F.lit("*")))
    by_stem = (
        by_word.filter(F.length("term") > 3)
        .select("toxic", "clean", F.explode(stems).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_if(F.col("toxic") > 0).alias("words"))
        .filter((F.col("words") >= 3) & (F.col("toxic") >= 2 * least_documents))
        .drop("words")
    )
    strength = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)
    best = by_word.filter(F.col("toxic") >= least_documents).unionByName(by_stem).withColumn("strength", strength).filter("strength >= 0.8")
    rows = best.orderBy(F.desc("toxic"), "term").limit(most_terms).collect()
    return {r["term"]: float(r["strength"]) for r in rows}


def fit_weights(rows: np.ndarray, labels: np.ndarray, pull: float = 1.0, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton steps, pulled towards ``PRIOR``."""
    prior = np.array(PRIOR)
    x, w = np.column_stack([np.ones(len(rows)), rows.reshape(-1, len(OUTCOMES))]), prior.copy()
    for _ in range(steps if len(rows) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
        w -= step / max(1.0, np.abs(step).max() / 2)
    return tuple(float(v) for v in w)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn terms and weights from up to ``most_rows`` documents labelled ``toxic`` (0 or 1).

    Only the learned terms (see :func:`learn_terms`) and five numbers per sampled document reach the driver.
    """
    sample = labelled_sample(docs, labels, "toxic", most_rows)
    terms = {word: 1.0 for word in INSULTS.split()} | learn_terms(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(terms)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].astype("float64"), "found": [reader.matches(t) for t in batch["text"]]})

    rows = sample.mapInPandas(run, "label double, found array<double>").toPandas()
    rows["found"] = rows["found"].map(tuple)
    rows = rows.sort_values(["found", "label"])
    return ToxicityModel(terms, fit_weights(np.array(rows["found"].tolist(), dtype=float), rows["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per row of ``docs``, score from 0 to 1; a null or empty
    text scores as one without any match."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, weights = Reader(model.terms), np.array(model.weights)
        for batch in batches:
            found = np.array([reader.matches(t) for t in batch["text"]]).reshape(-1, len(OUTCOMES))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-(weights[0] + found @ weights[1:])))})

    return map_texts(docs, run, "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, all columns unchanged."""
    weights = np.array(model.weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(model.terms)
        for texts in batches:
            found = np.array([reader.matches(t) for t in texts]).reshape(-1, len(OUTCOMES))
            yield pd.Series(1 / (1 + np.exp(-(weights[0] + found @ weights[1:]))))

    return docs.filter(score("text") < threshold)
