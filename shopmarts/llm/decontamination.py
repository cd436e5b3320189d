"""Find benchmark items in documents, also where a few characters were changed.

An item of m characters may differ from its copy in k of them.  Cut into k + 1
pieces, at least one piece must then stand in the text unchanged.  One
automaton finds the pieces of all items in a single pass over a text, and
around each hit Myers' bit-parallel algorithm computes how many edits
turn the item into some stretch of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.texts import map_texts


def normalized(text: str | None) -> str:
    """Lower case, with single spaces for any white space."""
    return " ".join((text or "").lower().split())


def edit_budget(length: int, error_rate: float) -> int:
    return int(length * error_rate)


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of almost equal length, with their offsets."""
    cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def letter_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def best_match(pattern: str, text: str, masks: dict[str, int] | None = None) -> int:
    """The fewest edits between ``pattern`` and any stretch of ``text``.

    One column of the edit matrix is held as the bits of two integers, its
    rises and falls, and each letter of the text updates all bits at once.
    """
    masks = masks or letter_masks(pattern)
    ones = (1 << len(pattern)) - 1
    last = 1 << (len(pattern) - 1)
    up, down, score = ones, 0, len(pattern)
    best = score
    for letter in text:
        equal = masks.get(letter, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (ones & ~(horizontal | up)), up & horizontal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            if score < best:
                best = score
        rise, fall = (rise << 1) & ones, (fall << 1) & ones
        up, down = fall | (ones & ~(vertical | rise)), rise & vertical
    return best


class Finder:
    """Searches texts for a set of items."""

    def __init__(self, items: list[tuple[str | None, str]], error_rate: float, exact_below: int):
        import ahocorasick

        self.error_rate, self.exact_below, self.items, self.masks = error_rate, exact_below, items, {}
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            for offset, piece in pieces(text, self.budget(text)):
                owners.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def budget(self, item: str) -> int:
        return edit_budget(len(item), self.error_rate) if len(item) >= self.exact_below else 0

    def find(self, text: str | None) -> dict[int, int]:
        """Edits per item that the text holds, by the item's number."""
        text, found, tried = normalized(text), {}, set()
        for end, (length, places) in self.automaton.iter(text) if text and self.items else ():
            for number, offset in places:
                item = self.items[number][1]
                begin = end + 1 - length - offset
                if found.get(number) == 0 or (number, begin) in tried:
                    continue
                tried.add((number, begin))
                if len(item) < self.exact_below:  # the hit is the whole item
                    if not (text[begin - 1 : begin].isalnum() or text[end + 1 : end + 2].isalnum()):
                        found[number] = 0
                    continue
                if text.startswith(item, max(begin, 0)) and begin >= 0:
                    found[number] = 0
                    continue
                budget = self.budget(item)
                if number not in self.masks:
                    self.masks[number] = letter_masks(item)
                edits = best_match(item, text[max(0, begin - budget) : begin + len(item) + budget], self.masks[number])
                if edits <= budget and edits < found.get(number, budget + 1):
                    found[number] = edits
        return found


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.06, exact_below: int = 40, items_at_once: int = 20_000
) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item that a document holds.

    Texts are compared in lower case with single spaces.  Items that have
    fewer than ``exact_below`` characters then must stand in a text unchanged
    and as whole words; null and blank ones are never found.  Repeated items
    are found under each of their ids, repeated rows of ``docs`` give
    repeated hits.

    The benchmark is searched for in blocks of ``items_at_once`` items, which
    bounds what a task has to hold; each block takes one pass over the texts.
    """
    usable = benchmark.filter(F.col("text").rlike(r"\S")).select(F.col("item_id").cast("string"), "text").distinct()
    blocks = max(1, -(-usable.count() // items_at_once))

    def search(items: list[tuple[str, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = Finder(shared.value, error_rate, exact_below)
            for batch in batches:
                rows = [
                    (doc_id, finder.items[number][0], edits)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for number, edits in finder.find(text).items()
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

        return map_texts(docs, run, "item_id string, edits int")

    found = None
    for block in range(blocks):
        chosen = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(r["item_id"], text) for r in chosen if (text := normalized(r["text"]))]
        hits = search(sorted(items, key=str))
        found = hits if found is None else found.unionByName(hits)
    return found.withColumn("item_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType))


def contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document that holds benchmark items: doc_id, the sorted
    items and the fewest edits among them."""
    hits = benchmark_hits(docs, benchmark, **options)
    return hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"), F.min("edits").alias("edits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, unchanged.

    Documents are told apart by their texts, so a missing or repeated doc_id
    never drags a clean one along.
    """
    texts = docs.select(F.md5("text").alias("doc_id"), "text")
    leaks = benchmark_hits(texts, benchmark, **options).select(F.col("doc_id").alias("_text")).distinct()
    row = docs.select(F.struct("*").alias("_row"))
    return row.join(leaks, F.md5("_row.text") == F.col("_text"), "left_anti").select("_row.*")
