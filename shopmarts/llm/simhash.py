"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes, bit by bit, the majority over the
hashes of its word shingles; documents whose fingerprints differ in few bits
are near copies.

Finding those pairs without comparing all of them uses an embedding into
bit counts.  A fingerprint is cut into 32 segments of two bits, and each
segment is mapped to its number of set bits.  Two fingerprints that differ in
k bits have count vectors at Manhattan distance k at most.  Splitting the 32
counts into k + 2 groups therefore leaves at least two groups in which both
vectors are equal, so the grid cells "these two groups hold these counts"
bring every pair within k bits together at least once.  Inside a cell,
the Manhattan distance is checked first and the exact bits after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.components import connected_components
from shopmarts.llm.texts import map_texts
from shopmarts.sources.workspace import cut_lineage

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
EVEN_BITS = 0x5555555555555555
#: Fingerprints of one cell that a single task compares; larger cells are split.
CELL_BLOCK = 50_000
#: Pairs compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text as an unsigned integer; zero without words.

    Letters A-Z count as lower case; words are split at ASCII white space.
    A text shorter than one shingle is hashed as a whole.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    shingles = (b" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a bigint with the same bits) per row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": codes.view(np.int64)})

    return map_texts(docs, run, "fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def cell_masks(max_bits: int, agree: int = 2) -> list[int]:
    """Bit masks of the grid cells: every choice of ``agree`` out of
    ``max_bits + agree`` groups of two-bit segments."""
    groups = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), max_bits + agree)]
    return [sum(chosen) for chosen in combinations(groups, agree)]


def _count_code(x: np.ndarray) -> np.ndarray:
    """Each two-bit segment as its bit count in unary (00, 01, 11), so that
    the Manhattan distance of two count vectors is the number of differing bits."""
    even = np.uint64(EVEN_BITS)
    shifted = x >> np.uint64(1)
    return ((x | shifted) & even) | (((x & shifted) & even) << np.uint64(1))


def _count_code_column(x):
    even = F.lit(EVEN_BITS)
    shifted = F.shiftrightunsigned(x, 1)
    return x.bitwiseOR(shifted).bitwiseAND(even).bitwiseOR(F.shiftleft(x.bitwiseAND(shifted).bitwiseAND(even), 1))


def _labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links (a, b) connect; a label is its group's smallest index."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter


def near_groups(cells: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (fingerprint, representative) that connect what lies within
    ``max_bits`` in a common cell; at most one pair per fingerprint.

    Fingerprints that agree outside one field of ``max_bits`` bits are
    within reach of each other, so sorting by the rest of the bits links
    dense groups of near copies without comparing their pairs.  Only
    members of different groups are then compared in each cell.
    """
    unique, index = np.unique(codes, return_inverse=True)
    labels = np.arange(len(unique))
    if max_bits:
        for low in range(0, 64, max_bits):
            rest = unique & np.uint64(~(((1 << max_bits) - 1) << low) & 0xFFFFFFFFFFFFFFFF)
            order = np.argsort(rest, kind="stable")
            same = rest[order[1:]] == rest[order[:-1]]
            labels = _labels(labels, order[1:][same], order[:-1][same])
    order = np.lexsort((labels[index], cells))
    cell, member, group = cells[order], index[order], labels[index[order]]
    n = len(order)
    new_cell = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    new_run = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (group[1:] != group[:-1])])
    cell_end = np.r_[new_cell[1:], n].repeat(np.diff(np.r_[new_cell, n]))
    run_end = np.r_[new_run[1:], n].repeat(np.diff(np.r_[new_run, n]))
    others = cell_end - run_end
    total = np.cumsum(others)
    counts, start = _count_code(unique), 0
    while start < n:
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
        rows = np.arange(start, stop)
        a = rows.repeat(others[start:stop])
        b = np.arange(len(a)) - (total[start:stop] - others[start:stop] - done).repeat(others[start:stop]) + run_end[a]
        a, b = member[a], member[b]
        near = np.bitwise_count(counts[a] ^ counts[b]) <= max_bits
        a, b = a[near], b[near]
        near = np.bitwise_count(unique[a] ^ unique[b]) <= max_bits
        labels = _labels(labels, a[near], b[near])
        start = stop
    moved = np.flatnonzero(labels != np.arange(len(unique)))
    return unique[moved], unique[labels[moved]]


def _whole_cells(batches: Iterator[pd.DataFrame], rows: int = 500_000) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by cell so that none ends inside a cell."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            joined = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(joined["cell"].to_numpy(), joined["cell"].iloc[-1]))
            held = [joined.iloc[cut:]]
            if cut:
                yield joined.iloc[:cut]
    if held:
        yield pd.concat(held, ignore_index=True)


def near_links(codes: DataFrame, max_bits: int, agree: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``.

    ``codes`` has one column ``fingerprint`` of distinct bigints.  The links
    are a subset of the pairs, at most one per fingerprint and task, with
    the same connected components as all pairs.  A cell with more than
    ``CELL_BLOCK`` fingerprints is split into blocks, and each pair of
    blocks is compared in a task of its own.  A larger ``agree`` makes more,
    smaller cells, which pays off from some hundred million fingerprints on.
    """
    code = _count_code_column(F.col("fingerprint"))
    cells = codes.select(
        "fingerprint",
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(cell_masks(max_bits, agree))])
        ).alias("cell"),
    )
    crowded = cut_lineage(
        cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_BLOCK).alias("blocks")).filter("blocks > 1")
    )
    if not crowded.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        cells = (
            cells.join(crowded, "cell", "left")
            .select("fingerprint", "cell", own.alias("own"), F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")).alias("other"))
            .select(
                "fingerprint",
                F.when(F.col("own").isNull(), F.col("cell"))
                .otherwise(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
                .alias("cell"),
            )
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_cells(batches):
            a, b = near_groups(batch["cell"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64), max_bits)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document its fingerprint and the group of near copies it belongs to.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached over links of ``max_bits`` differing
    bits or fewer.  Documents without words (null, empty or blank texts) all
    have fingerprint zero and so form one group.  Repeated rows give
    repeated results; a component whose ids are all null has a null id.
    Exact copies share a fingerprint and are compared only once.
    """
    coded = cut_lineage(fingerprints(docs, shingle_words))
    firsts = cut_lineage(coded.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = cut_lineage(connected_components(near_links(firsts.select("fingerprint"), max_bits)))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    per_code = rooted.join(groups, "root").select("fingerprint", "component_id")
    return coded.join(per_code, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    All columns stay as they are.  Rows that repeat a doc_id are one
    document and stay or go together; rows with a null doc_id stay only if
    their whole group has none.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept_id")).distinct()
    row = docs.select(F.struct("*").alias("_row"))
    return row.join(kept, F.col("_row.doc_id").eqNullSafe(F.col("_kept_id")), "left_semi").select("_row.*")
