"""Re-Pair grammar compression of token-id sequences.

Frequent pairs of neighbouring ids are replaced by new symbols, again and
again; a block then is a short sequence of symbols plus the rules that expand
them.  The expansion length of every rule is stored as well, so that any range
of ids can be decoded without expanding what comes before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Pairs are counted in a hash table of so many bins; of pairs that meet in a bin, one is counted at first.
BINS = 1 << 18
SYMBOL = np.dtype("<u4")


@dataclass
class Grammar:
    """``symbols`` below ``base`` are ids; symbol base + i expands to ``rules[i]``."""

    base: int
    rules: np.ndarray  # (n, 2) symbols
    lengths: np.ndarray  # ids that each rule expands to
    symbols: np.ndarray


def _frequent_pairs(key: np.ndarray, bins: np.ndarray, least: int, most_rules: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent pairs, sorted, and for each position the place of its pair
    among them (-1 for other pairs)."""
    owner = np.zeros(BINS, np.uint64)
    owner[bins] = key
    own = owner[bins] == key
    counts = np.bincount(bins[own], minlength=BINS)
    chosen = np.flatnonzero(counts >= least)
    if len(chosen) > most_rules:
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:most_rules]]
    chosen = chosen[np.argsort(owner[chosen])]
    place = np.full(BINS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    return owner[chosen], np.where(own, place[bins], -1)


def _every_frequent_pair(key: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_frequent_pairs`, with all pairs at the positions ``at`` counted."""
    pairs, pair, counts = np.unique(key[at], return_inverse=True, return_counts=True)
    frequent = counts >= least
    place = np.full(len(key), -1, np.int64)
    place[at] = np.where(frequent, np.cumsum(frequent) - 1, -1)[pair]
    return pairs[frequent], place


def compress(ids: np.ndarray, base: int, least: int = 8, rules_a_round: int = 4096) -> Grammar:
    """The grammar of ``ids``, all of which are below ``base``.

    Each round gives pairs that occur ``least`` times or more a symbol of their
    own and replaces them from left to right; where replaced pairs would
    overlap, the first one wins.  The first rounds take the ``rules_a_round``
    most frequent pairs, later ones all.  It ends when no pair occurs that
    often any more.
    """
    symbols, rules, lengths = ids.astype(SYMBOL), [np.empty((0, 2), SYMBOL)], np.empty(0, np.int64)
    newest = None  # once all pairs are counted, only those with a newer symbol can become frequent
    while len(symbols) >= least:
        key = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        pairs = ()
        if newest is None:
            bins = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).view(np.int64)
            pairs, place = _frequent_pairs(key, bins, least, rules_a_round)
        if len(pairs) < rules_a_round:
            if newest is None:
                at = np.flatnonzero(np.bincount(bins, minlength=BINS)[bins] >= least)
            else:
                new = symbols >= newest
                at = np.flatnonzero(new[:-1] | new[1:])
            pairs, place = _every_frequent_pair(key, at, least)
            newest = base + len(lengths)
        if not len(pairs):
            break
        at = np.flatnonzero(place >= 0)
        # Of neighbouring positions take every other one.
        begins = np.r_[True, at[1:] - at[:-1] != 1]
        at = at[(at - np.maximum.accumulate(at * begins)) & 1 == 0]
        symbols[at] = base + len(lengths) + place[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(SYMBOL)
        rules.append(new)
        lengths = np.r_[lengths, symbol_lengths(new, base, lengths).sum(axis=1)]
    return Grammar(base, np.concatenate(rules), lengths, symbols)


def symbol_lengths(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(symbols.shape, np.int64)
    compound = symbols >= base
    out[compound] = lengths[symbols[compound] - base]
    return out


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while True:
        compound = symbols >= base
        if not compound.any():
            return symbols
        at = np.arange(len(symbols)) + np.r_[0, np.cumsum(compound)[:-1]]
        wider = np.empty(len(symbols) + int(compound.sum()), SYMBOL)
        wider[at] = symbols
        pair = rules[symbols[compound] - base]
        wider[at[compound]], wider[at[compound] + 1] = pair[:, 0], pair[:, 1]
        symbols = wider


def expand_all(grammar: Grammar) -> np.ndarray:
    """All ids of a grammar.  Every rule is expanded once, and its ids are copied to where it is used."""
    symbols, base = grammar.symbols, grammar.base
    of_rules = expand(np.arange(base, base + len(grammar.rules), dtype=SYMBOL), base, grammar.rules)
    compound = symbols >= base
    rule = symbols[compound] - base
    lengths, source = np.ones(len(symbols), np.int64), np.arange(len(symbols))
    lengths[compound] = grammar.lengths[rule]
    source[compound] = len(symbols) + (np.cumsum(grammar.lengths) - grammar.lengths)[rule]
    ends = np.cumsum(lengths)
    at = np.arange(lengths.sum()) + np.repeat(source - ends + lengths, lengths)
    return np.concatenate([symbols, of_rules])[at]


def decode_range(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive), expanding only the symbols that cover them."""
    ends = np.cumsum(symbol_lengths(grammar.symbols, grammar.base, grammar.lengths))
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left")
    skipped = int(ends[first - 1]) if first else 0
    return expand(grammar.symbols[first : last + 1], grammar.base, grammar.rules)[start - skipped : stop - skipped]
