"""Secrets in texts: credentials by their shape and by their randomness.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  On top of them, every other long string of key-like
characters is examined with a sliding window: the Shannon entropy of the
window is kept current from character counts, and a string counts as a secret
when some window is as random as a key drawn from the string's character
class.  The parts of a string between separators are examined too, so that a
plain prefix does not hide a key.  Strings that match an allow list are known to
be harmless.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame

from shopmarts.llm.texts import map_texts

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes, narrowest first: pattern of the whole string, bits per
#: character that a window must reach.
CLASSES = (
    (re.compile(r"[0-9]+\Z"), None),  # numbers are no keys, however random
    (re.compile(r"[0-9a-fA-F]+\Z"), 3.2),
    (re.compile(r"(?=.*[0-9])[a-z0-9]+\Z|(?=.*[0-9])[A-Z0-9]+\Z"), 3.7),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"), 3.9),
)
SEPARATORS = re.compile(r"[-+/_=]+")
#: Harmless strings that look random: UUIDs, dotted or dashed words and dates, placeholder keys.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z",
    r"([A-Za-z]+|[0-9]{1,4})([-_/=+]+([A-Za-z]+|[0-9]{1,4}))*[-_/=+]*\Z",
    r"(?i:.*example)",
)


def most_random_window(text: str, window: int = 20) -> float:
    """The highest entropy, in bits per character, of any ``window`` neighbouring characters."""
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, least = 0.0, None
    for i, letter in enumerate(text):
        if i >= window:
            n = counts[text[i - window]]
            counts[text[i - window]] = n - 1
            total += weight[n - 1] - weight[n]
        n = counts.get(letter, 0)
        counts[letter] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window - 1:
            least = total if least is None or total < least else least
    return 0.0 if least is None else log2(window) - least / window


def is_random(text: str, window: int = 20) -> bool:
    for shape, bits in CLASSES:
        if shape.match(text):
            return bits is not None and most_random_window(text, window) >= bits
    return False


def holds_key(text: str, window: int = 20) -> bool:
    """Whether ``text`` is random as a whole, in a part between separators, or in
    all parts that mix letters and digits taken together, as in keys written in groups."""
    parts = SEPARATORS.split(text)
    mixed = "".join(p for p in parts if not p.isalpha() and not p.isdigit())
    return any(is_random(t, window) for t in {text, mixed, *parts})


def find_secrets(text: str | None, allowed: re.Pattern, window: int = 20) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    # Candidates come in order, so one walk over the patterned spans tells which overlap.
    patterned, reached = deque(sorted(found)), 0
    for m in CANDIDATE.finditer(text):
        while patterned and patterned[0][0] < m.end():
            reached = max(reached, patterned.popleft()[1])
        if reached <= m.start() and not allowed.match(m[0]) and holds_key(m[0], window):
            found.append((m.start(), m.end(), "entropy"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, window: int = 20) -> DataFrame:
    """(doc_id, spans) per row of ``docs``: an array of (kind, start, end), in
    code points, end exclusive.  A null or empty text has no spans."""
    harmless = "|".join(f"(?:{a})" for a in allowed) or r"(?!)"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pattern = re.compile(harmless)
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t, pattern, window)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return map_texts(docs, run, "spans array<struct<kind:string,start:bigint,end:bigint>>")
