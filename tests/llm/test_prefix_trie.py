"""The prefix trie against a plain version; all conversations are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from shopmarts.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(params=["true", "false"], ids=["few ranges", "many ranges"])
def ranges(spark, request):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)

    def below(node):
        return [n for n in members if n[: len(node)] == node]

    rows = set()
    for node, ids in members.items():
        subtree, depth = below(node), len(node)
        ends = sorted(i for i in ids if len(conversations[i]) == depth)
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 for m in below(n))]
        rows.add(
            (
                min(ids),
                depth,
                min(members[node[:-1]]) if node else None,
                len(ids),
                sum(len(n) == depth + 1 for n in subtree),
                len(leaves),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def test_equals_a_plain_trie(spark, ranges):
    rng = random.Random(3)
    words = [("user", "hi"), ("user", "hello 👋"), ("bot", "hi"), ("bot", ""), ("", "userhi")]
    conversations = {i: [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 3, 4, 9]))] for i in range(0, 3000, 7)}
    conversations |= {5000 + i: conversations[7] for i in range(300)} | {9001: [], 9002: [words[0]] * 150, 9003: [words[0]] * 151}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_odd_rows(spark, ranges):
    rows = [
        (1, None, "user", "first"),
        (1, 0, None, None),
        (1, 0, None, None),
        (2, 5, "user", "first"),
        (2, 6, "", ""),
        (None, 0, "user", "nobody's"),
        (3, 1, "b", "tie"),
        (3, 1, "a", "tie"),
        (4, 1, "a", "tie"),
        (4, 1, "b", "tie"),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS + ", path string, open string")
    found = {(r.conv_id, r.depth): r for r in trie.prefix_trie(turns).collect()}
    assert found[1, 0].n_convs == 4 and found[1, 2].n_convs == 2 and found[1, 3].n_convs == 1
    assert found[3, 2].n_convs == 2 and found[3, 2].saved_characters == 3
    assert trie.prefix_trie(turns.limit(0)).count() == 0
