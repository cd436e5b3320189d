"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node; conversations that begin
with it are its members.  The tree is found by peeling: at the deepest level,
conversations that end there are merged with the nodes that survive from
below, every node loses its last turn and passes its totals on, and what has
become equal is grouped to the next level, up to the root.

Conversations are sorted by their turns, so that the members of a node stand
side by side, and dealt out in ranges.  Each task peels its range on its own.
Only the beginnings of a range's first and last conversation can have members
elsewhere; these few nodes stay open and are peeled once more, together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.workspace import cut_lineage

#: Bytes of a turn in a path: twelve of its hash, four for its length in characters.
TURN_BYTES = 16
#: Ids are joined to strings by stretches of so many numbers.
STRETCH = 1_024
#: A task peels so many paths at once, or so many bytes of paths.
PATHS_AT_ONCE, BYTES_AT_ONCE = 100_000, 32_000_000
ROWS_AT_ONCE = 20_000
NO_ENDS = sha256(b"").hexdigest()

NODES = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_characters")]
    + [("ends_sha256", pa.string()), ("path", pa.binary()), ("parent", pa.binary()), ("open", pa.bool_())]
)
NODES_DDL = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,"
    " saved_characters bigint, ends_sha256 string, path binary, parent binary, open boolean"
)


@dataclass
class Node:
    """Totals over the members seen so far; ``ends`` is the digest of those that end here."""

    n_convs: int
    conv_id: int
    n_children: int = 0
    n_leaves: int = 0
    saved_characters: int = 0
    ends: str | None = None

    def merge(self, other: Node) -> None:
        self.n_convs += other.n_convs
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_characters += other.saved_characters
        self.ends = self.ends or other.ends


def _add(level: dict[bytes, Node], path: bytes, node: Node) -> None:
    if path in level:
        level[path].merge(node)
    else:
        level[path] = node


def peel(ended: list[tuple[bytes, Node]], whole: bool) -> Iterator[dict]:
    """All nodes of the conversations ``ended``, as rows of ``NODES``, deepest first.

    Unless these are the ``whole`` tree, they are sorted by path, and the nodes
    on the first and the last path stay open: they are returned with what is
    known of them and pass nothing on.
    """
    edges = () if whole else {ended[0][0], ended[-1][0]}
    undecided = {edge[:end] for edge in edges for end in range(0, len(edge) + 1, TURN_BYTES)}
    by_depth: dict[int, list[tuple[bytes, Node]]] = {}
    for path, node in ended:
        by_depth.setdefault(len(path) // TURN_BYTES, []).append((path, node))
    level: dict[bytes, Node] = {}
    children: list[tuple[bytes, dict]] = []
    for depth in range(max(by_depth), -1, -1):
        for path, node in by_depth.get(depth, ()):
            _add(level, path, node)
        for parent, row in children:
            known = parent not in undecided
            yield row | ({"parent_conv_id": level[parent].conv_id} if known else {"parent": parent})
        children, above = [], {}
        for path, node in level.items():
            row = {"depth": depth, "open": path in undecided, "path": path if whole or path in undecided else None}
            if not row["open"]:
                node.n_leaves = node.n_leaves or 1
                node.saved_characters += (node.n_convs - 1) * int.from_bytes(path[-4:], "big")
            row |= {c: getattr(node, c) for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_characters")}
            row["ends_sha256"] = node.ends
            if row["open"] or not depth:
                yield row
            else:
                children.append((path[:-TURN_BYTES], row))
                _add(above, path[:-TURN_BYTES], Node(node.n_convs, node.conv_id, 1, node.n_leaves, node.saved_characters))
        level = above


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, NODES)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, NODES)


def _peel_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel sorted rows (path, stretch, n_convs, conv_id, ids); rows with one path are one set of copies."""
    ended: list[tuple[bytes, Node]] = []
    size, digest = 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if ended and ended[-1][0] == row["path"]:
                digest.update(b"," + row["ids"].encode())
                ended[-1][1].merge(Node(row["n_convs"], row["conv_id"]))
                continue
            if ended:
                ended[-1][1].ends = digest.hexdigest()
            if len(ended) >= PATHS_AT_ONCE or size >= BYTES_AT_ONCE:
                yield from _batches(peel(ended, whole=False))
                ended, size = [], 0
            ended.append((row["path"], Node(row["n_convs"], row["conv_id"])))
            size, digest = size + len(row["path"]), sha256(row["ids"].encode())
    if ended:
        ended[-1][1].ends = digest.hexdigest()
        yield from _batches(peel(ended, whole=False))


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_characters", "ends_sha256")
    nodes = [(row["path"], Node(*(row[c] for c in columns))) for batch in batches for row in batch.to_pylist()]
    if nodes:
        yield from _batches(peel(nodes, whole=True))


def _turn_code() -> Column:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.md5(whole), 1, 2 * TURN_BYTES - 8), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) per conversation, ``TURN_BYTES`` for each of its turns."""
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", _turn_code().alias("code")).alias("_turn"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["_turn"].dataType)
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint"), none.alias("_turn")))
    by_turn = F.array_sort(F.collect_list("_turn"), lambda a, b: _order(a, b))
    gathered = rows.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(by_turn.alias("_turns"))
    return gathered.select("conv_id", F.unhex(F.array_join("_turns.code", "")).alias("path"))


def _order(a: Column, b: Column) -> Column:
    """By turn, null first, then by the turn's code."""
    return (
        F.when(a["turn"].eqNullSafe(b["turn"]), F.when(a["code"] < b["code"], -1).when(a["code"] > b["code"], 1).otherwise(0))
        .when(a["turn"].isNull() | (a["turn"] < b["turn"]), -1)
        .otherwise(1)
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest member and with ``depth``, the number of turns,
    names the node; parent_conv_id belongs to the node one turn shorter (the
    root, depth 0, has none).  n_convs counts members, n_children the nodes one
    turn longer, n_leaves the childless nodes below or at the node.
    saved_characters is what storing each node's last text once, instead of
    once per member, saves in the node and below.  ends_sha256 is the digest
    of the comma-joined ids, in ascending order, of the members that end here.

    Turns are taken in the order of ``turn``, null first; equal ones in an
    order that depends on their contents only.  Null roles and texts are
    empty.  Conversations without a turn are members of the root; they come
    from the optional ``conversations`` (conv_id).  Rows without a conv_id
    belong to none and are left out, other columns are ignored, and without
    any conversation there is no node.  One conversation's codes, 16 bytes a
    turn, must fit in a row.
    """
    copies = conversation_paths(turns, conversations).withColumn("stretch", F.floor(F.col("conv_id") / STRETCH))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    copies = cut_lineage(copies.groupBy("path", "stretch").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), ids.alias("ids")))
    ranges = copies.repartitionByRange("path").sortWithinPartitions("path", "stretch")
    pieces = cut_lineage(ranges.mapInArrow(_peel_ranges, NODES_DDL))
    rest = cut_lineage(pieces.filter("open").repartition(1).mapInArrow(_peel_rest, NODES_DDL))
    columns = [c for c in NODES.names if c not in ("path", "parent", "open")]
    closed = pieces.filter("not open")
    parents = rest.select(F.col("path").alias("_path"), F.col("conv_id").alias("_parent"))
    named = closed.filter("parent is not null").join(parents, F.col("parent") == F.col("_path")).withColumn("parent_conv_id", F.col("_parent"))
    nodes = closed.filter("parent is null").select(columns).unionByName(named.select(columns)).unionByName(rest.select(columns))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
