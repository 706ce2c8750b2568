"""Prefix trie of conversations: which ones begin alike, and what computing shared turns once saves.

A conversation is the path of its turns, and a node stands for all conversations that begin with
the same turns.  Sorted by path, the members of a node are neighbours.

1. Every conversation becomes one row: a fixed-width digest and the text's bytes for each turn.
2. A sample gives the splitters that cut the sorted order into shards of about ``SHARD_TURNS``
   turns.  A node whose members lie in two shards is a prefix of the splitter between them.  So
   the trie of the splitters' paths, the skeleton, holds every node that a shard cannot finish
   alone; it is broadcast, and its size follows from the number of shards alone.
3. Each shard reads its sorted rows once, keeping only the nodes on the current path.  It
   finishes its own nodes and gives partial sums for skeleton nodes.
4. Partial sums are added up per skeleton node, then from the leaves of the skeleton to its root.

Conversations are told apart by ``conv_id`` in the order too, so a third of all conversations may
be equal and still spread over shards.

Turns stand in the order of ``turn``, null first, and equal numbers in an order fixed by their
content; repeated rows are repeated turns.  A null role or text counts as empty.  Rows without
``conv_id`` belong to no conversation.  No conversations give no nodes.  Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import workspace as W

SHARD_TURNS = 20_000
MAX_SHARDS = 16_384
#: Splitters are cut to so many turns; conversations that agree on all of them stay in one shard.
SPLITTER_TURNS = 256
#: Sampled conversations for each shard.
SAMPLED = 20
#: Characters of a turn's digest (144 bits in Base64).
WIDTH = 24
_FIRST = -(1 << 63)

_PIECE = ("shard bigint, node bigint, above bigint, depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_bytes bigint, turn_bytes bigint, ends array<bigint>")
_PIECE_TYPE = pa.schema([(c.split()[0], {"int": pa.int32(), "array<bigint>": pa.list_(pa.int64())}.get(c.split()[1], pa.int64()))
                         for c in _PIECE.split(", ")])
NODE = "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: digests of all turns in a row, and the UTF-8 bytes of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.base64(F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, WIDTH * 3 // 4))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select("conv_id", F.array_join("t.digest", "").alias("path"), F.col("t.size").alias("sizes"))


def splitters(paths: DataFrame) -> list[tuple[str, int]]:
    """Lower bounds ``(path, conv_id)`` of all shards but the first, in order."""
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = min(MAX_SHARDS, turns // SHARD_TURNS + 1)
    if shards == 1:
        return []
    longest = SPLITTER_TURNS * WIDTH
    sample = (paths.select(F.substring("path", 1, longest).alias("path"), F.when(F.length("path") <= longest, F.col("conv_id")).otherwise(_FIRST).alias("conv_id"),
                           F.xxhash64("conv_id").alias("_order")).orderBy("_order", "conv_id").limit(SAMPLED * shards))
    tiles = sample.selectExpr("struct(path, conv_id) AS key", f"ntile({shards}) OVER (ORDER BY path, conv_id) AS tile")
    bounds = {tuple(r.key) for r in tiles.groupBy("tile").agg(F.min("key").alias("key")).collect()}
    return sorted(bounds)[1:]


def _shared(a: str, b: str) -> int:
    """How many turns two paths have in common at their beginning."""
    n = min(len(a), len(b)) // WIDTH
    if a[: n * WIDTH] == b[: n * WIDTH]:
        return n
    return next(i for i in range(n) if a[i * WIDTH:(i + 1) * WIDTH] != b[i * WIDTH:(i + 1) * WIDTH])


class Skeleton:
    """The trie of the splitters' paths.  Node 0 is the root; ``on_path[i]`` are the nodes along splitter ``i``."""

    def __init__(self, bounds: list[tuple[str, int]]):
        self.bounds, self.parent, self.depth, self.on_path = bounds, [-1], [0], []
        before, nodes = "", [0]
        for path, _ in bounds:
            nodes = nodes[: _shared(before, path) + 1]
            while len(nodes) <= len(path) // WIDTH:
                self.parent.append(nodes[-1])
                self.depth.append(len(nodes))
                nodes = [*nodes, len(self.parent) - 1]
            self.on_path.append(nodes)
            before = path

    def along(self, shard: int, path: str) -> list[int]:
        """The skeleton nodes at the beginning of a path in a shard: shared with one of the shard's two bounds."""
        near = [(_shared(path, self.bounds[i][0]), i) for i in (shard - 1, shard) if 0 <= i < len(self.bounds)]
        if not near:
            return [0]
        shared, i = max(near)
        return self.on_path[i][: shared + 1]


class _Node:
    """A node on the current path.  ``skeleton`` is its number there, None for a node of this shard alone."""
    __slots__ = ("skeleton", "turn_bytes", "least", "n_convs", "n_children", "n_leaves", "saved", "waiting", "ends")

    def __init__(self, skeleton: int | None, turn_bytes: int):
        self.skeleton, self.turn_bytes, self.least = skeleton, turn_bytes, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.waiting, self.ends = [], []

    def add(self, least: int, n_convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n_convs += n_convs


def fold_shard(skeleton: Skeleton, rows: Iterator[tuple[int, int, str, list[int]]]) -> Iterator[tuple]:
    """Rows ``(shard, conv_id, path, sizes)`` in order to finished nodes and parts of skeleton nodes (columns of ``_PIECE``).

    A finished node waits for its parent's smallest member; only children of nodes on the current path wait."""
    open_nodes: list[_Node] = []
    shard, before = None, ""

    def close(down_to: int) -> Iterator[tuple]:
        while len(open_nodes) > down_to:
            node, depth = open_nodes.pop(), len(open_nodes)
            parent = open_nodes[-1] if open_nodes else None
            for child in node.waiting:
                yield (shard, None, None, depth + 1, child[0], node.least, *child[1:])
            if parent is not None:
                parent.add(node.least, node.n_convs)
            if node.skeleton is not None:
                yield (shard, node.skeleton, None, depth, node.least, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.turn_bytes, node.ends)
                continue
            leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.turn_bytes
            parent.n_children += 1
            parent.n_leaves += leaves
            parent.saved += saved
            done = (node.least, node.n_convs, node.n_children, leaves, saved, node.turn_bytes, node.ends)
            if parent.skeleton is None:
                parent.waiting.append(done)
            else:
                yield (shard, None, parent.skeleton, depth, done[0], None, *done[1:])

    for now, conv_id, path, sizes in rows:
        if now != shard:
            yield from close(0)
            shard, before = now, ""
        shared = _shared(before, path) if open_nodes else -1
        yield from close(shared + 1)
        if len(open_nodes) <= len(sizes):
            upper = skeleton.along(shard, path)
            for depth in range(len(open_nodes), len(sizes) + 1):
                open_nodes.append(_Node(upper[depth] if depth < len(upper) else None, sizes[depth - 1] if depth else 0))
        open_nodes[-1].add(conv_id, 1)
        open_nodes[-1].ends.append(conv_id)
        before = path
    yield from close(0)


def _add_up(skeleton: Skeleton, parts: list) -> list[tuple]:
    """Whole skeleton nodes ``(node, *NODE)`` from their summed parts, leaves first."""
    whole = {p.node: p.asDict() for p in parts}
    for node in sorted(whole, key=lambda n: -skeleton.depth[n]):
        me = whole[node]
        me["n_leaves"] = me["n_leaves"] or 1
        me["saved_bytes"] += (me["n_convs"] - 1) * me["turn_bytes"]
        if node:
            above = whole[skeleton.parent[node]]
            above["n_children"] += 1
            above["n_leaves"] += me["n_leaves"]
            above["saved_bytes"] += me["saved_bytes"]
    return [(n, m["conv_id"], skeleton.depth[n], whole[skeleton.parent[n]]["conv_id"] if n else None, m["n_convs"], m["n_children"], m["n_leaves"],
             m["saved_bytes"]) for n, m in whole.items()]


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, turn, role, text)`` as ``(nodes, ends)``.

    ``nodes``: a node's turns are the first ``depth`` turns of conversation ``conv_id``, its smallest
    member; ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` and ``saved_bytes`` (text bytes that need no second computation) of the subtree.
    ``ends``: the conversations that end at node ``(conv_id, depth)``, ascending from ``part`` to
    ``part`` and within ``ids``.  ``conversations(conv_id)`` adds conversations that may have no turns."""
    spark = turns.sparkSession
    paths = W.cut_lineage(conversation_paths(turns, conversations))
    skeleton = Skeleton(splitters(paths))
    shared = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("bigint")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value.bounds, key) for key in zip(path, conv_id)], dtype="int64")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("shard", "conv_id", "path", "sizes"))))
        held: list[tuple] = []
        for piece in fold_shard(shared.value, rows):
            held.append(piece)
            if len(held) == 10_000:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    dealt = paths.withColumn("shard", shard_of("path", "conv_id")).repartitionById(len(skeleton.bounds) + 1, F.col("shard").cast("int"))
    pieces = W.publish(dealt.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(fold, _PIECE), W.new_run_folder(spark, "trie"))

    sums = pieces.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")], F.max("turn_bytes").alias("turn_bytes"))
    upper = spark.createDataFrame(_add_up(skeleton, sums.collect()), "node bigint, " + NODE)
    parents = upper.select(F.col("node").alias("above"), F.col("conv_id").alias("_parent"))
    names = [c.split()[0] for c in NODE.split(", ")]
    nodes = (pieces.where("node IS NULL").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
             .select(names).unionByName(upper.select(names)))
    least = upper.select("node", F.col("conv_id").alias("_least"))
    ends = pieces.where(F.size("ends") > 0).join(least, "node", "left").select(
        F.coalesce("_least", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), F.col("ends").alias("ids"))
    return nodes, ends


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, t.type) for column, t in zip(zip(*pieces), _PIECE_TYPE)], schema=_PIECE_TYPE)
