"""The tree of shared beginnings of conversations, and what storing each shared turn once would save.

Conversations are sorted by their turns and dealt to shards by range, so that those with a common beginning lie
together. A shard numbers its turns and inserts the distinct conversations into a ternary search tree, the
middle one first, which keeps the tree balanced. One pass over the tree adds up members, leaves and savings.

A beginning may go on in the next shard. Every shard knows the last conversation before it and the first one
after it, counts what it shares with them only once, and marks those nodes; their sums are then simply added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5, sha256
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from contrail.llm.tables import Stored

#: Turns of one shard, on average.
SHARD_TURNS = 200_000
#: Characters of a turn's mark.
MARK = 32

_TEXT, _NUMBER = (("shared", "parent_shared", "ends_sha256", "ends"), ("conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "shard"))
_NODES = pa.schema([*((c, pa.string()) for c in _TEXT), *((c, pa.int64()) for c in _NUMBER)])
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order: (conv_id, path), path an array of (mark, size).

    ``mark`` stands for a turn's role and text, ``size`` is the number of characters in the text. A null role or
    text counts as empty. Null turn numbers come first; turns with the same number are ordered by their marks.
    Rows with a null conv_id take no part. Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    marked = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", mark.alias("mark"), F.length(text).cast("long").alias("size")).alias("own"))
    path = F.transform(F.array_sort(F.collect_list("own")), lambda t: F.struct(t["mark"].alias("mark"), t["size"].alias("size")))
    # Nulls of a struct's field sort first, as the order of turns asks for.
    return marked.groupBy("conv_id").agg(path.alias("path"))


class TurnTree:
    """A ternary search tree over numbered turns. Node 0 is the beginning without a turn."""

    def __init__(self) -> None:
        self.turn, self.parent, self.below = [-1], [0], [0]
        self.lower, self.higher = [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        for links, value in ((self.turn, turn), (self.parent, parent), (self.below, 0), (self.lower, 0), (self.higher, 0)):
            links.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node of a sequence of turns, which is added with all nodes before it."""
        node = 0
        for turn in turns:
            links, at = self.below, node
            while found := links[at]:
                if turn == self.turn[found]:
                    break
                links, at = (self.lower if turn < self.turn[found] else self.higher), found
            else:
                found = links[at] = self._add(turn, node)
            node = found
        return node


def middle_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, the middle of every range before its halves."""
    ranges = [(0, count)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            yield (a + b) // 2
            ranges += [((a + b) // 2 + 1, b), (a, (a + b) // 2)]


def _common(a: str | None, b: str | None) -> int:
    """Turns that two paths have in common at the beginning; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b)) // MARK
    return next((k for k in range(most) if a[k * MARK : (k + 1) * MARK] != b[k * MARK : (k + 1) * MARK]), most)


def _digest(ids: str) -> str:
    return sha256(ids.encode()).hexdigest()


def _shard_nodes(group: pa.Table) -> pa.Table:
    """All nodes of one shard. Those that other shards may hold too have a key, ``shared``."""
    rows = sorted(zip(*(group[c].to_pylist() for c in ("marks", "conv_id", "sizes"))))
    before, after, shard = (group[c][0].as_py() for c in ("before", "after", "shard"))
    alike = (list(own) for _, own in groupby(rows, lambda r: r[0]))
    each = [(own[0][0], [r[1] for r in own], own[0][2]) for own in alike]
    turns = [np.frombuffer(marks.encode(), f"S{MARK}") for marks, _, _ in each]
    numbers = np.unique(np.concatenate(turns), return_inverse=True)[1].tolist()
    starts = np.cumsum([0, *map(len, turns)]).tolist()
    tree, last = TurnTree(), [0] * len(each)
    for k in middle_first(len(each)):
        last[k] = tree.insert(numbers[starts[k] : starts[k + 1]])

    count = len(tree.turn)
    size, convs, first, ends = [0] * count, [0] * count, [2**63] * count, [""] * count
    path = {}  # keys of the nodes on the way to the neighbours' conversations
    earlier, later = _common(before, each[0][0]), _common(after, each[-1][0])
    owned = [True] * count
    for k, (marks, ids, sizes) in enumerate(each):
        node = last[k]
        convs[node], first[node], ends[node] = len(ids), ids[0], ",".join(map(str, ids))
        for length in reversed(sizes):
            size[node] = length
            node = tree.parent[node]
    for k, common in ((0, earlier), (-1, later)):
        way = [last[k]]
        while way[-1]:
            way.append(tree.parent[way[-1]])
        key = md5()
        for depth, node in enumerate(reversed(way)):
            if depth > common:
                break
            key.update(each[k][0][(depth - 1) * MARK : depth * MARK].encode() if depth else b"")
            path[node] = key.hexdigest()
            owned[node] = owned[node] and k != 0
    # The last conversation is no leaf if the next shard goes on from it, or repeats it.
    goes_on = last[-1] if later == len(each[-1][0]) // MARK else -1

    depth, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    for node in range(1, count):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(count - 1, -1, -1):  # a node is always added after its parent
        leaves[node] += not tree.below[node] and node != goes_on
        saved[node] += (convs[node] - owned[node]) * size[node]
        if node:
            up = tree.parent[node]
            convs[up] += convs[node]
            first[up] = min(first[up], first[node])
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            children[up] += owned[node]
    up = [tree.parent[n] for n in range(count)]
    columns = {
        "shared": [path.get(n) for n in range(count)],
        "parent_shared": [path.get(up[n]) if n else None for n in range(count)],
        "conv_id": first,
        "parent_conv_id": [first[up[n]] if n else None for n in range(count)],
        "depth": depth,
        "n_convs": convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends_sha256": [None if n in path else _digest(ends[n]) for n in range(count)],
        "shard": [shard] * count,
        "ends": [ends[n] if n in path else None for n in range(count)],
    }
    return pa.table(columns, _NODES)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key, of its rows' ids one after another. Rows come sorted; none is kept in memory."""
    key, digest, some = None, sha256(), False
    out = lambda: pa.RecordBatch.from_pydict({"shared": [key], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for shared, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if shared != key:
                if key is not None:
                    yield out()
                key, digest, some = shared, sha256(), False
            if ends:
                digest.update(("," if some else "").encode() + ends.encode())
                some = True
    if key is not None:
        yield out()


def trie_nodes(paths: DataFrame) -> DataFrame:
    """Every beginning that some conversation has: one row per distinct sequence of first turns.

    ``paths`` has one row per conversation, as ``conversation_paths`` returns them; an empty path is a conversation
    without turns. Returns conv_id (the smallest conversation with this beginning), depth (its turns), parent_conv_id
    (conv_id of the beginning with one turn less; null for the one without turns), n_convs, n_children, n_leaves
    (beginnings that no conversation continues, here or below), saved_tokens (characters saved by storing each
    text from here on once) and ends_sha256 (digest of the ids of the conversations that end here).

    The marks and sizes of one conversation's turns are held together; texts are not.
    """
    spark = paths.sparkSession
    marks = F.array_join(F.transform("path", lambda t: t["mark"]), "")
    rows = Stored(paths.select("conv_id", marks.alias("marks"), F.transform("path", lambda t: t["size"]).alias("sizes")), "conversation_marks")
    turns = rows.df.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    dealt = rows.df.repartitionByRange(max(1, ceil(turns / SHARD_TURNS)), "marks", "conv_id").withColumn("shard", F.spark_partition_id())
    shards = Stored(dealt, "conversation_shards")
    # One row per shard: its neighbours' nearest conversations.
    edges = shards.df.groupBy("shard").agg(F.min("marks").alias("first"), F.max("marks").alias("last"))
    order = Window.orderBy("shard")
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    nodes = Stored(shards.df.join(edges, "shard").groupBy("shard").applyInArrow(_shard_nodes, from_arrow_schema(_NODES)), "shard_nodes")

    shared = nodes.df.filter("shared IS NOT NULL")
    ends = shared.select("shared", "ends", "shard").repartition("shared").sortWithinPartitions("shared", "shard").select("shared", "ends")
    digests = ends.mapInArrow(_joined_digests, "shared string, ends_sha256 string")
    summed = shared.groupBy("shared").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_shared").alias("parent_shared"), *(F.sum(c).alias(c) for c in _SUMS))
    merged = Stored(summed.join(digests, "shared"), "shared_nodes").df

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = merged.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.df.filter("shared IS NULL")
    under = merged.select("conv_id", "depth", "parent_shared", *_SUMS, "ends_sha256").union(
        inner.filter("parent_shared IS NOT NULL").select("conv_id", "depth", "parent_shared", *_SUMS, "ends_sha256")
    )
    return inner.filter("parent_shared IS NULL").select(*columns).union(under.join(parents, "parent_shared", "left").select(*columns))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """``trie_nodes`` of a table of turns (conv_id, turn, role, text)."""
    return trie_nodes(conversation_paths(turns))
