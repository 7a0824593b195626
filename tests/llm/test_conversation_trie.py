"""The conversation tree against counting every beginning, on small made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from contrail.llm import conversation_trie
from contrail.llm.conversation_trie import TurnTree, middle_first

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def every_beginning(rows: list[tuple]) -> list[tuple]:
    """The same nodes, found by listing each conversation's beginnings."""
    turns: dict[int, list] = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members: dict[tuple, set] = {}
    for conv, own in turns.items():
        path = tuple(t[2:] for t in sorted(own))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(conv)
    length = {conv: len(own) for conv, own in turns.items()}
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if length[c] == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def conversations(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for conv in draw.sample(range(1000), 90):
        if draw.random() < 0.3:
            own = ["a", "b", "c"]  # one very common conversation
        else:
            own = draw.choices(["a", "b", "c", "é" * 9, "", None], [5, 3, 1, 1, 1, 1], k=draw.choice([1, 2, 3, 4, 9]))
        rows += [(conv, k or None, draw.choice(["user", None]) if k > 4 else "user", text, "clash") for k, text in enumerate(own)]
    rows += [(5000, k, "user", "long", "") for k in range(300)]
    return [*rows, rows[0], (None, 1, "user", "no conversation", "")]


@pytest.mark.parametrize(("seed", "shard_turns"), [(1, 10**6), (2, 100), (3, 12), (4, 3)])
def test_nodes_equal_every_beginning(spark, monkeypatch, seed, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rows = conversations(seed)
    got = conversation_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == every_beginning(rows)


def test_conversations_without_turns(spark):
    paths = "conv_id long, path array<struct<mark: string, size: long>>"
    assert conversation_trie.trie_nodes(spark.createDataFrame([], paths)).collect() == []
    got = conversation_trie.trie_nodes(spark.createDataFrame([(2, []), (11, [])], paths)).collect()
    assert [tuple(r) for r in got] == [(2, 0, None, 2, 0, 1, 0, sha256(b"2,11").hexdigest())]


def test_middle_first_keeps_the_tree_flat():
    tree = TurnTree()
    order = list(middle_first(1000))
    assert sorted(order) == list(range(1000))
    nodes = [tree.insert([k, 7]) for k in order]
    assert len(set(nodes)) == 1000 and tree.insert([order[5], 7]) == nodes[5]

    def height(node: int) -> int:
        return 1 + max(height(tree.lower[node]), height(tree.higher[node])) if node else 0

    assert height(tree.below[0]) == 10
