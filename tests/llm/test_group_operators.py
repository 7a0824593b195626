"""Operators over pairs and whole tables, against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AccumulatorParam

from contrail.llm import jaccard_join, suffix_dedup
from contrail.llm.components import connected_components
from contrail.llm.jaccard_join import light_boundary, linked_sets, similar_documents
from contrail.llm.nearest_vectors import FURTHER, PROBES, TABLES, hash_count, nearest_codes, nearest_vectors
from contrail.llm.preference_chat import preference_pairs
from contrail.llm.suffix_dedup import blind_trie, remove_repeated_passages, suffix_classes


def corpus(seed: int) -> list[tuple[int | None, str | None, str]]:
    """Random texts with copies, near copies, shared passages, short texts and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    texts: list[str | None] = [None, "", "  \n", "one", "One", "one two", "a " * 300, "x" * 3000]
    passage = " ".join(word() for _ in range(30))
    for _ in range(60):
        kind, words = draw.random(), [word() for _ in range(draw.choice([4, 5, 6, 9, 13, 18, 60, 200]))]
        if kind < 0.5 and len(texts) > 9:
            words = (draw.choice(texts[3:]) or "").split()
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                words[draw.randrange(len(words))] = word()
            words += [word()] * draw.choice([0, 0, 1])
        elif kind < 0.7:
            words[len(words) // 2 : len(words) // 2] = passage.split()
        texts.append(" ".join(words))
    ids = draw.sample(range(10_000), len(texts))
    rows = [(i, t, "clash") for i, t in zip(ids, texts)]
    return [*rows, rows[9]]


SCHEMA = "doc_id long, text string, id string"


@pytest.mark.parametrize(("seed", "block"), [(1, 1_000_000), (2, 1_000_000), (3, 1_000_000), (1, 400), (2, 100)])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = corpus(seed)
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = similar_documents(spark.createDataFrame([*rows, (None, "one", "")], SCHEMA)).collect()
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == sorted((i, len(sets[i]), group[i]) for i, _, _ in rows)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_linked_sets_equal_all_pairs(percent):
    draw = random.Random(percent)
    for _ in range(60):
        paragraphs = [draw.sample(range(10_000), draw.randint(1, 15)) for _ in range(8)]
        sets: list[set[int]] = [{1}]
        for _ in range(draw.randint(1, 40)):
            kind = draw.random()
            if kind < 0.4:
                sets.append(set(sorted(draw.choice(sets))[draw.randint(0, 2) :]) | {draw.randrange(50)})
            elif kind < 0.7:
                sets.append({x for p in draw.choices(paragraphs, k=4) for x in p})
            else:
                sets.append(set(draw.choices(range(40), k=draw.randint(1, 30))))
        root = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= percent * len(a | b):
                    old, new = max(root[i], root[j]), min(root[i], root[j])
                    root = [new if r == old else r for r in root]
        assert linked_sets([np.array(sorted(s), np.uint64) for s in sets], percent).tolist() == root


def test_large_clusters_are_compared_list_by_list(spark, monkeypatch):
    draw = random.Random(6)
    paragraphs = [draw.sample(range(1 << 40), 10) for _ in range(40)]
    sets = [sorted({x for p in draw.sample(paragraphs, 5) for x in p}) for _ in range(60)]
    sets += [sorted({*draw.choice(sets)[draw.randint(0, 4) :], draw.randrange(1 << 40)}) for _ in range(40)]
    arrays = [np.array(s, np.uint64) for s in sets]
    listed = []

    class Watched(jaccard_join.Stored):
        def __init__(self, df, name):
            super().__init__(df, name)
            if name == "compared_units":
                listed.append(self.df.filter("listed").count())

    monkeypatch.setattr(jaccard_join, "Stored", Watched)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 120)
    table = spark.createDataFrame([(i, len(a), bytearray(a.tobytes())) for i, a in enumerate(arrays)], "id long, n int, shingles binary")
    root = list(range(len(sets)))
    for a, b in jaccard_join._heavy_links(table, 80).collect():
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    assert root == linked_sets(arrays, 80).tolist() != list(range(len(sets)))
    assert listed[0] > 0


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert similar_documents(nothing).collect() == []
    assert remove_repeated_passages(nothing).collect() == []


def test_light_boundary_follows_the_cost():
    assert light_boundary({4: 1000}, 80) == 24
    assert light_boundary({9: 10, 20: 100_000}, 80) < 20


@pytest.mark.parametrize(("seed", "frequent"), [(4, 10_000), (5, 10_000), (4, 3), (5, 1)])
def test_removed_passages_equal_every_window(spark, monkeypatch, seed, frequent):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 5_000)
    rows = corpus(seed)
    first: dict[bytes, int] = {}
    for i, text, _ in sorted(rows):
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k : k + 50], i)
    expected = []
    for i, text, _ in rows:
        raw = (text or "").encode()
        gone = {k + j for k in range(len(raw) - 49) if first[raw[k : k + 50]] < i for j in range(50)}
        runs = sum(k - 1 not in gone for k in gone)
        expected.append((i, len(raw), len(gone), runs, bytes(b for k, b in enumerate(raw) if k not in gone)))
    whole = "no key " * 20
    got = remove_repeated_passages(spark.createDataFrame([*rows, (None, whole, "")], SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got if r.doc_id is not None) == sorted(expected)
    assert [bytes(r.kept) for r in got if r.doc_id is None] == [whole.encode()]
    carried = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), as_text=True, carry=("id",)).collect()
    assert {r.id for r in carried} == {"clash"} and len(carried) == len(rows)


def test_settled_anchors_spread_over_groups():
    text = "a passage that both documents of every batch have in common, word by word"
    batch = lambda k: pa.record_batch({"id": [2 * k, 2 * k + 1], "hash": [0, 0], "text": [text, text]})
    tasks = [list(suffix_dedup._anchor_blocks(50, 50)(iter([batch(k)]))) for k in range(100)]
    groups = [row["part"][0].as_py() for task in tasks for row in task if row["part"][0].as_py() < 0]
    assert len(groups) == 100 and max(map(groups.count, groups)) < 12


def largest_segment_group(spark, monkeypatch, count: int) -> int:
    """Bytes of text in the largest group when ``count`` documents share a passage between words of their own."""
    draw = random.Random(8)
    passage = "".join(draw.choices("abcdefgh ", k=120))
    own = lambda: "".join(draw.choices("abcdefgh ", k=60))
    table = spark.createDataFrame([(k, own() + passage + own()) for k in range(count)], "doc_id long, text string")
    seen = spark.sparkContext.accumulator([], Rows())
    repeats = suffix_dedup._repeats

    def watched(*given):
        run = repeats(*given)

        def counted(group):
            seen.add([sum(len(x.as_py()) for x in group["texts"])])
            return run(group)

        return counted

    monkeypatch.setattr(suffix_dedup, "_repeats", watched)
    assert remove_repeated_passages(table).filter("n_removed >= 120").count() == count - 1
    monkeypatch.setattr(suffix_dedup, "_repeats", repeats)
    return max(seen.value)


class Rows(AccumulatorParam):
    """Collects lists."""

    def zero(self, value: list) -> list:
        return []

    def addInPlace(self, a: list, b: list) -> list:
        return a + b


def test_no_group_grows_with_the_documents_of_a_passage(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", 100, raising=False)
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 10_000)
    few, many = (largest_segment_group(spark, monkeypatch, count) for count in (500, 2000))
    assert many < 2 * few


def test_suffixes_are_ordered_by_text():
    draw = random.Random(6)
    texts = np.array([[draw.choice(b"ab") if k % 13 else 97 for k in range(80)] for _ in range(30)], np.uint8)
    texts[10:20] = texts[0]
    row, start = np.repeat(np.arange(30), 20), np.tile(np.arange(20), 30)
    strings = [texts[r, s : s + 50].tobytes() for r, s in zip(row, start)]
    order = sorted(strings)
    assert suffix_classes(texts, row, start, 50).tolist() == [order.index(s) for s in strings]
    assert [strings[k[0]] for k in blind_trie(strings)] == sorted(set(strings))


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "test_components").df
    assert dict(map(tuple, found.collect())) == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}


@pytest.mark.parametrize("hashes, block", [(1, 5000), (2, 40)])
def test_nearest_vectors_recall_ties_and_odd_rows(spark, monkeypatch, hashes, block):
    monkeypatch.setattr("contrail.llm.nearest_vectors.BLOCK", block)
    random_ = np.random.default_rng(3)
    vectors = random_.normal(size=(1500, 24))
    vectors[200:230] = vectors[0]  # many equal vectors
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    odd = [(9001, None, ""), (9002, [0.0] * 24, ""), (9003, [float("nan")] * 24, ""), (9004, [None] * 24, ""), (9005, [1.0], ""), (None, vectors[1].tolist(), ""), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = nearest_vectors(table, table.filter("vec_id % 20 = 0"), hashes=hashes).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for q in range(0, 1500, 20):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(score[v], abs=1e-12) for _, v, s in own)
        found += len(set(best) & {v for _, v, _ in own})
        if q in (0, 200, 220):
            assert [v for _, v, _ in own] == best
    assert found / (75 * 5) >= 0.9


def test_larger_tables_compare_a_smaller_share():
    assert [hash_count(n, 64) for n in (0, 1, 100_000, 1_000_000, 100_000_000)] == [1, 1, 1, 2, 3]
    draw = np.random.default_rng(7)
    unit = draw.normal(size=(4000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    shares = []
    for hashes in (1, 2):
        met = np.zeros((50, 4000), bool)
        for table in range(TABLES):
            code, looked = nearest_codes(unit, table, hashes, 1), nearest_codes(unit[:50], table, hashes, PROBES * FURTHER ** (hashes - 1))
            met |= np.array([np.isin(code[:, 0], own) for own in looked])
        shares.append(met.mean())
    assert shares[1] < shares[0] / 4


def test_every_query_gets_all_it_can(spark):
    draw = np.random.default_rng(5)
    four = draw.normal(size=(4, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(four)], "vec_id long, embedding array<double>")
    assert sorted((r.query_id, r.rank) for r in nearest_vectors(table, table).collect()) == [(q, k) for q in range(4) for k in (1, 2, 3)]
    # One tight cluster, and queries far from it.
    cluster = draw.normal(size=64) + 0.01 * draw.normal(size=(300, 64))
    far = draw.normal(size=(40, 64))
    stored, asked = (spark.createDataFrame([(k + a, v.tolist()) for k, v in enumerate(x)], table.schema) for a, x in ((0, cluster), (1000, far)))
    got = nearest_vectors(stored, asked).collect()
    assert sorted((r.query_id, r.rank) for r in got) == [(1000 + q, k) for q in range(40) for k in range(1, 6)]


def test_preference_pairs(spark):
    # Made-up conversations.
    good = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye"), (1, 3, "assistant", "See you<|im_end|>"), (2, 0, None, None), (3, 0, "user", "alone"), (None, 0, "user", "x")]
    bad = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye"), (1, 3, "assistant", "No."), (2, 0, None, None)]
    schema = "conv_id long, turn long, role string, text string"
    got = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()}
    assert set(got) == {1, 2}
    assert got[1].n_common == 3 and got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    assert [tuple(s) for s in got[1].rejected] == [("<|im_start|>assistant\n", False), ("No.<|im_end|>", True), ("\n", False)]
    assert got[1].chosen[1].text == "See you<| im_end |><|im_end|>"
    assert (got[2].n_common, got[2].chosen, got[2].rejected) == (1, [], [])
