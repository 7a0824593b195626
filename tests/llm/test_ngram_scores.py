"""Language-model scores against plain Python, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter
from math import floor, log2, log10

import pytest

from contrail.llm import ngram_scores
from contrail.llm.ngram_scores import PRIOR, learn_pairs, score_texts

SCHEMA = "doc_id long, text string, score string"


def texts(seed: int, count: int) -> list[str | None]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdéß", k=draw.randint(1, 5))) for _ in range(60)]
    out = [" ".join(draw.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=draw.choice([1, 3, 20, 90]))) for _ in range(count)]
    return [None, "", " \n\t", "ONE one", "x" * 5000, "never split", *out, out[0]]


def plain_scores(training: list[str | None], asked: list[str | None]) -> list[tuple[int, int, float, float]]:
    """Tokens, known tokens, base score and score by counting in dictionaries."""
    split = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
    tokens = lambda t: [*split(t), None]
    words = Counter(w for t in training for w in tokens(t))
    pairs = Counter(p for t in training for p in zip([0, *tokens(t)], tokens(t)))
    total, out = sum(words.values()), []
    for text in asked:
        own = tokens(text)
        p = [(words[w] + 1) / (total + len(words) + 1) for w in own]
        before = [len(training), *(words[w] for w in own[:-1])]
        seen = [2 ** floor(log2(pairs[x])) if pairs[x] else 0 for x in zip([0, *own], own)]
        score = sum(log10((s + PRIOR * q) / (b + PRIOR)) for s, q, b in zip(seen, p, before))
        out.append((len(own), sum(words[w] > 0 for w in own), sum(map(log10, p)), score))
    return out


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, -1])
def test_scores_equal_plain_counts(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(ngram_scores, "PART_BYTES", 2_000)
    training, asked = texts(1, 150), texts(2, 60) + texts(1, 20)
    table = lambda rows: spark.createDataFrame([(k, t, "clash") for k, t in enumerate(rows)], SCHEMA)
    model = learn_pairs(table(training), bits=200)  # no false hits
    assert model.parts > 3
    odd = spark.createDataFrame([(None, "one", ""), (None, "one", ""), (3, asked[3], "")], SCHEMA)
    got = score_texts(table(asked).union(odd), model, broadcast_bytes=broadcast_bytes).collect()
    expected = plain_scores(training, [*asked, "one", "one", asked[3]])
    keys = [*range(len(asked)), None, None, 3]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for a, b in zip(order(map(tuple, got)), order((k, *e) for k, e in zip(keys, expected)), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-9)


def test_seen_word_order_scores_higher(spark):
    rows = [(k, "the small boat went out to sea at night " + str(k % 7), "") for k in range(200)]
    model = learn_pairs(spark.createDataFrame(rows, SCHEMA))
    asked = [(1, "the small boat went out to sea", ""), (2, "sea boat out the to small went", "")]
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(asked, SCHEMA), model).collect()}
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert scores[1].score > scores[2].score + 5


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, -1])
def test_empty_tables(spark, broadcast_bytes):
    nothing, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", ""), (2, None, "")], SCHEMA)
    model = learn_pairs(nothing)
    assert score_texts(nothing, model, broadcast_bytes=broadcast_bytes).collect() == []
    got = score_texts(some, model, broadcast_bytes=broadcast_bytes).collect()
    assert sorted(tuple(r) for r in got) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert score_texts(nothing, learn_pairs(some), broadcast_bytes=broadcast_bytes).collect() == []
