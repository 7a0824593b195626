"""Hard negatives against scoring every pair, on small made-up vectors."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import hard_negatives
from contrail.llm.hard_negatives import mine_hard_negatives, score_intervals, sign_codes

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def every_pair(rows: list[tuple], anchor) -> list[tuple[int, ...]]:
    """The same result by scoring all rows for each anchor."""
    whole = {i: ([floor(256 * x) for x in v], y) for i, v, y, _ in rows}
    out = []
    for a in filter(anchor, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][0], v)) for i, (v, _) in whole.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if whole[i][1] == whole[a][1]][:5]:
            fit = [i for i in best if whole[i][1] != whole[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize(("width", "scale"), [(64, 1.0), (5, 3.0), (70, 0.01), (16, 1e5)])
def test_negatives_equal_every_pair(spark, monkeypatch, width, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    draw = np.random.default_rng(width)
    vectors = draw.normal(size=(400, width)) * scale
    vectors[100:140] = vectors[3]  # many equal vectors
    vectors[200:260] = vectors[7] + 0.2 * scale * draw.normal(size=(60, width))
    labels = draw.choice(4, 400, p=[0.7, 0.1, 0.1, 0.1])
    labels[399] = 9  # a label of its own
    rows = [(k, v.tolist(), int(y), "clash") for k, (v, y) in enumerate(zip(vectors, labels))]
    zero = [0.0] * (width - 1)
    rows.append((500, [0.0, *zero], 1, ""))
    odd = [(600, None, 1, ""), (610, [float("inf"), *zero], 1, ""), (620, [None, *zero], 1, ""), (630, [1.0, *zero], None, ""), (640, [1.0], 1, ""), (650, [1e300, *zero], 1, ""), (None, [1.0, *zero], 1, ""), rows[0]]
    got = mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = every_pair(rows, lambda i: i % 10 == 0)
    assert len(expected) > 50 and sorted(map(tuple, got)) == expected


def test_intervals_hold_every_score():
    draw = np.random.default_rng(2)
    vectors = np.floor(256 * draw.normal(size=(500, 48))).astype(np.int64)
    vectors[0] = 0
    low, high = score_intervals(vectors[:40], *sign_codes(vectors))
    exact = vectors[:40] @ vectors.T
    assert ((low <= exact) & (exact <= high)).all()
    lengths = np.linalg.norm(vectors[:40], axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
    assert ((high - low)[1:, 1:] / lengths[1:, 1:]).mean() < 0.2  # narrow enough to leave most vectors out


def test_intervals_are_no_wider_than_the_last_remainder_needs():
    vectors = np.floor(256 * np.random.default_rng(3).normal(size=(300, 64))).astype(np.int64)
    codes, alignments, rest = sign_codes(vectors)
    low, high = score_intervals(vectors[:40], codes, alignments, rest)
    assert (high - low <= 2.01 * np.linalg.norm(vectors[:40], axis=1)[:, None] * rest).all()


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(nothing, F.col("vec_id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(1, [1.0], 0, "")], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).collect() == []
    assert mine_hard_negatives(alone, F.col("vec_id") % 10 == 1).collect() == []
