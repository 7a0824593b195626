"""Hard negatives for contrastive training, found with rotated one-bit codes and exact integer scores.

Vectors are scored by the inner product of their whole-number components. To avoid scoring all pairs, every
vector is rotated at random and reduced to the signs of its components. The stored alignment of the vector with
this code makes the code an estimate, and what it leaves over is coded the same way again, several times. The
inner products of many anchors with many codes are one matrix product. By the Cauchy-Schwarz inequality, the
true score is never further from the estimate than the length of the anchor times the length of the last
remainder. Only vectors whose interval can still matter are scored, so
the result is that of comparing everything.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import Stored

#: Codes per vector; each leaves about 0.6 of the length that the ones before it left.
CODES = 6
#: Vectors that one task compares with at most about so many anchors, on average.
BLOCK = 20_000
#: Anchors compared at a time: bounds the arrays of a task.
STEP = 64
SEED = 20240229


@lru_cache(maxsize=CODES)
def _rotation(width: int, code: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng([SEED, code]).normal(size=(width, width)))[0]


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of every vector's successive remainders, the alignments with them, and the length of the last remainder."""
    width, left = vectors.shape[1], vectors.astype(float)
    codes, alignments = np.zeros((CODES, len(left), ceil(width / 8)), np.uint8), np.zeros((CODES, len(left)))
    for k in range(CODES):
        left = left @ _rotation(width, k)
        signs = np.where(left > 0, 1.0, -1.0)
        alignments[k] = (left * signs).sum(axis=1) / width
        codes[k] = np.packbits(left > 0, axis=1)
        left = left - alignments[k][:, None] * signs
    return codes, alignments, np.linalg.norm(left, axis=1)


def score_intervals(anchors: np.ndarray, codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of every anchor with every coded vector."""
    width, turned = anchors.shape[1], anchors.astype(float)
    # The products are taken in 32 bits; their rounding widens the interval.
    rounding = (width + 3) * width**0.5 * 2.0**-24 * np.abs(alignments).sum(axis=0)
    spread = np.linalg.norm(turned, axis=1)[:, None] * (rest + rounding)
    estimate = np.zeros(spread.shape)
    for k in range(CODES):
        turned = turned @ _rotation(width, k)
        aligned = alignments[k][:, None].astype(np.float32)
        estimate += turned.astype(np.float32) @ np.where(np.unpackbits(codes[k], axis=1, count=width), aligned, -aligned).T
    spread += 1e-9 * (np.abs(estimate) + spread) + 1e-6  # rounding of this arithmetic
    return estimate - spread, estimate + spread


class _Block:
    """Vectors of one task."""

    def __init__(self, table: pa.Table) -> None:
        self.ids, self.labels = (np.asarray(table[c].combine_chunks()) for c in ("id", "label"))
        self.vectors = np.asarray(table["vector"].combine_chunks().flatten()).reshape(len(table), -1)


def _last_sure(low: np.ndarray, sure: np.ndarray, count: int) -> np.ndarray:
    """For each anchor, the score that ``count`` vectors surely reach; below everything if there are fewer."""
    low = np.where(sure, low, -np.inf)
    if low.shape[1] < count:
        return np.full((len(low), 1), -np.inf)
    for _ in range(count - 1):  # a few passes; selecting by rank is slow where most values are equal
        low[np.arange(len(low)), low.argmax(axis=1)] = -np.inf
    return low.max(axis=1, keepdims=True)


def _first(row: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of each row's ``count`` best by score, ties by id."""
    order = np.lexsort((ids, -score, row))
    place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    return order[place < count]


def _nearest_alike(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``count`` vectors of a block for each anchor of the same label."""

    def run(anchors: pa.Table, stored: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(stored):
            a, b = _Block(anchors), _Block(stored)
            codes = sign_codes(b.vectors)
            for s in range(0, len(a.ids), STEP):
                low, high = score_intervals(a.vectors[s : s + STEP], *codes)
                other = a.ids[s : s + STEP, None] != b.ids
                q, v = np.nonzero(other & (high >= _last_sure(low, other, count)))
                score = (a.vectors[s + q] * b.vectors[v]).sum(axis=1)
                best = _first(q, score, b.ids[v], count)
                out.append((a.ids[s + q[best]], b.ids[v[best]], score[best]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out)))))

    return run


def _nearest_below(count: int, low_pct: int, high_pct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``count`` vectors of a block for each anchor and positive: of another label, with a score in the positive's range."""

    def run(anchors: pa.Table, stored: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 5]
        if len(anchors) and len(stored):
            a, b = _Block(anchors), _Block(stored)
            codes = sign_codes(b.vectors)
            positives, scores = (np.asarray(anchors[c].combine_chunks()) for c in ("positive_id", "positive_score"))
            order = np.argsort(a.ids, kind="stable")
            each, first = np.unique(a.ids[order], return_index=True)
            ends = np.append(first[1:], len(order))
            for s in range(0, len(each), STEP):
                of = order[first[s : s + STEP]]
                low, high = score_intervals(a.vectors[of], *codes)
                other = a.labels[of, None] != b.labels
                rank, longest = 0, int((ends - first)[s : s + STEP].max())
                while rank < longest:  # each anchor's positives, one at a time
                    has = np.flatnonzero(first[s : s + STEP] + rank < ends[s : s + STEP])
                    pair = order[first[s + has] + rank]
                    rows = has if len(has) < len(of) else slice(None)  # a slice copies nothing
                    most, least = (scores[pair, None] * (p / 100) for p in (high_pct, low_pct))
                    sure = other[rows] & (low[rows] >= least) & (high[rows] <= most)
                    keep = other[rows] & (high[rows] >= np.maximum(least, _last_sure(low[rows], sure, count))) & (low[rows] <= most)
                    q, v = np.nonzero(keep)
                    score, positive = (a.vectors[pair[q]] * b.vectors[v]).sum(axis=1), scores[pair[q]]
                    # Compared in whole numbers: a score may be too large for 100 times it to fit in 64 bits.
                    inside = (score >= -(-positive * low_pct // 100)) & (score <= positive * high_pct // 100) if _small(scores) else np.fromiter(
                        (low_pct * p <= 100 * n <= high_pct * p for p, n in zip(positive.tolist(), score.tolist())), bool, len(q)
                    )
                    q, v, score = q[inside], v[inside], score[inside]
                    best = _first(q, score, b.ids[v], count)
                    at = pair[q[best]]
                    out.append((a.ids[at], positives[at], scores[at], b.ids[v[best]], score[best]))
                    rank += 1
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*out)))))

    return run


def _small(scores: np.ndarray) -> bool:
    return not len(scores) or int(np.abs(scores).max()) < 1 << 55


def _first_ranked(rows: DataFrame, by: list[str], score: str, key: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), key))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low_pct: int = 50,
    high_pct: int = 95,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its positives are.

    A vector's components are multiplied by ``scale`` and rounded down; scores are inner products of these whole
    numbers. Anchors are the rows for which the condition ``anchors`` holds. An anchor's positives are the best
    ``positives`` other rows of its label. Each positive's negatives are the best ``negatives`` rows of other labels
    that score from ``low_pct`` to ``high_pct`` per cent of the positive's score. Ties go to the smaller key.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank from 1. Rows take no
    part if the key, the label or the vector is null, if a component is null or not finite, if the length differs
    from that of most vectors, or if scores could pass 64 bits. Repeated rows count once. Other columns are ignored.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), whole.alias("whole"), anchors.alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.filter("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").filter(finite).filter(squares < 2.0**62)
    common = rows.groupBy(F.size("whole").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.filter(F.size("whole") == common["width"]).select("id", "label", F.col("whole").alias("vector"), "anchor").distinct()
    rows = Stored(rows, "whole_vectors").df
    asked = rows.filter("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector")))
    # Of equal vectors of a label, only the first few can be among an anchor's best.
    place = F.row_number().over(Window.partitionBy("label", "vector").orderBy("id"))
    stored = rows.drop("anchor").withColumn("place", place).filter(F.col("place") <= max(positives + 1, negatives)).drop("place")
    across, down = ceil(common["count"] / BLOCK), ceil(max(1, asked.count()) / BLOCK)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = stored.withColumn("across", own(across)).withColumn("down", each(down))
    spread = lambda df: df.withColumn("across", each(across)).withColumn("down", own(down))

    alike = ["label", "across", "down"]
    found = spread(asked).groupBy(*alike).cogroup(stored.groupBy(*alike)).applyInArrow(_nearest_alike(positives), "anchor_id long, positive_id long, positive_score long")
    best = Stored(_first_ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives").df
    pairs = asked.join(best, asked["id"] == best["anchor_id"]).drop("anchor_id")
    block = ["across", "down"]
    below = spread(pairs).groupBy(*block).cogroup(stored.groupBy(*block)).applyInArrow(
        _nearest_below(negatives, low_pct, high_pct), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    ranked = _first_ranked(below, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
