"""Text quality from compression: a text compresses better with a dictionary of texts like it.

One zstandard dictionary is trained on good and one on bad labelled text. A text's score comes from how many
more bytes per input byte it takes with the bad dictionary than with the good one, turned into a
probability by logistic regression on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.samples import fold, labelled_sample

#: Labelled texts of each class that a model is fitted on, at most; half for dictionaries, half for calibration.
SAMPLE = 2000
#: Bytes of a dictionary, and of text compressed at a time: short slices depend on the dictionary, not on themselves.
DICTIONARY_BYTES = 65_536
SLICE = 1000
#: Slices of each sampled text that a dictionary is made from, spread over the whole text, so that no single text rules it.
SPREAD = 4
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the logistic curve over the size difference."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float

    def scorer(self) -> Callable[[list[bytes]], np.ndarray]:
        differences = _differences(self.bad, self.good)
        return lambda texts: 1 / (1 + np.exp(-np.clip(self.slope * differences(texts) + self.intercept, -500, 500)))


def _differences(bad: bytes, good: bytes) -> Callable[[list[bytes]], np.ndarray]:
    """Bytes per input byte that a text takes more with the bad dictionary."""
    import zstandard

    of = [
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False).compress
        for d in (bad, good)
    ]

    def one(text: bytes) -> float:
        slices = [text[k : k + SLICE] for k in range(0, len(text), SLICE)]
        return (sum(len(of[0](s)) for s in slices) - sum(len(of[1](s)) for s in slices)) / max(1, len(text))

    return lambda texts: np.array([one(t) for t in texts], float)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a small penalty on the slope."""
    scale = (float(np.std(x)) if len(x) else 0.0) or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        penalty = np.array([1e-2, 1e-6])
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty), design.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def _dictionary(slices: list[bytes]) -> bytes:
    """A trained dictionary, or the slices themselves where they are too little text to train one."""
    import zstandard

    size = min(DICTIONARY_BYTES, sum(map(len, slices)) // 4)
    if size >= 1024 and len(slices) >= 8:
        try:
            return zstandard.train_dictionary(size, slices).as_bytes()
        except zstandard.ZstdError:  # such as for slices that are all the same
            pass
    return b"".join(slices)[:DICTIONARY_BYTES]


def _spread_slices(text: bytes) -> list[bytes]:
    """Up to ``SPREAD`` slices of a text, at even distances from its beginning to its end."""
    starts = range(0, len(text), SLICE * 2)
    chosen = starts if len(starts) <= SPREAD else [starts[k * (len(starts) - 1) // (SPREAD - 1)] for k in range(SPREAD)]
    return [text[k : k + SLICE * 2] for k in chosen]


def fit_quality(good: list[str], bad: list[str]) -> QualityModel:
    """Fit on labelled texts: dictionaries on slices of every second one, the curve on the others as a whole.

    Little text gives a weaker model. Without any, every score is 0.5; with one class only, that class is predicted.
    """
    raw = {1: [t.encode() for t in good], 0: [t.encode() for t in bad]}
    dictionaries = {}
    for label, texts in raw.items():
        slices = [s for t in texts[::2] for s in _spread_slices(t)]
        dictionaries[label] = _dictionary([s for s in slices if len(s) >= 8])
    differences = _differences(dictionaries[0], dictionaries[1])
    unseen = {label: texts[1::2] for label, texts in raw.items()}
    x = differences(unseen[0] + unseen[1])
    y = np.repeat([0.0, 1.0], [len(unseen[0]), len(unseen[1])])
    return QualityModel(dictionaries[0], dictionaries[1], *_logistic(x, y))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score each whole text: (``key``, score, predicted), one row per input row.

    ``score`` is the probability of good text and ``predicted`` is 1 from 0.5 on. Null and empty texts have
    no size difference and get the curve's value at zero. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.scorer()
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts = [x or b"" for x in part.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores(texts))], ["key", "score"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, score double").select(F.col("key").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_scores(spark, base_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table by a model of ``labels``, learned on two of three folds."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality").filter(fold("doc_id", 3) != 1)
    samples = labelled_sample(documents.join(labels, "doc_id"), "doc_id", "text", "quality", SAMPLE)
    scored = score_quality(documents, fit_quality(samples.get(1, []), samples.get(0, [])))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
