"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")) if isinstance(key, str) else F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(documents: DataFrame, key: str, text: str, label: str, per_label: int) -> dict[object, list[str]]:
    """Texts of up to about ``per_label`` documents of each label, spread over all documents by hash.

    The keys' hashes are dealt into ``per_label`` slots and each slot gives its least hash, so no label is
    gathered in one task and any run picks the same documents. Null labels and texts are left out.
    """
    rows = documents.select(F.xxhash64(F.col(key)).alias("hash"), F.col(label).alias("label"), F.col(text).alias("text")).filter("label IS NOT NULL AND text IS NOT NULL")
    slots = rows.groupBy("label", F.pmod("hash", F.lit(per_label))).agg(F.min("hash").alias("hash"))
    chosen = [r.hash for r in slots.select("hash").collect()]
    out: dict[object, list[str]] = {}
    for row in rows.filter(F.col("hash").isin(chosen)).orderBy("label", "hash", "text").toLocalIterator():
        out.setdefault(row.label, []).append(row.text)
    return out
