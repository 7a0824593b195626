"""Tail numbers that are probably one aircraft written in two ways.

Two values are one edit apart if they are equal after one character is taken out of one or both at the right place.
Every value is therefore listed under itself and under each text that it leaves with one character taken out;
only values that meet there are paired, and every such pair is a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Full-width characters with an ASCII counterpart, and the small letters, each next to what it counts as.
_WIDE = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
_PLAIN = {**{chr(c): chr(c - 32) for c in range(97, 123)}, **{w: p.upper() for w, p in _WIDE.items()}}


def comparable(tail: str) -> Column:
    """A tail number in capitals, with ASCII characters and without spaces at either end."""
    return F.trim(F.translate(tail, "".join(_PLAIN), "".join(_PLAIN.values())))


def tail_number_variants(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Pairs of stored tail numbers that differ by one edit at most and share a carrier.

    ``legs`` are the rows whose values are compared, ``flights`` those that count for each value. Returns
    (tailnum, variant, edits, flights, variant_flights), the lower value first.
    """
    used = legs.filter("tailnum != ''").select("tailnum", "carrier").distinct().withColumn("plain", comparable("tailnum"))
    place = F.explode(F.sequence(F.lit(1), F.length("plain")))
    shorter = used.filter("plain != ''").select("*", place.alias("place")).withColumn("rest", F.expr("concat(left(plain, place - 1), substr(plain, place + 1))"))
    # Place 0 stands for the whole value, which a value longer by one character leaves at some place.
    whole = used.select("tailnum", "carrier", F.col("plain").alias("key"))
    left_out = shorter.select("tailnum", "carrier", F.col("rest").alias("key"), "place")
    pair = lambda a, b, on, edits: a.join(b.withColumnRenamed("tailnum", "variant"), on).select("tailnum", "variant", F.lit(edits).alias("edits"))
    equal = pair(whole, whole, ["key", "carrier"], 0)
    replaced = pair(left_out, left_out, ["key", "place", "carrier"], 1)
    inserted = pair(whole, left_out.drop("place"), ["key", "carrier"], 1)
    ordered = equal.union(replaced).union(inserted).filter("tailnum != variant").select(F.least("tailnum", "variant").alias("tailnum"), F.greatest("tailnum", "variant").alias("variant"), "edits")
    pairs = ordered.groupBy("tailnum", "variant").agg(F.min("edits").alias("edits"))
    counts = flights.filter("tailnum != ''").groupBy("tailnum").agg(F.count(F.lit(1)).alias("flights"))
    others = counts.select(F.col("tailnum").alias("variant"), F.col("flights").alias("variant_flights"))
    return pairs.join(counts, "tailnum").join(others, "variant").select("tailnum", "variant", "edits", "flights", "variant_flights")
