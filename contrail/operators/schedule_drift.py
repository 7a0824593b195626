"""How far the coming schedule has moved from the flights that the delay model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import truncated

#: Features of the delay model whose values are names, and those that are numbers.
NAMED = ["dofM", "dofW", "carrier", "origin", "dest"]
NUMBERS = {"crsdeptime": truncated, "crsarrtime": truncated, "crselapsedtime": F.col}


def _values(rows: DataFrame, side: str) -> DataFrame:
    """Each feature's values and how many rows of one side have them."""
    value = lambda feature, name, number: F.struct(F.lit(feature).alias("feature"), name.cast("string").alias("name"), number.cast("double").alias("number"))
    named = [value(c, F.col(c), F.lit(None)) for c in NAMED]
    numbers = [value(c, F.lit(None), of(c)) for c, of in NUMBERS.items()]
    counts = rows.select(F.inline(F.array(*named, *numbers))).groupBy("feature", "name", "number").agg(F.count(F.lit(1)).alias("rows"))
    other = {"past": "new", "new": "past"}[side]
    return counts.select("feature", "name", "number", F.col("rows").alias(side), F.lit(0).cast("long").alias(other))


def schedule_drift(past: DataFrame, new: DataFrame) -> DataFrame:
    """Per feature, the difference between past and new rows from 0 to 1, and the new rows with a value never seen.

    For names the difference is half the sum of the differences in every value's share; for numbers it is the
    greatest difference in the share of rows up to any value. A side without rows has shares of 0. A null is a
    value like any other, below all numbers.
    """
    both = _values(past, "past").unionByName(_values(new, "new"))
    values = both.groupBy("feature", "name", "number").agg(F.sum("past").alias("past"), F.sum("new").alias("new"))
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda side, over: F.coalesce(F.try_divide(over, F.sum(side).over(whole)), F.lit(0.0))
    apart = F.abs(share("past", F.col("past")) - share("new", F.col("new")))
    below = F.abs(share("past", F.sum("past").over(upto)) - share("new", F.sum("new").over(upto)))
    shift = F.when(F.col("feature").isin(NAMED), F.sum("apart") / 2).otherwise(F.max("below"))
    unseen = F.sum(F.when(F.col("past") == 0, F.col("new")).otherwise(0))
    return values.select("feature", "past", "new", apart.alias("apart"), below.alias("below")).groupBy("feature").agg(shift.alias("shift"), unseen.alias("unseen"))
