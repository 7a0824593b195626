"""Departure-delay quantiles of any period, from one small summary per origin and flight date.

A summary is a KLL sketch: it keeps a sample whose size hardly grows with the number of flights, and the
summaries of several days merge into one that is as accurate. So a period is answered without its flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketch size. Ranks are off by about 0.0013 at most; a summary takes up to about 100 kB.
SKETCH = 4000
QUANTILES = {"median": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(flights: DataFrame) -> DataFrame:
    """One row per origin and flight date with a known departure delay: flights and their delay sketch."""
    known = flights.filter("depdelaymins IS NOT NULL")
    return known.groupBy("origin", "fl_date").agg(F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("depdelaymins", SKETCH).alias("sketch"))


def delay_quantiles(summaries: DataFrame, period: Column) -> DataFrame:
    """Flights and delay quantiles per origin and ``period``, an expression of ``fl_date``; each quantile is a delay that occurs."""
    merged = summaries.groupBy("origin", period).agg(F.sum("flights").alias("flights"), F.kll_merge_agg_double("sketch", SKETCH).alias("sketch"))
    values = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUANTILES.values())))
    named = [F.col("values")[k].alias(name) for k, name in enumerate(QUANTILES)]
    return merged.withColumn("values", values).drop("sketch").select("*", *named).drop("values")
