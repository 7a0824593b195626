"""Combinations of carrier, route, weekday and hour whose flights are delayed far more often than others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import DELAY_THRESHOLD, count_where, truncated

ATTRIBUTES = ["carrier", "origin", "dest", "dofW", "hour"]
#: A pattern covers at least one in so many flights, and has at least this many times (3 / 2) the general share of delays.
ONE_IN, TIMES = 1000, (3, 2)


def delay_cells(flights: DataFrame) -> DataFrame:
    """Flights and delayed flights for each combination of all five attributes; patterns are sums of these rows."""
    known = flights.filter("depdelaymins IS NOT NULL").withColumn("hour", truncated(F.col("crsdeptime") / 100).cast("int"))
    return known.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("flights"), count_where(F.col("depdelaymins") > DELAY_THRESHOLD).alias("delayed"))


def delay_patterns(cells: DataFrame) -> DataFrame:
    """Patterns that are common enough and delayed often enough; open attributes are null.

    ``cells`` should be a written table, since its totals are read first. Values that are null belong to no pattern.
    """
    flights, delayed = cells.agg(F.sum("flights"), F.sum("delayed")).first()
    covered = cells.cube(*ATTRIBUTES).agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"), F.grouping_id().alias("open"))
    fixed_null = [F.col(c).isNull() & (F.col("open").bitwiseAND(16 >> k) == 0) for k, c in enumerate(ATTRIBUTES)]
    real = covered.filter(F.col("open") < 31).filter(~F.greatest(*fixed_null))
    if not delayed:
        real = real.limit(0)
    lift = (F.col("delayed") / F.col("flights")) / F.lit((delayed or 1) / (flights or 1))
    # Both limits in whole numbers, so that a pattern that just reaches them is kept.
    whole = lambda x: F.lit(x).cast("decimal(19,0)") if isinstance(x, int) else F.col(x).cast("decimal(19,0)")
    common = whole("flights") * ONE_IN >= whole(flights or 0)
    often = whole("delayed") * whole(TIMES[1] * (flights or 0)) >= whole("flights") * whole(TIMES[0] * (delayed or 0))
    return real.filter(common & often).select(*ATTRIBUTES, "flights", "delayed", lift.alias("lift"))
