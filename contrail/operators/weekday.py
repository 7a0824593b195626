"""Per day-of-week statistics: flights, delay hours, and distinct aircraft (exact and approximate)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.aircraft import APPROX_RSD

WEEKDAYS = 7


def _first_days(df: DataFrame, k: int = WEEKDAYS) -> DataFrame:
    # Groups in text order, first k kept, as the report lists them.
    return df.orderBy(F.col("dofW").asc_nulls_first()).limit(k)


def weekday_profile(flights: DataFrame) -> DataFrame:
    """Per dofW: flights, summed and mean departure delay in minutes."""
    return flights.groupBy("dofW").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("depdelaymins").alias("dep_sum"),
        F.avg("depdelaymins").alias("dep_avg"),
    )


def flights_by_weekday(flights: DataFrame, k: int = WEEKDAYS) -> DataFrame:
    """Flights (not distinct aircraft) per day of week."""
    return _first_days(weekday_profile(flights).select("dofW", "n"), k)


def delay_hours_by_weekday(flights: DataFrame, k: int = WEEKDAYS) -> DataFrame:
    """Total departure delay per day of week, in hours (the sum the code computes)."""
    return _first_days(
        weekday_profile(flights).select("dofW", (F.col("dep_sum") / F.lit(60.0)).alias("delay_hours")), k
    )


def delay_hours_by_weekday_intended(flights: DataFrame, k: int = WEEKDAYS) -> DataFrame:
    """Mean departure delay per flight per day of week, in hours."""
    return _first_days(
        weekday_profile(flights).select("dofW", (F.col("dep_avg") / F.lit(60.0)).alias("delay_hours")), k
    )


def planes_by_weekday(flights: DataFrame) -> DataFrame:
    """Distinct non-null tail numbers per day of week.

    Spark plans a single distinct aggregate in two steps: a shuffle on (dofW, tailnum) that removes
    repeats, then a count per dofW, so no task holds a whole day's tails.
    """
    return flights.groupBy("dofW").agg(F.count_distinct("tailnum").alias("planes"))


def approx_planes_by_weekday(flights: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per day of week: fixed-size state per group."""
    return flights.groupBy("dofW").agg(F.approx_count_distinct("tailnum", rsd).alias("planes_approx"))
