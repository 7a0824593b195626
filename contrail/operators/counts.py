"""Whole-table counts: flights, delayed flights by several definitions, and the delayed percentage.

Each query is one conditional aggregate. ``delay_counts`` computes them all in a single pass for the
reports; the single-purpose functions are projections of the same kind of aggregate, and column pruning
keeps only the counts they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import DELAY_THRESHOLD, count_where, percent

# The duration column stands where an arrival delay is meant in the code-faithful variants; the
# "intended" variants read the real arrival delay.
CODE_MEASURE = "crselapsedtime"
INTENDED_MEASURE = "arrdelay"
# The code-faithful "not delayed" test compares the duration with 20; the intended one wants 0 delay.
CODE_NOT_DELAYED_VALUE = 20
INTENDED_NOT_DELAYED_VALUE = 0


def total_flights(flights: DataFrame) -> DataFrame:
    """Number of rows, repeats and cancelled flights included."""
    return flights.agg(F.count(F.lit(1)).alias("total_flights"))


def dep_delayed_count(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows with depdelaymins over ``threshold`` (strict)."""
    return flights.agg(count_where(F.col("depdelaymins") > threshold).alias("n"))


def arr_delayed_count(flights: DataFrame, measure: str = CODE_MEASURE, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows with ``measure`` over ``threshold`` (strict)."""
    return flights.agg(count_where(F.col(measure) > threshold).alias("n"))


def total_delay_count(flights: DataFrame, measure: str = CODE_MEASURE, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Departure-delayed count plus ``measure``-delayed count; a row in both adds 2."""
    return flights.agg(
        (count_where(F.col("depdelaymins") > threshold) + count_where(F.col(measure) > threshold)).alias("n")
    )


def both_delayed_count(flights: DataFrame, measure: str = CODE_MEASURE, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows delayed over ``threshold`` at departure and by ``measure``."""
    return flights.agg(
        count_where((F.col("depdelaymins") > threshold) & (F.col(measure) > threshold)).alias("n")
    )


def either_delayed_count(flights: DataFrame, measure: str = INTENDED_MEASURE, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows delayed over ``threshold`` at departure or by ``measure``, each counted once."""
    return flights.agg(
        count_where((F.col("depdelaymins") > threshold) | (F.col(measure) > threshold)).alias("n")
    )


def not_delayed_count(flights: DataFrame, measure: str = CODE_MEASURE, equals: float = CODE_NOT_DELAYED_VALUE) -> DataFrame:
    """Rows with no departure delay and ``measure`` equal to ``equals``."""
    return flights.agg(
        count_where((F.col("depdelaymins") == 0) & (F.col(measure) == equals)).alias("n")
    )


def overall_delay_pct(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows delayed over ``threshold`` / all rows * 100; NULL for an empty input."""
    return flights.agg(
        percent(count_where(F.col("depdelaymins") > threshold), F.count(F.lit(1))).alias("pct")
    )


def count_columns(threshold: float = DELAY_THRESHOLD) -> dict[str, Column]:
    """Aggregates that count flights, for both readings of "arrival delay", by name.

    The counts of groups add up to those of the whole table.
    """
    dep = F.col("depdelaymins")
    dur = F.col(CODE_MEASURE)
    arr = F.col(INTENDED_MEASURE)
    return {
        "total_flights": F.count(F.lit(1)),
        "dep_delayed": count_where(dep > threshold),
        "arr_delayed": count_where(dur > threshold),
        "arr_delayed_intended": count_where(arr > threshold),
        "both_delayed": count_where((dep > threshold) & (dur > threshold)),
        "both_delayed_intended": count_where((dep > threshold) & (arr > threshold)),
        "either_delayed_intended": count_where((dep > threshold) | (arr > threshold)),
        "not_delayed": count_where((dep == 0) & (dur == CODE_NOT_DELAYED_VALUE)),
        "not_delayed_intended": count_where((dep == 0) & (arr == INTENDED_NOT_DELAYED_VALUE)),
    }


def _with_totals(counted: DataFrame) -> DataFrame:
    return counted.select(
        "*",
        (F.col("dep_delayed") + F.col("arr_delayed")).alias("total_delay"),
        (F.col("dep_delayed") + F.col("arr_delayed_intended")).alias("total_delay_intended"),
        percent(F.col("dep_delayed"), F.col("total_flights")).alias("delay_pct"),
    )


def delay_counts(flights: DataFrame, threshold: float = DELAY_THRESHOLD, extra: list | None = None) -> DataFrame:
    """All whole-table counts in one aggregate, for both readings of "arrival delay".

    ``extra`` adds more aggregate columns to the same pass.
    """
    return _with_totals(flights.agg(*[c.alias(name) for name, c in count_columns(threshold).items()], *(extra or [])))


def add_up_counts(groups: DataFrame) -> DataFrame:
    """The result of ``delay_counts`` from groups that were counted with ``count_columns``; 0 without groups."""
    return _with_totals(groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in count_columns()]))


def late_delivery_profile(flights: DataFrame) -> DataFrame:
    """Rows per landing delay: whole UTC days from the flight date to the day the row landed.

    The feed delivers rows weeks late and re-delivers some later still; this is the profile that
    decides how long streaming state must wait, which is why the running statistics use no watermark.
    Days are counted from epoch seconds, so the session time zone does not matter.
    """
    landed_day = F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("long")
    days_late = landed_day - F.unix_date("fl_date").cast("long")
    by_day = flights.groupBy(days_late.alias("days_late")).agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return by_day.withColumn("pct", percent(F.col("flights"), total))
