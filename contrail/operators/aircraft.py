"""Per-aircraft statistics: mean delays and durations, scheduled speed, and distinct-aircraft counts.

Groups are tail numbers exactly as stored: '' is a group, and NULL tail numbers form one NULL group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import flight_speed as speed_expr
from contrail.operators.ranking import top_k

TOP_TAILS = 3
PREVIEW_TAILS = 5
# Relative standard deviation asked of the HyperLogLog++ sketch. 0.015 gives 2^13 registers and a
# standard error of about 1.22 %, so a 5 % error bound sits at four standard errors.
APPROX_RSD = 0.015


def tail_profile(flights: DataFrame) -> DataFrame:
    """Per tail number: mean delay, mean duration, mean arrival delay, and speed mean and deviation."""
    speed = speed_expr()
    return flights.groupBy("tailnum").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("depdelaymins").alias("dep_avg"),
        F.avg("crselapsedtime").alias("elapsed_avg"),
        F.avg("arrdelay").alias("arr_avg"),
        F.avg(speed).alias("avg_speed"),
        F.stddev_pop(speed).alias("stddev_speed"),
    )


def flight_speed(flights: DataFrame) -> DataFrame:
    """Each flight's scheduled speed in miles per hour, NULL for a zero duration."""
    return flights.select("tailnum", speed_expr().alias("speed"))


def avg_speed_by_tail(flights: DataFrame) -> DataFrame:
    """Unweighted mean of each aircraft's non-null flight speeds."""
    return tail_profile(flights).select("tailnum", "avg_speed")


def stddev_speed_by_tail(flights: DataFrame) -> DataFrame:
    """Population standard deviation of each aircraft's non-null flight speeds."""
    return tail_profile(flights).select("tailnum", "stddev_speed")


def preview_speeds(profile: DataFrame, k: int = PREVIEW_TAILS) -> DataFrame:
    return profile.orderBy(F.col("tailnum").asc_nulls_first()).limit(k).select("tailnum", "avg_speed", "stddev_speed")


def speed_preview(flights: DataFrame, k: int = PREVIEW_TAILS) -> DataFrame:
    """Mean and deviation of speed for the first ``k`` aircraft in tail-number order, NULL first."""
    return preview_speeds(tail_profile(flights), k)


def rank_tails(profile: DataFrame, measure: str, descending: bool, k: int = TOP_TAILS) -> DataFrame:
    """Tails with the highest or lowest mean ``measure`` (a tail_profile column); no-mean tails left out."""
    present = profile.filter(F.col(measure).isNotNull())
    return top_k(present, measure, "tailnum", k, descending).select("tailnum", F.col(measure).alias("avg_value"))


def tails_highest_dep_delay(flights: DataFrame, k: int = TOP_TAILS) -> DataFrame:
    return rank_tails(tail_profile(flights), "dep_avg", True, k)


def tails_lowest_dep_delay(flights: DataFrame, k: int = TOP_TAILS) -> DataFrame:
    return rank_tails(tail_profile(flights), "dep_avg", False, k)


def tails_highest_arrival(flights: DataFrame, k: int = TOP_TAILS) -> DataFrame:
    """Highest mean scheduled duration, which the code reads where its heading says arrival delay."""
    return rank_tails(tail_profile(flights), "elapsed_avg", True, k)


def tails_lowest_arrival(flights: DataFrame, k: int = TOP_TAILS) -> DataFrame:
    return rank_tails(tail_profile(flights), "elapsed_avg", False, k)


def tails_highest_arrival_intended(flights: DataFrame, k: int = TOP_TAILS) -> DataFrame:
    """Highest mean arrival delay."""
    return rank_tails(tail_profile(flights), "arr_avg", True, k)


def tails_lowest_arrival_intended(flights: DataFrame, k: int = TOP_TAILS) -> DataFrame:
    return rank_tails(tail_profile(flights), "arr_avg", False, k)


def approx_distinct_tails(flights: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null tail numbers; repeats do not change it."""
    return flights.agg(F.approx_count_distinct("tailnum", rsd).alias("tails_approx"))
