"""Traffic and delay statistics per airport: counts, means, full profiles and ranked profiles.

Per-airport results come from one grouped aggregate per side (origin or destination). Hash aggregation
combines rows inside each task before the shuffle, so a hub airport holding a large share of the rows
costs one partial row per task, not a hot partition. Rankings then take the top k of the grouped rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import DELAY_THRESHOLD, RANKING_THRESHOLD, count_where
from contrail.operators.ranking import top_k

TOP_AIRPORTS = 5
TOP_RANKED = 3


def origin_profile(flights: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Everything the reports need per origin, in one aggregate. Unused columns are pruned by Catalyst.

    ``extra`` adds more aggregate columns to the same pass.
    """
    dep = F.col("depdelaymins")
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum(dep).alias("dep_sum"),
        F.avg(dep).alias("dep_avg"),
        F.avg("crselapsedtime").alias("elapsed_avg"),
        F.avg("arrdelay").alias("arr_avg"),
        count_where(dep > RANKING_THRESHOLD).alias("dep_positive"),
        count_where(dep > DELAY_THRESHOLD).alias("dep_over_20"),
        count_where(dep == 0).alias("dep_zero"),
        *(extra or []),
    )


def dest_profile(flights: DataFrame) -> DataFrame:
    """Everything the reports need per destination, in one aggregate."""
    dur = F.col("crselapsedtime")
    arr = F.col("arrdelay")
    return flights.groupBy("dest").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum(dur).alias("elapsed_sum"),
        count_where(dur > RANKING_THRESHOLD).alias("elapsed_positive"),
        count_where(dur == 0).alias("elapsed_zero"),
        F.sum(arr).alias("arr_sum"),
        count_where(arr > RANKING_THRESHOLD).alias("arr_positive"),
        count_where(arr == 0).alias("arr_zero"),
    )


def flights_per(flights: DataFrame, key: str) -> DataFrame:
    """Rows per distinct ``key`` value, as ``key, n``."""
    return flights.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_origins(flights: DataFrame, k: int = TOP_AIRPORTS) -> DataFrame:
    """The ``k`` origins with the most flights."""
    return top_k(flights_per(flights, "origin"), "n", "origin", k)


def top_destinations(flights: DataFrame, k: int = TOP_AIRPORTS) -> DataFrame:
    """The ``k`` destinations with the most flights."""
    return top_k(flights_per(flights, "dest"), "n", "dest", k)


def avg_dep_delay_by_origin(flights: DataFrame) -> DataFrame:
    """Mean non-null departure delay per origin."""
    return origin_profile(flights).select("origin", F.col("dep_avg").alias("avg_dep_delay"))


def avg_arrival_by_origin(flights: DataFrame, measure: str = "crselapsedtime") -> DataFrame:
    """Mean of ``measure`` per origin: the scheduled duration as coded, or ``arrdelay`` as intended."""
    return flights.groupBy("origin").agg(F.avg(measure).alias("avg_value"))


def airport_delay_profile(flights: DataFrame) -> DataFrame:
    """Every origin with its flights, total and mean delay, and delayed, long-delayed and on-time counts."""
    return origin_profile(flights).select(
        "origin",
        "total_flights",
        F.col("dep_sum").alias("delay_mins"),
        F.col("dep_avg").alias("avg_dep_delay"),
        F.col("dep_positive").alias("delayed_flights"),
        F.col("dep_over_20").alias("delayed_over_20"),
        F.col("dep_zero").alias("ontime_flights"),
    )


# Ranked profiles. Each takes a profile (from origin_profile or dest_profile) so that a report can
# compute the profile once and rank it several ways.

def rank_origin_delay(profile: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    return top_k(profile, "dep_sum", "origin", k).select(
        "origin", "total_flights", F.col("dep_positive").alias("delayed_flights")
    )


def rank_origin_ontime(profile: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    return top_k(profile, "dep_sum", "origin", k).select(
        "origin", "total_flights", F.col("dep_zero").alias("ontime_flights")
    )


def rank_origin_ontime_intended(profile: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    return top_k(profile, "dep_zero", "origin", k).select(
        "origin", "total_flights", F.col("dep_zero").alias("ontime_flights")
    )


def rank_dest_delay(profile: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    return top_k(profile, "elapsed_sum", "dest", k).select(
        "dest", "total_flights", F.col("elapsed_positive").alias("delayed_flights")
    )


def rank_dest_delay_intended(profile: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    return top_k(profile, "arr_sum", "dest", k).select(
        "dest", "total_flights", F.col("arr_positive").alias("delayed_flights")
    )


def rank_dest_ontime(profile: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    return top_k(profile, "elapsed_sum", "dest", k).select(
        "dest", "total_flights", F.col("elapsed_zero").alias("ontime_flights")
    )


def rank_dest_ontime_intended(profile: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    return top_k(profile, "arr_zero", "dest", k).select(
        "dest", "total_flights", F.col("arr_zero").alias("ontime_flights")
    )


def top_origin_delay(flights: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    """Origins with the largest total departure delay, with flights and delayed (over 0) flights."""
    return rank_origin_delay(origin_profile(flights), k)


def top_origin_ontime(flights: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    """Same ranking as ``top_origin_delay``, with the count of zero-delay departures."""
    return rank_origin_ontime(origin_profile(flights), k)


def top_origin_ontime_intended(flights: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    """Origins with the most zero-delay departures."""
    return rank_origin_ontime_intended(origin_profile(flights), k)


def top_dest_delay(flights: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    """Destinations with the largest total scheduled duration, with flights and nonzero durations."""
    return rank_dest_delay(dest_profile(flights), k)


def top_dest_delay_intended(flights: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    """Destinations with the largest total arrival delay, with flights and late arrivals."""
    return rank_dest_delay_intended(dest_profile(flights), k)


def top_dest_ontime(flights: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    """Same ranking as ``top_dest_delay``, with the count of zero durations."""
    return rank_dest_ontime(dest_profile(flights), k)


def top_dest_ontime_intended(flights: DataFrame, k: int = TOP_RANKED) -> DataFrame:
    """Destinations with the most arrivals at zero arrival delay."""
    return rank_dest_ontime_intended(dest_profile(flights), k)


def route_delay_profile(flights: DataFrame) -> DataFrame:
    """Every (origin, dest) route: flights, mean departure and arrival delay, delayed and on-time counts.

    A hub-to-hub route can hold a large share of the rows; the two-column hash aggregate combines them
    inside each task before the shuffle, as the single-key profiles do.
    """
    dep = F.col("depdelaymins")
    return flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(dep).alias("avg_dep_delay"),
        F.avg("arrdelay").alias("avg_arr_delay"),
        count_where(dep > DELAY_THRESHOLD).alias("delayed_over_20"),
        count_where(dep == 0).alias("ontime_flights"),
    )
