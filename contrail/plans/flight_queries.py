"""Queries over the delivered flight tables, one function per query, each ``(spark, base_dir)``.

``base_dir`` is the folder that holds ``flight_legs.parquet``, ``flight_lines.parquet`` and
``scheduled_flights.parquet``. Each function reads what it needs and applies one operator; the
returned DataFrame is lazy, so Catalyst prunes the scan to the columns the operator uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import aircraft, airports, carriers, categories, correlation, counts, deliveries, weekday
from contrail.sources import ingest, landed
from contrail.sources.tables import read_flight_legs, read_flight_lines


def _legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_flight_legs(spark, base_dir)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_flight_lines(spark, base_dir)


# Whole-table counts.

def total_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows, repeats and cancelled flights included."""
    return counts.total_flights(_legs(spark, base_dir))


def dep_delayed_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights whose departure delay is over 20 minutes."""
    return counts.dep_delayed_count(_legs(spark, base_dir))


def arr_delayed_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights whose scheduled duration is over 20 minutes: the original 'arrival delayed' count as computed."""
    return counts.arr_delayed_count(_legs(spark, base_dir), counts.CODE_MEASURE)


def arr_delayed_count_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights whose arrival delay is over 20 minutes."""
    return counts.arr_delayed_count(_legs(spark, base_dir), counts.INTENDED_MEASURE)


def total_delay_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure-delayed plus duration-over-20 counts; a flight in both counts twice."""
    return counts.total_delay_count(_legs(spark, base_dir), counts.CODE_MEASURE)


def total_delay_count_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure-delayed plus arrival-delayed counts (over 20 minutes); a flight in both counts twice."""
    return counts.total_delay_count(_legs(spark, base_dir), counts.INTENDED_MEASURE)


def both_delayed_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights delayed over 20 minutes at departure whose scheduled duration is also over 20."""
    return counts.both_delayed_count(_legs(spark, base_dir), counts.CODE_MEASURE)


def both_delayed_count_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights delayed over 20 minutes both at departure and at arrival."""
    return counts.both_delayed_count(_legs(spark, base_dir), counts.INTENDED_MEASURE)


def either_delayed_count_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights delayed over 20 minutes at departure or at arrival, each counted once."""
    return counts.either_delayed_count(_legs(spark, base_dir), counts.INTENDED_MEASURE)


def not_delayed_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights with no departure delay and a scheduled duration of exactly 20 minutes, as computed."""
    return counts.not_delayed_count(_legs(spark, base_dir), counts.CODE_MEASURE, counts.CODE_NOT_DELAYED_VALUE)


def not_delayed_count_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights with no delay at departure and none at arrival."""
    return counts.not_delayed_count(
        _legs(spark, base_dir), counts.INTENDED_MEASURE, counts.INTENDED_NOT_DELAYED_VALUE
    )


def overall_delay_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of all flights delayed over 20 minutes at departure."""
    return counts.overall_delay_pct(_legs(spark, base_dir))


def late_delivery_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per landing delay: whole UTC days from the flight date to the day the row landed."""
    return counts.late_delivery_profile(_legs(spark, base_dir))


# Airports.

def top_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` origins with the most flights."""
    return airports.top_origins(_legs(spark, base_dir))


def top_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` destinations with the most flights."""
    return airports.top_destinations(_legs(spark, base_dir))


def avg_dep_delay_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean non-null departure delay per origin."""
    return airports.avg_dep_delay_by_origin(_legs(spark, base_dir))


def avg_arrival_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scheduled duration per origin: the original 'average arrival delay' as computed."""
    return airports.avg_arrival_by_origin(_legs(spark, base_dir), counts.CODE_MEASURE)


def avg_arrival_by_origin_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay per origin."""
    return airports.avg_arrival_by_origin(_legs(spark, base_dir), counts.INTENDED_MEASURE)


def airport_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every origin with its flights, total and mean delay, and delayed, long-delayed and on-time counts."""
    return airports.airport_delay_profile(_legs(spark, base_dir))


def route_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (origin, dest) route: flights, mean departure and arrival delay, delayed and on-time counts."""
    return airports.route_delay_profile(_legs(spark, base_dir))


def top_origin_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origins with the largest total departure delay, with flights and delayed (over 0) flights."""
    return airports.top_origin_delay(_legs(spark, base_dir))


def top_origin_ontime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same ranking as ``top_origin_delay``, with the count of zero-delay departures."""
    return airports.top_origin_ontime(_legs(spark, base_dir))


def top_origin_ontime_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origins with the most zero-delay departures."""
    return airports.top_origin_ontime_intended(_legs(spark, base_dir))


def top_dest_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destinations with the largest total scheduled duration, with flights and nonzero durations."""
    return airports.top_dest_delay(_legs(spark, base_dir))


def top_dest_delay_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destinations with the largest total arrival delay, with flights and late arrivals."""
    return airports.top_dest_delay_intended(_legs(spark, base_dir))


def top_dest_ontime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same ranking as ``top_dest_delay``, with the count of zero durations."""
    return airports.top_dest_ontime(_legs(spark, base_dir))


def top_dest_ontime_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destinations with the most arrivals at zero arrival delay."""
    return airports.top_dest_ontime_intended(_legs(spark, base_dir))


# Aircraft and speed.

def flight_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flight's scheduled speed in miles per hour, NULL for a zero duration."""
    return aircraft.flight_speed(_legs(spark, base_dir))


def avg_speed_by_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of each aircraft's non-null flight speeds."""
    return aircraft.avg_speed_by_tail(_legs(spark, base_dir))


def stddev_speed_by_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population standard deviation of each aircraft's non-null flight speeds."""
    return aircraft.stddev_speed_by_tail(_legs(spark, base_dir))


def speed_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of speed for the first ``k`` aircraft in tail-number order, NULL first."""
    return aircraft.speed_preview(_legs(spark, base_dir))


def tails_highest_dep_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return aircraft.tails_highest_dep_delay(_legs(spark, base_dir))


def tails_lowest_dep_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return aircraft.tails_lowest_dep_delay(_legs(spark, base_dir))


def tails_highest_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest mean scheduled duration, which the code reads where its heading says arrival delay."""
    return aircraft.tails_highest_arrival(_legs(spark, base_dir))


def tails_lowest_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return aircraft.tails_lowest_arrival(_legs(spark, base_dir))


def tails_highest_arrival_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest mean arrival delay."""
    return aircraft.tails_highest_arrival_intended(_legs(spark, base_dir))


def tails_lowest_arrival_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    return aircraft.tails_lowest_arrival_intended(_legs(spark, base_dir))


def approx_distinct_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null tail numbers; repeats do not change it."""
    return aircraft.approx_distinct_tails(_legs(spark, base_dir))


# Correlations.

def corr_distance_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of distance and scheduled speed, over flights with a speed."""
    return correlation.corr_distance_speed(_legs(spark, base_dir))


def corr_arr_dep_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of arrival and departure delay, over flights with both."""
    return correlation.corr_arr_dep_delay(_legs(spark, base_dir))


# Weekdays.

def flights_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights (not distinct aircraft) per day of week."""
    return weekday.flights_by_weekday(_legs(spark, base_dir))


def delay_hours_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total departure delay per day of week, in hours (the sum the code computes)."""
    return weekday.delay_hours_by_weekday(_legs(spark, base_dir))


def delay_hours_by_weekday_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure delay per flight per day of week, in hours."""
    return weekday.delay_hours_by_weekday_intended(_legs(spark, base_dir))


def planes_by_weekday_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct aircraft (non-null tail numbers) per day of week."""
    return weekday.planes_by_weekday(_legs(spark, base_dir))


def approx_planes_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per day of week: fixed-size state per group."""
    return weekday.approx_planes_by_weekday(_legs(spark, base_dir))


# Carriers and categories.

def carrier_delay_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten carriers with the largest share of all flights delayed over 20 minutes."""
    return carriers.carrier_delay_share(_legs(spark, base_dir))


def carrier_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every carrier: flights, delayed flights, its own delay rate and its share of all delays."""
    return carriers.carrier_delay_profile(_legs(spark, base_dir))


def carrier_delay_rate_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` carriers with the highest own delay rate (delayed / flights * 100), ties by carrier."""
    return carriers.carrier_delay_rate_ranking(_legs(spark, base_dir))


def distinct_category_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (field, value) present; all fields in one scan and one shuffle."""
    return categories.distinct_category_values(_legs(spark, base_dir))


# Landed lines.

def drop_header_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop every line exactly equal to the first line of the first file, wherever it occurs."""
    return landed.drop_header_lines(_lines(spark, base_dir))


def flight_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine: every rejected line with the first rule it breaks."""
    return ingest.flight_line_rejects(_lines(spark, base_dir))


def ingest_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted flights with the source file and line they came from, for tracing values to the input."""
    return ingest.ingest_lineage(_lines(spark, base_dir))


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per source file and outcome, for the outcomes that occur."""
    return ingest.ingest_audit(_lines(spark, base_dir))


def ingest_flights_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict ingest: evaluating the result fails when any non-header line is malformed."""
    return ingest.ingest_flights_strict(_lines(spark, base_dir))


# Repeated deliveries.

def latest_delivery_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per flight, its latest delivery, for analyses that must not count a flight twice."""
    return deliveries.latest_deliveries(_legs(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's re-delivery rate per carrier and landing day."""
    return deliveries.redelivery_report(_legs(spark, base_dir))


def late_aircraft_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure delays per origin after a late and after an on-time arrival of the same aircraft."""
    return deliveries.late_aircraft_report(_legs(spark, base_dir))
