"""Analyses of delays in the flight network, each ``(spark, base_dir)``. They count every flight once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import carrier_comparison, connections, delay_changes, delay_influence
from contrail.operators import delay_patterns as patterns
from contrail.operators import delay_sketches, schedule_drift, tail_variants
from contrail.operators.deliveries import latest_deliveries
from contrail.session import run_folder
from contrail.sources.tables import read_flight_legs, read_scheduled_flights


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_deliveries(read_flight_legs(spark, base_dir))


def _written(df: DataFrame, job: str, name: str) -> DataFrame:
    path = os.path.join(run_folder(df.sparkSession, job), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delay_quantiles_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and worst departure delays per origin and month, from written daily summaries alone."""
    summaries = _written(delay_sketches.daily_summaries(_flights(spark, base_dir)), "delay_quantiles_by_period", "days")
    month = F.trunc("fl_date", "month").alias("month")
    return delay_sketches.delay_quantiles(summaries, month)


def earliest_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest same-day arrival between any two airports with changes, as planned and as flown."""
    return connections.earliest_connections(_flights(spark, base_dir))


def delay_change_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods between the lasting changes in each origin's departure delays."""
    return delay_changes.delay_change_dates(_flights(spark, base_dir))


def airport_delay_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports by how much of the network's lateness starts with them."""
    return delay_influence.airport_delay_influence(_flights(spark, base_dir))


def tail_number_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of tail numbers that are probably one aircraft written in two ways."""
    return tail_variants.tail_number_variants(read_flight_legs(spark, base_dir), _flights(spark, base_dir))


def delay_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common combinations of carrier, route, weekday and hour that are delayed far more often than flights in general."""
    return patterns.delay_patterns(_written(patterns.delay_cells(_flights(spark, base_dir)), "delay_patterns", "cells"))


def carrier_delay_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure delay of each carrier, adjusted for its airports and hours."""
    return carrier_comparison.carrier_delay_comparison(_flights(spark, base_dir))


def schedule_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference between past flights and the coming schedule, feature by feature."""
    return schedule_drift.schedule_drift(read_flight_legs(spark, base_dir), read_scheduled_flights(spark, base_dir))
