"""Readers for the delivered Parquet tables. Catalyst prunes columns and pushes filters into each scan."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one ``<name>.parquet`` per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_flight_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights performed, one row per delivered flight row (repeats and re-deliveries included)."""
    return read_table(spark, base_dir, "flight_legs")


def read_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed CSV text, one row per line: source_file, line_no, value."""
    return read_table(spark, base_dir, "flight_lines")


def read_scheduled_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests to score a future flight, one row per sched_id."""
    return read_table(spark, base_dir, "scheduled_flights")
