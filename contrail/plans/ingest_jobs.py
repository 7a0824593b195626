"""The batch ingest job: landed lines in, typed flight table and quarantine out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from contrail.schema import FLIGHT_FIELDS
from contrail.session import run_folder
from contrail.sources.ingest import read_ingested_flights, write_ingest, write_ingest_strict
from contrail.sources.tables import read_flight_lines


def run_ingest_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the ingest table (typed flights and quarantine) to ``out_dir/ingest``; returns the flights."""
    ingest_path = os.path.join(out_dir, "ingest")
    write_ingest(lines, ingest_path)
    return read_ingested_flights(spark, ingest_path)


def run_strict_ingest_job(spark: SparkSession, lines: DataFrame, flights_path: str) -> DataFrame:
    """Write the typed flights to ``flights_path`` only if no line is malformed; otherwise fail and
    write no rows."""
    write_ingest_strict(lines, flights_path)
    schema = StructType([StructField(name, dtype) for name, dtype in FLIGHT_FIELDS])
    return spark.read.schema(schema).parquet(flights_path)


def ingest_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed lines under ``base_dir`` into a new run folder."""
    return run_ingest_job(spark, read_flight_lines(spark, base_dir), run_folder(spark, "ingest_flights"))
