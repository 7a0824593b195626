"""Streaming reads of landing folders. A file stream needs a fixed schema and a folder to watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail.schema import FLIGHT_LEGS_SCHEMA, LINE_SCHEMA, SCHEDULED_FLIGHTS_SCHEMA


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as they land anywhere under ``folder``; each micro-batch takes new files only."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def flight_legs_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, folder, FLIGHT_LEGS_SCHEMA, max_files_per_trigger)


def flight_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, folder, LINE_SCHEMA, max_files_per_trigger)


def scheduled_flights_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, folder, SCHEDULED_FLIGHTS_SCHEMA, max_files_per_trigger)
