"""A table that holds each flight once, from its first delivery, kept while flights land more than once.

Rows are the same flight if they agree in every column but ``loaded_at``. A row counts if it lands within
``MEMORY_DAYS`` of its flight date; later ones go to a table of their own. A flight needs to be remembered only
until that time is over, so the state does not grow with the age of the feed.

Two watermarks drive the state. ``until``, the end of a flight's time, decides which entries may go, and
``loaded_at`` is the clock: Spark follows the slower of the two, so a mistyped date far ahead, which pushes
``until`` on, cannot make it forget other flights. Rows must land in ``loaded_at`` order.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.schema import FLIGHT_LEGS_SCHEMA
from contrail.streaming.sources import flight_legs_stream

MEMORY_DAYS = 70
_SECONDS = 86_400
#: Spark's switch between several stateful steps in a query and several watermarks on one.
_SEVERAL_STEPS = "spark.sql.streaming.statefulOperator.allowMultiple"


def end_of_time(days: int, date: str = "fl_date") -> Column:
    """The moment ``days`` after the start of a date, in UTC."""
    return F.timestamp_seconds((F.unix_date(date) + F.lit(days)).cast("long") * _SECONDS)


def in_time(days: int) -> Column:
    """Whether a row landed less than ``days`` after the start of its flight date."""
    return F.coalesce(F.col("loaded_at") < end_of_time(days), F.lit(False))


def first_deliveries(flights: DataFrame) -> DataFrame:
    """Flights that land for the first time, with the earliest ``loaded_at`` of the micro-batch that brings them."""
    columns = [c for c in flights.columns if c != "loaded_at"]
    timely = flights.filter(in_time(MEMORY_DAYS)).withColumn("batch_time", F.current_timestamp())
    clocked = timely.withWatermark("loaded_at", "0 seconds").withColumn("until", end_of_time(MEMORY_DAYS)).withWatermark("until", "0 seconds")
    known = clocked.groupBy(*columns, "until").agg(F.min("loaded_at").alias("loaded_at"), F.min("batch_time").alias("since"))
    return known.filter(F.col("since") == F.current_timestamp()).select(*columns, "loaded_at")


def _append(path: str):
    """A batch that is repeated after a failure is written again as another attempt; readers take the last one."""

    def write(rows: DataFrame, batch_id: int) -> None:
        marks = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(time.time_ns())}
        rows.withColumns(marks).write.mode("append").parquet(path)

    return write


def start_distinct_flights(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start filling ``table`` from the flight rows landing under ``landing_dir``.

    One query appends each flight once, the other sets aside the rows that land too late. Both drain what has
    landed and stop, or keep running on the interval ``processing_time``.
    """
    flights = flight_legs_stream(spark, landing_dir, max_files_per_trigger)
    when = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    late = flights.filter(~in_time(MEMORY_DAYS)).writeStream.format("parquet").option("path", os.path.join(table, "late"))
    first = first_deliveries(flights).writeStream.outputMode("update").foreachBatch(_append(os.path.join(table, "flights")))
    before = spark.conf.get(_SEVERAL_STEPS, "true")
    spark.conf.set(_SEVERAL_STEPS, "false")  # a query keeps the settings that it starts with
    try:
        queries = [first.option("checkpointLocation", os.path.join(checkpoint_path, "flights")).trigger(**when).start()]
    finally:
        spark.conf.set(_SEVERAL_STEPS, before)
    return [*queries, late.option("checkpointLocation", os.path.join(checkpoint_path, "late")).trigger(**when).start()]


def read_distinct_flights(spark: SparkSession, table: str) -> DataFrame:
    """Every flight that has landed in time, once."""
    marks = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())]
    rows = spark.read.schema(T.StructType([*FLIGHT_LEGS_SCHEMA.fields, *marks])).parquet(os.path.join(table, "flights"))
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One small row per batch goes to the flights: joined by a shuffle, all flights of a batch would meet in one task.
    return rows.join(F.broadcast(last), ["batch_id", "attempt"], "left_semi").select(*FLIGHT_LEGS_SCHEMA.names)


def read_late_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows that landed too late, as often as they landed."""
    return spark.read.schema(FLIGHT_LEGS_SCHEMA).parquet(os.path.join(table, "late"))
