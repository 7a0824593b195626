"""Continuous ingest: landed CSV lines in, typed flights and quarantined lines out.

Each micro-batch is classified exactly as the batch ingest classifies lines and written as the same
ingest table, in its two parts (accepted rows typed, rejected lines with their reason). The
classification is a per-line map, so the stream writes through Spark's file sink: each batch's files
are committed in the sink's log, readers see only committed batches, and a restart resumes from the
checkpoint without losing a line or writing one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.ingest import ingest_table, read_ingested_flights, read_quarantine
from contrail.streaming.sources import flight_lines_stream


def start_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    ingest_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting line files landing under ``landing_dir``; drains and stops without ``processing_time``."""
    writer = (
        ingest_table(flight_lines_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.format("parquet")
        .partitionBy("part")
        .option("checkpointLocation", checkpoint_path)
        .option("path", ingest_path)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_stream_flights(spark: SparkSession, ingest_path: str) -> DataFrame:
    """The typed flight table written by the stream so far (committed batches only)."""
    return read_ingested_flights(spark, ingest_path)


def read_stream_quarantine(spark: SparkSession, ingest_path: str) -> DataFrame:
    return read_quarantine(spark, ingest_path)
