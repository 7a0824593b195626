"""Continuous scoring of scheduled flights with a model trained once before the stream starts.

Scoring is a stateless map, so predictions go to Spark's file sink, which commits each batch's files
in its own log: a restart resumes from the checkpoint and never writes a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.plans.delay_model import DelayModel
from contrail.streaming.sources import scheduled_flights_stream


def start_scoring_stream(
    spark: SparkSession,
    model: DelayModel,
    landing_dir: str,
    predictions_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Score requests landing under ``landing_dir``: one ``sched_id, prediction`` row per request."""
    scored = model.score(scheduled_flights_stream(spark, landing_dir, max_files_per_trigger), "sched_id")
    writer = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", predictions_path)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    """Predictions as committed by the file sink (files of unfinished batches are not listed)."""
    return spark.read.parquet(predictions_path)
