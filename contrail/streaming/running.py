"""Running statistics over flight rows as they land.

Each statistic is a streaming aggregation without a watermark: late rows and re-deliveries count like
any other row, and the state holds one entry per key (origin, carrier or weekday), not per flight. The
state lives in the query's checkpoint, so a stopped query resumes where its last committed batch ended
and never counts a row twice.

Each micro-batch appends the keys it changed (update mode) to a change table, tagged with its
``batch_id``. The table is only ever appended to, so a reader never sees a half-written result. The
current value of each key is its row from the latest batch, picked with ``max_by``. A batch replayed
after a failure appends the same rows for the same ``batch_id`` again, which leaves every key's latest
value unchanged, so replays need no clean-up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.expressions import DELAY_THRESHOLD, count_where, percent
from contrail.streaming.sources import flight_legs_stream


def flights_by_origin(flights: DataFrame) -> DataFrame:
    """Flights per origin: the count of top_origins without the cut."""
    return flights.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))


def carrier_delay_counts(flights: DataFrame) -> DataFrame:
    """Flights and flights delayed over 20 minutes per carrier."""
    return flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(F.col("depdelaymins") > DELAY_THRESHOLD).alias("delayed"),
    )


def weekday_delay_hours(flights: DataFrame) -> DataFrame:
    """Flights and total departure delay in hours per day of week."""
    return flights.groupBy("dofW").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("depdelaymins").alias("delay_mins"),
    ).select("dofW", "n", (F.col("delay_mins") / F.lit(60.0)).alias("delay_hours"))


def delay_summary(flights: DataFrame) -> DataFrame:
    """Flights, flights delayed over 20 minutes and the delayed percentage, over everything so far."""
    return flights.agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_where(F.col("depdelaymins") > DELAY_THRESHOLD).alias("delayed_over_20"),
    ).select("total_flights", "delayed_over_20", percent(F.col("delayed_over_20"), F.col("total_flights")).alias("pct"))


RUNNING_STATISTICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "flights_by_origin": flights_by_origin,
    "carrier_delay_counts": carrier_delay_counts,
    "weekday_delay_hours": weekday_delay_hours,
    "delay_summary": delay_summary,
}

# The grouping key of each statistic; the summary has none.
STATISTIC_KEYS: dict[str, list[str]] = {
    "flights_by_origin": ["origin"],
    "carrier_delay_counts": ["carrier"],
    "weekday_delay_hours": ["dofW"],
    "delay_summary": [],
}


def _changes_writer(changes_path: str) -> Callable[[DataFrame, int], None]:
    def write(changed: DataFrame, batch_id: int) -> None:
        # A batch changes at most one row per key, so each batch is one small file. The shuffle keeps the
        # aggregation before it in one task per state partition.
        changed.repartition(1).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(changes_path)

    return write


def start_running_statistic(
    spark: SparkSession,
    statistic: str,
    landing_dir: str,
    changes_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start one running statistic over the flight rows landing under ``landing_dir``; its changes
    are appended under ``changes_path``, read with ``read_running``.

    With ``processing_time`` unset the query drains what has landed and stops; otherwise it keeps running
    on that interval. ``max_files_per_trigger`` limits the files of one batch; by default there is no limit.
    """
    stream = flight_legs_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        RUNNING_STATISTICS[statistic](stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_changes_writer(changes_path))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _latest(changes: DataFrame, statistic: str) -> DataFrame:
    """Each key's row from the latest batch that changed it, with that batch's id."""
    keys = STATISTIC_KEYS[statistic]
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = [F.max_by(F.struct(*values), "batch_id").alias("latest"), F.max("batch_id").alias("batch_id")]
    grouped = changes.groupBy(*keys).agg(*latest) if keys else changes.agg(*latest).filter("batch_id IS NOT NULL")
    return grouped.select(*keys, "latest.*", "batch_id")


def read_running(spark: SparkSession, statistic: str, changes_path: str) -> DataFrame:
    """The current value of a running statistic: each key's row from the latest batch that changed it."""
    return _latest(spark.read.parquet(changes_path), statistic).drop("batch_id")


def compact_running(spark: SparkSession, statistic: str, changes_path: str, compacted_path: str) -> None:
    """Write a change table that holds only each key's latest row.

    Run it while the query is stopped and restart the query with ``compacted_path`` as its change table;
    batch ids go on from the checkpoint, so later changes replace these rows. The old table stays.
    """
    _latest(spark.read.parquet(changes_path), statistic).repartition(1).write.parquet(compacted_path)
