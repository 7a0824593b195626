"""Alerts for aircraft that arrive late three times in a row, raised while flights land.

Flights land out of order, so an aircraft's arrivals wait until no earlier one can land in time any more. Then
they are put in order and added to its current run of late arrivals. The state of an aircraft is that run and
the arrivals of the last ``WAIT_DAYS`` days. Rows must land in ``loaded_at`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from contrail.functions.expressions import DELAY_THRESHOLD
from contrail.streaming.distinct_flights import in_time
from contrail.streaming.sources import flight_legs_stream

#: Days after the start of the flight date within which a row counts.
WAIT_DAYS = 3
#: Late arrivals in a row that raise an alert.
RUN = 3
ALERT_SCHEMA = "tailnum string, fl_date date, crsdeptime double, late_mins double"
_STATE_SCHEMA = "run int, late_mins double, days array<int>, times array<double>, delays array<double>"
_DAY_MS = 86_400_000


def _alerts(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one aircraft's state up to date; returns the alerts that have become certain."""
    run, late_mins, *waiting = state.get if state.exists else (0, 0.0, [], [], [])
    delays: dict[tuple[int, float], float] = {}
    landed = ([] if state.hasTimedOut else batches)
    for day, time, delay in [*zip(*waiting), *(row for b in landed for row in zip(b["day"].tolist(), b["crsdeptime"].tolist(), b["arrdelay"].tolist()))]:
        delays[day, time] = max(delay, delays.get((day, time), delay))
    done, out, left = state.getCurrentWatermarkMs(), [], []
    for (day, time), delay in sorted(delays.items()):
        if (day + WAIT_DAYS) * _DAY_MS > done:
            left.append((day, time, delay))
        elif delay > DELAY_THRESHOLD:
            run, late_mins = run + 1, late_mins + (delay if run < RUN else 0)
            if run == RUN:
                out.append((key[0], day, time, late_mins))
        else:
            run, late_mins = 0, 0.0
    state.update((run, late_mins, *map(list, zip(*left))) if left else (run, late_mins, [], [], []))
    if left:
        state.setTimeoutTimestamp((left[0][0] + WAIT_DAYS) * _DAY_MS)
    elif not run:
        state.remove()
    if out:
        alerts = pd.DataFrame(out, columns=["tailnum", "fl_date", "crsdeptime", "late_mins"])
        yield alerts.assign(fl_date=pd.to_datetime(alerts["fl_date"], unit="D").dt.date)


def late_aircraft_alerts(flights: DataFrame) -> DataFrame:
    """One row for each unbroken run of three or more late arrivals, dated at the third.

    Several rows of an aircraft for one date and scheduled time are one arrival, with the greatest delay. Rows
    without a tail number or an arrival delay, and those that land too late, do not count.
    """
    # The clock stays a second behind, so that rows which land in the same moment may come in two batches.
    clocked = flights.withWatermark("loaded_at", "1 second")
    counted = clocked.filter("tailnum != '' AND arrdelay IS NOT NULL").filter(in_time(WAIT_DAYS))
    rows = counted.select("tailnum", F.unix_date("fl_date").alias("day"), "crsdeptime", "arrdelay", "loaded_at")
    return rows.groupBy("tailnum").applyInPandasWithState(_alerts, ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_aircraft_alerts(
    spark: SparkSession,
    landing_dir: str,
    alerts_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start raising alerts for the flight rows landing under ``landing_dir``, appended under ``alerts_path``."""
    alerts = late_aircraft_alerts(flight_legs_stream(spark, landing_dir, max_files_per_trigger))
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).option("path", alerts_path).outputMode("append")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
