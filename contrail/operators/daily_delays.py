"""A written table of flights and departure delays per flight date and carrier, kept right as flights land late.

The table's folder holds ``flights``, every row landed so far by flight date, and ``days``, the counts of each
date as of each load. A load adds its rows and counts the dates they touch anew, so a flight that lands late
corrects its own date, and one that lands twice counts once. Both parts only grow, and readers take the counts
of the last load. Loading the same rows again, also after a load that failed half-way, therefore gives the same
table. Run one load at a time.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.expressions import DELAY_THRESHOLD, count_where, utc_day
from contrail.schema import FLIGHT_SCHEMA

FLIGHT_DATE = T.StructField("fl_date", T.DateType(), True)
LANDED_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields, FLIGHT_DATE])
DAYS_SCHEMA = "fl_date date, carrier string, flights bigint, cancelled bigint, delayed bigint, delay_mins double, load bigint"

#: Flights that one task compares to find repeats: bounds its memory, however much has landed.
FLIGHTS_A_TASK = 500_000


def _once(flights: DataFrame) -> DataFrame:
    """Each flight once. Rows are dealt out before repeats are sought: a task that reads files may meet any number of flights."""
    tasks = 1 + flights.count() // FLIGHTS_A_TASK
    return flights.repartition(tasks, *flights.columns).distinct()


def _days(spark: SparkSession, table: str) -> DataFrame:
    """The counts of all loads so far; none before the first load."""
    try:
        return spark.read.schema(DAYS_SCHEMA).parquet(os.path.join(table, "days"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DAYS_SCHEMA)


def load_landed_flights(landed: DataFrame, table: str) -> None:
    """Bring the rows of one landing period into the table at ``table``."""
    spark, flights_path, days_path = landed.sparkSession, os.path.join(table, "flights"), os.path.join(table, "days")
    rows = landed.select(*LANDED_SCHEMA.names)
    # One entry for each calendar day. As literals, the dates prune the stored flights to their folders.
    dates = [r.fl_date for r in rows.select("fl_date").distinct().collect()]
    if not dates:
        return
    rows.hint("rebalance", "fl_date").write.mode("append").partitionBy("fl_date").parquet(flights_path)
    touched = F.col("fl_date").isin([d for d in dates if d is not None])
    if None in dates:
        touched = touched | F.col("fl_date").isNull()
    stored = _once(spark.read.schema(LANDED_SCHEMA).parquet(flights_path).filter(touched))
    last = _days(spark, table).agg(F.max("load")).first()[0] or 0
    delay = F.col("depdelaymins")
    stored.groupBy("fl_date", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(delay.isNull()).alias("cancelled"),
        count_where(delay > DELAY_THRESHOLD).alias("delayed"),
        F.sum(delay).alias("delay_mins"),
        F.lit(last + 1).cast("bigint").alias("load"),
    ).write.mode("append").parquet(days_path)


def read_daily_delays(spark: SparkSession, table: str) -> DataFrame:
    """One row per flight date and carrier, as the last load that touched the date counted it."""
    days = _days(spark, table)
    counts = F.struct("load", "flights", "cancelled", "delayed", "delay_mins")
    return days.groupBy("fl_date", "carrier").agg(F.max(counts).alias("last")).select(
        "fl_date", "carrier", "last.flights", "last.cancelled", "last.delayed", "last.delay_mins"
    )


def landing_months(legs: DataFrame) -> list[DataFrame]:
    """The rows of each calendar month (UTC) of ``loaded_at``, in time order; rows without that time come first."""
    months = legs.select(F.trunc(utc_day("loaded_at"), "month").alias("month")).distinct().collect()
    out = [legs.filter("loaded_at IS NULL")] if any(r.month is None for r in months) else []
    for first in sorted(r.month for r in months if r.month is not None):
        start = datetime(first.year, first.month, 1, tzinfo=timezone.utc)
        end = datetime(first.year + first.month // 12, first.month % 12 + 1, 1, tzinfo=timezone.utc)
        out.append(legs.filter((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))))
    return out
