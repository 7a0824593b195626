"""Flights that the feed delivers more than once.

Two rows are the same flight if they agree in every column but ``loaded_at``, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import DELAY_THRESHOLD, count_where, percent, utc_day


def _flight_columns(legs: DataFrame) -> list[str]:
    return [c for c in legs.columns if c != "loaded_at"]


def latest_deliveries(legs: DataFrame) -> DataFrame:
    """One row per flight with the time of its latest delivery."""
    return legs.groupBy(*_flight_columns(legs)).agg(F.max("loaded_at").alias("loaded_at")).select(*legs.columns)


def redelivery_report(legs: DataFrame) -> DataFrame:
    """Deliveries per carrier and landing day, and how many of them brought a flight that had landed before.

    Exact repeats of a row are one delivery. A flight's first delivery is its earliest, so the others are
    all deliveries less the first ones; both are plain aggregates.
    """
    day = utc_day("loaded_at").alias("landing_day")
    every = legs.distinct().select("carrier", day, F.lit(0).alias("first"))
    first = legs.groupBy(*_flight_columns(legs)).agg(F.min("loaded_at").alias("loaded_at")).select("carrier", day, F.lit(1).alias("first"))
    both = every.union(first).groupBy("carrier", "landing_day").agg(count_where(F.col("first") == 0).alias("deliveries"), F.sum("first").alias("first"))
    again = F.col("deliveries") - F.col("first")
    return both.select("carrier", "landing_day", "deliveries", again.alias("redeliveries"), percent(again, F.col("deliveries")).alias("redelivery_pct"))


def late_aircraft_report(legs: DataFrame) -> DataFrame:
    """Per origin, how often departures are delayed after the aircraft's previous flight arrived late or on time.

    The previous flight is the same aircraft's last earlier scheduled departure of the day. Of several at that
    time, one late arrival makes it late. Flights without a tail number, a scheduled time or a delay take no part, and each
    flight counts once however often it was delivered.
    """
    known = latest_deliveries(legs).filter("tailnum != '' AND crsdeptime IS NOT NULL AND depdelaymins IS NOT NULL AND arrdelay IS NOT NULL")
    delayed = F.struct("origin", (F.col("depdelaymins") > DELAY_THRESHOLD).alias("delayed"))
    times = known.groupBy("tailnum", "fl_date", "crsdeptime").agg(F.max(F.col("arrdelay") > DELAY_THRESHOLD).alias("late"), F.collect_list(delayed).alias("flights"))
    before = F.lag("late").over(Window.partitionBy("tailnum", "fl_date").orderBy("crsdeptime"))
    flights = times.withColumn("after_late", before).filter("after_late IS NOT NULL").select("after_late", F.inline("flights"))
    late, delay = F.col("after_late"), F.col("delayed")
    counts = flights.groupBy("origin").agg(
        count_where(late).alias("after_late"),
        count_where(late & delay).alias("delayed_after_late"),
        count_where(~late).alias("after_ontime"),
        count_where(~late & delay).alias("delayed_after_ontime"),
    )
    share = lambda group: percent(F.col(f"delayed_{group}"), F.col(group)).alias(f"pct_{group}")
    return counts.select("origin", "after_late", "delayed_after_late", share("after_late"), "after_ontime", "delayed_after_ontime", share("after_ontime"))
