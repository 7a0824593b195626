"""The report jobs: ingest landed flight lines, compute statistics, append them to a report table.

Report rows are ``section, position, key, value``. ``section`` is ``<query>.<column>``; ``position``
counts from 1 in the query's own order, or in key order for a result without one; ``key`` is the
query's key as text, or '' for a one-row result; ``value`` is the number as a double.

The landed lines are ingested once into the run's folder and every statistic reads the typed flights,
pruned to its columns. Groupings over bounded keys are added up from a shared aggregate, and all the
sections that a grouping feeds are emitted from it as rows carrying a sort score and an optional top-k cut. One window, partitioned by section, then numbers every section.
These groupings have bounded key sets (airports, carriers, days), so each window partition is small.
Per-aircraft rankings are different: the number of aircraft grows with the data, so each of them is a
distributed top-k (``TakeOrderedAndProject``) and only its k rows reach the window.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import DELAY_THRESHOLD, count_where, pearson
from contrail.operators import aircraft, airports, carriers, correlation, counts, weekday
from contrail.session import run_folder, work_dir
from contrail.sources.ingest import drop_ingested_flights, read_ingested_flights, write_ingest
from contrail.sources.sinks import append_report
from contrail.sources.tables import read_flight_lines


@dataclass(frozen=True)
class Part:
    """One section drawn from a grouped result.

    ``value`` is the reported column. Without ``score`` the rows take positions in key order; with it
    they are ranked by the score (descending unless ``descending`` is false), ties by key. ``keep``
    cuts the section to its first rows, as a top-k list does.
    """

    section: str
    value: str
    score: str | None = None
    descending: bool = True
    keep: int | None = None


def grouped_rows(result: DataFrame, key: str | None, parts: list[Part]) -> DataFrame:
    """All the sections of one grouped result as candidate report rows, in one projection."""
    key_text = F.col(key).cast("string") if key else F.lit("")

    def sort_score(p: Part) -> Column:
        if not p.score:
            return F.lit(0.0)
        score = F.col(p.score).cast("double")
        return -score if p.descending else score

    rows = F.array(
        *[
            F.struct(
                F.lit(p.section).alias("section"),
                sort_score(p).alias("sort_score"),
                key_text.alias("key"),
                F.col(p.value).cast("double").alias("value"),
                F.lit(p.keep).cast("int").alias("keep"),
            )
            for p in parts
        ]
    )
    return result.select(F.inline(rows))


def number_sections(candidates: list[DataFrame]) -> DataFrame:
    """Union the candidate rows, number each section in its order and apply its top-k cut."""
    rows = candidates[0]
    for more in candidates[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("section").orderBy(F.col("sort_score").asc_nulls_last(), F.col("key").asc_nulls_first())
    numbered = rows.withColumn("position", F.row_number().over(order).cast("int"))
    return numbered.filter(F.col("keep").isNull() | (F.col("position") <= F.col("keep"))).select("section", "position", "key", "value")


def report_totals(flights: DataFrame) -> DataFrame:
    """Every one-row value of both reports in one aggregate: counts, the percentage, the correlations."""
    dist_x, speed_y = correlation.distance_speed_pair()
    arr_x, dep_y = correlation.arr_dep_delay_pair()
    return counts.delay_counts(
        flights,
        extra=[
            pearson(dist_x, speed_y).alias("corr_distance_speed"),
            pearson(arr_x, dep_y).alias("corr_arr_dep_delay"),
        ],
    )


def _tail_ranking(tails: DataFrame, section: str, measure: str, descending: bool) -> DataFrame:
    ranked = aircraft.rank_tails(tails, measure, descending)
    return grouped_rows(ranked, "tailnum", [Part(section, "avg_value", "avg_value", descending)])


def _keep(groups: DataFrame, kept: list[DataFrame] | None) -> DataFrame:
    """Persist an aggregate that several sections read, and list it in ``kept`` to be released after the append.

    Each section would otherwise be pruned to its own columns and aggregated from its own scan.
    """
    if kept is None:
        return groups
    kept.append(groups.persist(StorageLevel.MEMORY_AND_DISK))
    return groups


def summary_rows(flights: DataFrame, intended: bool = False, kept: list[DataFrame] | None = None) -> DataFrame:
    """Traffic, speed, correlation, weekday and carrier sections.

    Origins, weekdays and carriers add up one aggregate by all three, whose number of groups is bounded.
    """
    totals = grouped_rows(
        report_totals(flights),
        None,
        [
            Part("total_flights.total_flights", "total_flights"),
            Part("corr_distance_speed.corr", "corr_distance_speed"),
            Part("corr_arr_dep_delay.corr", "corr_arr_dep_delay"),
            Part("overall_delay_pct.pct", "delay_pct"),
        ],
    )
    top = airports.TOP_AIRPORTS
    dep = F.col("depdelaymins")
    groups = flights.groupBy("origin", "carrier", "dofW").agg(
        F.count(F.lit(1)).alias("n"), F.sum(dep).alias("dep_sum"), F.count(dep).alias("dep_known"), count_where(dep > DELAY_THRESHOLD).alias("delayed")
    )
    groups = _keep(groups, kept)
    origins = grouped_rows(groups.groupBy("origin").agg(F.sum("n").alias("n")), "origin", [Part("top_origins.n", "n", "n", keep=top)])
    dests = grouped_rows(airports.flights_per(flights, "dest"), "dest", [Part("top_destinations.n", "n", "n", keep=top)])
    preview = grouped_rows(
        aircraft.speed_preview(flights),
        "tailnum",
        [Part("speed_preview.avg_speed", "avg_speed"), Part("speed_preview.stddev_speed", "stddev_speed")],
    )
    days = groups.groupBy("dofW").agg(*[F.sum(c).alias(c) for c in ("n", "dep_sum", "dep_known")])
    days = days.withColumn("sum_hours", F.col("dep_sum") / 60.0).withColumn("mean_hours", F.try_divide("dep_sum", "dep_known") / 60.0)
    if intended:
        week = [
            grouped_rows(weekday.planes_by_weekday(flights), "dofW", [Part("planes_by_weekday_intended.planes", "planes")]),
            grouped_rows(days, "dofW", [Part("delay_hours_by_weekday_intended.delay_hours", "mean_hours", keep=weekday.WEEKDAYS)]),
        ]
    else:
        week = [
            grouped_rows(
                days,
                "dofW",
                [
                    Part("flights_by_weekday.n", "n", keep=weekday.WEEKDAYS),
                    Part("delay_hours_by_weekday.delay_hours", "sum_hours", keep=weekday.WEEKDAYS),
                ],
            )
        ]
    delayed = groups.groupBy("carrier").agg(F.sum("delayed").alias("delayed")).filter("delayed > 0")
    shares = carriers.share_of_total(delayed, "delayed", "pct")
    carrier = grouped_rows(shares, "carrier", [Part("carrier_delay_share.pct", "pct", "pct", keep=carriers.TOP_CARRIERS)])
    return number_sections([totals, origins, dests, preview, *week, carrier])


def delay_rows(flights: DataFrame, intended: bool = False, kept: list[DataFrame] | None = None) -> DataFrame:
    """Delay counts, airport rankings and aircraft rankings.

    The flights are read three times: per origin, whose counts add up to those of all flights, per
    destination and per aircraft.
    """
    sfx = "_intended" if intended else ""
    k = airports.TOP_RANKED
    count_parts = [
        Part("total_flights.total_flights", "total_flights"),
        Part("dep_delayed_count.n", "dep_delayed"),
        Part(f"arr_delayed_count{sfx}.n", "arr_delayed_intended" if intended else "arr_delayed"),
        Part(f"total_delay_count{sfx}.n", "total_delay_intended" if intended else "total_delay"),
        Part(f"both_delayed_count{sfx}.n", "both_delayed_intended" if intended else "both_delayed"),
        Part(f"not_delayed_count{sfx}.n", "not_delayed_intended" if intended else "not_delayed"),
    ]
    if intended:
        count_parts.append(Part("either_delayed_count_intended.n", "either_delayed_intended"))
    counted = [c.alias(name) for name, c in counts.count_columns().items() if name != "total_flights"]
    by_origin = _keep(airports.origin_profile(flights, counted), kept)
    totals = grouped_rows(counts.add_up_counts(by_origin), None, count_parts)

    origin_parts = [
        Part("top_origins.n", "total_flights", "total_flights", keep=airports.TOP_AIRPORTS),
        Part("avg_dep_delay_by_origin.avg_dep_delay", "dep_avg"),
        Part(f"avg_arrival_by_origin{sfx}.avg_value", "arr_avg" if intended else "elapsed_avg"),
        Part("top_origin_delay.total_flights", "total_flights", "dep_sum", keep=k),
        Part("top_origin_delay.delayed_flights", "dep_positive", "dep_sum", keep=k),
    ]
    dest_parts = [Part("top_destinations.n", "total_flights", "total_flights", keep=airports.TOP_AIRPORTS)]
    if intended:
        origin_parts += [
            Part("top_origin_ontime_intended.total_flights", "total_flights", "dep_zero", keep=k),
            Part("top_origin_ontime_intended.ontime_flights", "dep_zero", "dep_zero", keep=k),
        ]
        dest_parts += [
            Part("top_dest_delay_intended.total_flights", "total_flights", "arr_sum", keep=k),
            Part("top_dest_delay_intended.delayed_flights", "arr_positive", "arr_sum", keep=k),
            Part("top_dest_ontime_intended.total_flights", "total_flights", "arr_zero", keep=k),
            Part("top_dest_ontime_intended.ontime_flights", "arr_zero", "arr_zero", keep=k),
        ]
    else:
        origin_parts += [
            Part("top_origin_ontime.total_flights", "total_flights", "dep_sum", keep=k),
            Part("top_origin_ontime.ontime_flights", "dep_zero", "dep_sum", keep=k),
        ]
        dest_parts += [
            Part("top_dest_delay.total_flights", "total_flights", "elapsed_sum", keep=k),
            Part("top_dest_delay.delayed_flights", "elapsed_positive", "elapsed_sum", keep=k),
            Part("top_dest_ontime.total_flights", "total_flights", "elapsed_sum", keep=k),
            Part("top_dest_ontime.ontime_flights", "elapsed_zero", "elapsed_sum", keep=k),
        ]
    origins = grouped_rows(by_origin, "origin", origin_parts)
    dests = grouped_rows(airports.dest_profile(flights), "dest", dest_parts)

    tails = _keep(aircraft.tail_profile(flights).select("tailnum", "dep_avg", "elapsed_avg", "arr_avg"), kept)
    arrival = "arr_avg" if intended else "elapsed_avg"
    tail_rows = [
        _tail_ranking(tails, "tails_highest_dep_delay.avg_value", "dep_avg", True),
        _tail_ranking(tails, "tails_lowest_dep_delay.avg_value", "dep_avg", False),
        _tail_ranking(tails, f"tails_highest_arrival{sfx}.avg_value", arrival, True),
        _tail_ranking(tails, f"tails_lowest_arrival{sfx}.avg_value", arrival, False),
    ]
    return number_sections([totals, origins, dests, *tail_rows])


def run_report(
    spark: SparkSession,
    lines: DataFrame,
    report_path: str,
    report: str,
    intended: bool = False,
    work: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Ingest ``lines``, compute the report's sections and append them; returns this run's rows.

    The ingest table (typed flights and quarantine) goes to ``work``. By default this is a new run folder, of
    which only the quarantine stays once the report is appended.
    Nothing reaches the report until every section has been computed, in the single append job.
    """
    ingest_path = os.path.join(work or run_folder(spark, report), "ingest")
    write_ingest(lines, ingest_path)
    rows = append_flight_report(read_ingested_flights(spark, ingest_path), report_path, report, intended, fmt)
    if not work:
        drop_ingested_flights(spark, ingest_path)
    return rows


def append_flight_report(flights: DataFrame, report_path: str, report: str, intended: bool = False, fmt: str = "parquet") -> DataFrame:
    """Compute a report over a typed flight table (such as an earlier ingest) and append it."""
    build = summary_rows if report.startswith("summary_report") else delay_rows
    kept: list[DataFrame] = []
    try:
        return append_report(build(flights, intended, kept), report_path, report, fmt=fmt)
    finally:
        for df in kept:
            df.unpersist()


def default_report_path(spark: SparkSession) -> str:
    return os.path.join(work_dir(spark), "reports")


def summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary report over the landed lines under ``base_dir``, appended to the shared report table."""
    return run_report(spark, read_flight_lines(spark, base_dir), default_report_path(spark), "summary_report")


def summary_report_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary report with aircraft counted per weekday and mean delay hours per weekday."""
    return run_report(spark, read_flight_lines(spark, base_dir), default_report_path(spark), "summary_report_intended", intended=True)


def delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay-ranking report over the landed lines under ``base_dir``."""
    return run_report(spark, read_flight_lines(spark, base_dir), default_report_path(spark), "delay_report")


def delay_report_intended(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay-ranking report with arrival delay read from arrdelay and on-time ranked by count."""
    return run_report(spark, read_flight_lines(spark, base_dir), default_report_path(spark), "delay_report_intended", intended=True)
