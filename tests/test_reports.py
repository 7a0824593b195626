"""Report jobs: section rows, positions, appending, and nothing appended by a failed run."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from contrail.plans import reports
from contrail.schema import LINE_SCHEMA
from contrail.sources.sinks import read_report
from contrail.sources.tables import read_flight_legs
from tests.edge_rows import EDGE_CSV_LINES

SUMMARY_SECTIONS = [
    "total_flights.total_flights", "top_origins.n", "top_destinations.n", "speed_preview.avg_speed",
    "speed_preview.stddev_speed", "corr_distance_speed.corr", "corr_arr_dep_delay.corr", "flights_by_weekday.n",
    "delay_hours_by_weekday.delay_hours", "overall_delay_pct.pct", "carrier_delay_share.pct",
]


@pytest.fixture()
def edge_lines(spark):
    # A made-up landed file: the edge rows, a repeated header and one malformed line.
    values = EDGE_CSV_LINES + ["1,3,AA,N1,oops"]
    return spark.createDataFrame([("edge.csv", i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA)


def _rows(df):
    return {(r.section, r.position): (r.key, r.value) for r in df.collect()}


def test_intended_summary_swaps_weekday_sections(spark, edge_lines, scratch):
    out = reports.run_report(spark, edge_lines, os.path.join(scratch, "report"), "summary_report_intended", intended=True)
    sections = {r.section for r in out.collect()}
    assert "planes_by_weekday_intended.planes" in sections and "flights_by_weekday.n" not in sections
    assert "delay_hours_by_weekday_intended.delay_hours" in sections


def test_delay_report_sections(spark, edge_lines, scratch):
    rows = _rows(reports.run_report(spark, edge_lines, os.path.join(scratch, "report"), "delay_report"))
    assert rows[("top_origin_delay.total_flights", 1)] == ("ATL", 3.0)
    assert rows[("top_origin_delay.delayed_flights", 2)] == ("LAX", 1.0)
    assert rows[("top_origin_ontime.ontime_flights", 2)] == ("LAX", 0.0)
    assert rows[("avg_dep_delay_by_origin.avg_dep_delay", 1)][0] == "ATL"  # key order
    assert rows[("total_delay_count.n", 1)] == ("", 8.0)
    assert rows[("not_delayed_count.n", 1)] == ("", 1.0)
    assert rows[("tails_lowest_dep_delay.avg_value", 1)] == ("N4", -2.5)
    intended = _rows(reports.run_report(spark, edge_lines, os.path.join(scratch, "report"), "delay_report_intended", intended=True))
    assert intended[("either_delayed_count_intended.n", 1)] == ("", 4.0)
    assert intended[("total_delay_count_intended.n", 1)] == ("", 6.0)
    assert "total_delay_count.n" not in {s for s, _ in intended}


def test_every_run_appends_again(spark, edge_lines, scratch):
    path = os.path.join(scratch, "report")
    first = reports.run_report(spark, edge_lines, path, "summary_report").count()
    reports.run_report(spark, edge_lines, path, "summary_report")
    assert read_report(spark, path, "summary_report").count() == 2 * first


def test_failed_run_appends_nothing(spark, edge_lines, scratch):
    path = os.path.join(scratch, "report")
    before = reports.run_report(spark, edge_lines, path, "summary_report").count()
    broken = edge_lines.withColumn("value", F.when(F.col("line_no") == 3, F.raise_error(F.lit("lost input"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost input"):
        reports.run_report(spark, broken, path, "summary_report")
    assert read_report(spark, path, "summary_report").count() == before


def test_concurrent_runs_append_independently(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    from contrail.sources.sinks import append_report

    path = os.path.join(scratch, "report")
    rows = spark.createDataFrame([(f"s.{i}", 1, "", float(i)) for i in range(50)], "section string, position int, key string, value double")
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(lambda i: append_report(rows, path, "summary_report").count(), range(4)))
    assert results == [50] * 4
    assert read_report(spark, path, "summary_report").count() == 200


def test_csv_report_round_trip(spark, edge_lines, scratch):
    path = os.path.join(scratch, "report_csv")
    parquet_rows = _rows(reports.run_report(spark, edge_lines, os.path.join(scratch, "report"), "delay_report"))
    csv_rows = _rows(reports.run_report(spark, edge_lines, path, "delay_report", fmt="csv"))
    assert csv_rows.keys() == parquet_rows.keys()
    for k, (key, value) in parquet_rows.items():
        assert csv_rows[k][0] == key
        assert csv_rows[k][1] == pytest.approx(value)
    reports.run_report(spark, edge_lines, path, "delay_report", fmt="csv")
    assert read_report(spark, path, "delay_report", fmt="csv").count() == 2 * len(csv_rows)


@pytest.mark.parametrize(
    "build, intended, scans",
    [(reports.delay_rows, False, 3), (reports.delay_rows, True, 3), (reports.summary_rows, False, 4), (reports.summary_rows, True, 5)],
)
def test_sections_share_flight_scans(spark, sf0001, build, intended, scans):
    flights = read_flight_legs(spark, sf0001)
    alone = _rows(build(flights, intended))
    kept = []
    shared = build(flights, intended, kept)
    plan = shared._jdf.queryExecution().executedPlan().toString()
    # A persisted aggregate shows its scan wherever it is read, each time with the same column ids.
    assert len(set(re.findall(r"FileScan parquet (\[[^\]]*\])", plan))) == scans
    rows = _rows(shared)
    for df in kept:
        df.unpersist()
    assert rows.keys() == alone.keys()
    for place, (key, value) in alone.items():
        assert rows[place] == (key, pytest.approx(value, rel=1e-9))


def test_report_without_flights(spark, scratch):
    lines = spark.createDataFrame([], LINE_SCHEMA)
    for report in ("delay_report", "summary_report"):
        rows = _rows(reports.run_report(spark, lines, os.path.join(scratch, "report"), report))
        assert rows[("total_flights.total_flights", 1)] == ("", 0.0)
