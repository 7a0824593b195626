"""The command-line jobs, run in the test session on the smallest delivered tables."""

from __future__ import annotations

import os

import pytest

from contrail.__main__ import main
from contrail.sources.sinks import read_report


def test_report_job_appends(spark, sf0001, scratch):
    lines = os.path.join(sf0001, "flight_lines.parquet")
    report = os.path.join(scratch, "report")
    main(["summary-report", "--lines", lines, "--report", report], spark)
    main(["summary-report", "--lines", lines, "--report", report], spark)
    rows = read_report(spark, report, "summary_report")
    assert rows.count() == 2 * rows.select("section", "position").distinct().count()


def test_strict_ingest_job_fails(spark, sf0001, scratch):
    with pytest.raises(Exception, match="malformed flight line"):
        main(["ingest", "--strict", "--lines", os.path.join(sf0001, "flight_lines.parquet"), "--out", os.path.join(scratch, "strict")], spark)


def test_score_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "predictions")
    main(
        [
            "score",
            "--flights", os.path.join(sf0001, "flight_legs.parquet"),
            "--scheduled", os.path.join(sf0001, "scheduled_flights.parquet"),
            "--model", os.path.join(scratch, "model"),
            "--out", out,
        ],
        spark,
    )
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf0001, "scheduled_flights.parquet")).count()


def test_report_from_an_earlier_ingest(spark, sf0001, scratch):
    lines = os.path.join(sf0001, "flight_lines.parquet")
    ingested, report = os.path.join(scratch, "ingest"), os.path.join(scratch, "report")
    main(["ingest", "--lines", lines, "--out", ingested], spark)
    main(["delay-report", "--ingested", ingested, "--report", report], spark)
    main(["delay-report", "--lines", lines, "--report", report], spark)
    rows = read_report(spark, report, "delay_report").groupBy("section", "position", "key", "value").count()
    assert rows.filter("count != 2").count() == 0


def test_stream_stats_job_drains_landed_files(spark, sf0001, scratch):
    from contrail.streaming.running import read_running

    landing, changes, ckpt = (os.path.join(scratch, d) for d in ("landing", "changes", "checkpoint"))
    legs = spark.read.parquet(os.path.join(sf0001, "flight_legs.parquet"))
    legs.coalesce(1).write.parquet(os.path.join(landing, "a"))
    main(["stream-stats", "--statistic", "delay_summary", "--landing", landing, "--changes", changes, "--checkpoint", ckpt], spark)
    assert read_running(spark, "delay_summary", changes).first().total_flights == legs.count()


def test_score_job_reuses_a_saved_model(spark, sf0001, scratch):
    scheduled = os.path.join(sf0001, "scheduled_flights.parquet")
    model = os.path.join(scratch, "model")
    first, second = os.path.join(scratch, "p1"), os.path.join(scratch, "p2")
    main(["score", "--flights", os.path.join(sf0001, "flight_legs.parquet"), "--scheduled", scheduled, "--model", model, "--out", first], spark)
    main(["score", "--scheduled", scheduled, "--model", model, "--out", second], spark)
    assert sorted(map(tuple, spark.read.parquet(first).collect())) == sorted(map(tuple, spark.read.parquet(second).collect()))
