"""Streaming jobs over landing folders the tests fill: results equal the batch results, and a restart
from the checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import carriers, weekday
from contrail.plans.delay_model import DelayModel
from contrail.operators import features, tree
from contrail.streaming import running, scoring
from tests.edge_rows import edge_flights, separable_flights


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_running_counts_survive_a_restart(spark, scratch):
    flights = edge_flights(spark).withColumn("fl_date", F.to_date(F.lit("2026-01-01"))).withColumn("loaded_at", F.current_timestamp())
    landing, changes, ckpt = (os.path.join(scratch, d) for d in ("landing", "changes", "checkpoint"))
    _land(flights.filter(F.col("flnum") <= 3), os.path.join(landing, "a"))
    _drain(running.start_running_statistic(spark, "carrier_delay_counts", landing, changes, ckpt))
    _land(flights.filter(F.col("flnum") > 3), os.path.join(landing, "b"))
    _drain(running.start_running_statistic(spark, "carrier_delay_counts", landing, changes, ckpt))
    # A restart with nothing new must not count anything again.
    _drain(running.start_running_statistic(spark, "carrier_delay_counts", landing, changes, ckpt))
    got = sorted(map(tuple, running.read_running(spark, "carrier_delay_counts", changes).collect()))
    want = sorted(map(tuple, carriers.carrier_counts(flights).collect()))
    assert got == want


@pytest.mark.parametrize("statistic", ["flights_by_origin", "weekday_delay_hours", "delay_summary"])
def test_running_statistics_equal_batch(spark, scratch, statistic):
    flights = edge_flights(spark).withColumn("fl_date", F.to_date(F.lit("2026-01-01"))).withColumn("loaded_at", F.current_timestamp())
    landing, changes, ckpt = (os.path.join(scratch, d) for d in ("landing", "changes", "checkpoint"))
    for i, part in enumerate((flights.filter(F.col("flnum") % 2 == 0), flights.filter(F.col("flnum") % 2 == 1))):
        _land(part, os.path.join(landing, str(i)))
    _drain(running.start_running_statistic(spark, statistic, landing, changes, ckpt))
    got = running.read_running(spark, statistic, changes)
    if statistic == "weekday_delay_hours":
        want = weekday.weekday_profile(flights).select("dofW", "n", (F.col("dep_sum") / 60.0).alias("delay_hours"))
    elif statistic == "flights_by_origin":
        want = flights.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    else:
        want = spark.createDataFrame([(7, 3, 3 / 7 * 100)], "total_flights long, delayed_over_20 long, pct double")
    got_rows, want_rows = sorted(map(tuple, got.collect())), sorted(map(tuple, want.collect()))
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert list(g) == [pytest.approx(v) if isinstance(v, float) else v for v in w]


def test_scoring_stream_equals_batch_scoring(spark, scratch):
    flights = separable_flights(spark)
    encoder = features.fit_category_encoder(flights)
    model = DelayModel(encoder, tree.train_delay_tree(features.labeled_vectors(features.feature_table(flights, encoder))))
    scheduled = edge_flights(spark).withColumn("sched_id", F.col("flnum").cast("long"))
    scheduled = scheduled.withColumn("carrier", F.when(F.col("flnum") == 7, "ZZ").otherwise(F.col("carrier")))
    scheduled = scheduled.select("sched_id", *[c for c in scheduled.columns if c not in ("sched_id", "deptime", "depdelaymins", "arrtime", "arrdelay")])
    scheduled = scheduled.withColumn("fl_date", F.to_date(F.lit("2026-04-01"))).withColumn("requested_at", F.current_timestamp())
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "predictions", "checkpoint"))
    _land(scheduled.filter(F.col("sched_id") <= 4), os.path.join(landing, "a"))
    _drain(scoring.start_scoring_stream(spark, model, landing, out, ckpt))
    _land(scheduled.filter(F.col("sched_id") > 4), os.path.join(landing, "b"))
    _drain(scoring.start_scoring_stream(spark, model, landing, out, ckpt))
    _drain(scoring.start_scoring_stream(spark, model, landing, out, ckpt))
    streamed = sorted(map(tuple, scoring.read_predictions(spark, out).collect()))
    assert streamed == sorted(map(tuple, model.score(scheduled, "sched_id").collect()))
    assert [s for s, _ in streamed] == list(range(1, 8))


def test_replayed_changes_leave_running_values_unchanged(spark, scratch):
    changes = os.path.join(scratch, "changes")
    first = spark.createDataFrame([("ATL", 3, 0), ("DFW", 2, 0)], "origin string, n long, batch_id long")
    later = spark.createDataFrame([("ATL", 5, 1)], "origin string, n long, batch_id long")
    for df in (first, later, later):  # the second copy of batch 1 stands for a replay after a failure
        df.write.mode("append").parquet(changes)
    got = sorted(map(tuple, running.read_running(spark, "flights_by_origin", changes).collect()))
    assert got == [("ATL", 5), ("DFW", 2)]


def test_late_rows_still_count(spark, scratch):
    """No watermark: a file of rows loaded long before those already processed is counted in full."""
    flights = edge_flights(spark).withColumn("fl_date", F.to_date(F.lit("2026-01-01")))
    recent = flights.withColumn("loaded_at", F.to_timestamp(F.lit("2026-03-01 00:00:00")))
    late = flights.withColumn("loaded_at", F.to_timestamp(F.lit("2026-01-02 00:00:00")))
    landing, changes, ckpt = (os.path.join(scratch, d) for d in ("landing", "changes", "checkpoint"))
    _land(recent, os.path.join(landing, "a"))
    _drain(running.start_running_statistic(spark, "delay_summary", landing, changes, ckpt))
    _land(late, os.path.join(landing, "b"))
    _drain(running.start_running_statistic(spark, "delay_summary", landing, changes, ckpt))
    row = running.read_running(spark, "delay_summary", changes).first()
    assert (row.total_flights, row.delayed_over_20) == (14, 6)
