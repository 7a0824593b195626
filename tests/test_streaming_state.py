"""Streams that remember flights and aircraft, on made-up rows landed in several parts with restarts between."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from contrail.schema import FLIGHT_LEGS_SCHEMA
from contrail.streaming import aircraft_alerts, distinct_flights


def leg(tail: str | None, day: date, time: float, arrdelay: float | None, landed_after: float) -> tuple:
    """A flight row that lands so many days after the start of its flight date."""
    landed = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=landed_after)
    return ("1", "1", "AA", tail, 7, "1", "AAA", "2", "BBB", time, time, None, time, time, arrdelay, 60.0, 100, day, landed)


def feed(seed: int) -> list[tuple]:
    """Flights of a few aircraft with re-deliveries, rows at the edges of the time limits and one date far ahead."""
    draw, rows = random.Random(seed), []
    for k in range(300):
        day = date(2026, 1, 1) + timedelta(days=draw.randrange(90))
        row = leg(draw.choice(["N1", "N2", "n1", "N3", None, ""]), day, float(draw.choice([800, 1200, 1700])), draw.choice([None, 5.0, 20.0, 21.0, 90.0, 45.0]), draw.choice([0.5, 1.2, 1.4, 2.9, 3.0, 40.0, 69.9, 70.0]))
        rows.append(row)
        if draw.random() < 0.3:
            rows += [(*row[:-1], row[-1] + timedelta(days=draw.choice([0, 0.5, 30, 69])))]
    ahead = leg("N9", date(2062, 5, 1), 800.0, 90.0, -13_200)
    rows += [ahead, (*ahead[:-1], ahead[-1] + timedelta(days=40))]
    return sorted(rows, key=lambda r: r[-1])


def in_parts(spark, rows: list[tuple], folder: str, cuts: list[float], start) -> None:
    """Land the rows in parts; the stream stops and starts again after each."""
    edges = [0, *(int(c * len(rows)) for c in cuts), len(rows)]
    for part, (a, b) in enumerate(zip(edges, edges[1:])):
        spark.createDataFrame(rows[a:b], FLIGHT_LEGS_SCHEMA).coalesce(2).write.parquet(os.path.join(folder, f"part-{part}"))
        queries = start()
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()


@pytest.mark.parametrize(("seed", "cuts", "zone"), [(1, [0.2, 0.5, 0.9], "UTC"), (2, [0.6], "Pacific/Auckland")])
def test_each_flight_lands_once(spark, scratch, seed, cuts, zone):
    rows, table, landing = feed(seed), os.path.join(scratch, "table"), os.path.join(scratch, "landing")
    start_of = lambda r: datetime(r[17].year, r[17].month, r[17].day, tzinfo=timezone.utc)
    timely = [r for r in rows if r[-1] < start_of(r) + timedelta(days=70)]
    first = {}
    for r in timely:
        first[r[:-1]] = min(r[-1], first.get(r[:-1], r[-1]))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        in_parts(spark, rows, landing, cuts, lambda: distinct_flights.start_distinct_flights(spark, landing, table, os.path.join(scratch, "checkpoint")))
        order = lambda found: sorted(found, key=repr)
        seconds = lambda found: order((*r[:-1], r[-1].timestamp()) for r in found)
        assert seconds(map(tuple, distinct_flights.read_distinct_flights(spark, table).collect())) == seconds((*k, t) for k, t in first.items())
        assert distinct_flights.read_late_rows(spark, table).count() == len(rows) - len(timely)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_batch_counts_once(spark, scratch):
    row = spark.createDataFrame([leg("N1", date(2026, 1, 1), 800.0, 1.0, 1)], FLIGHT_LEGS_SCHEMA)
    write = distinct_flights._append(os.path.join(scratch, "flights"))
    for _ in range(2):  # as after a failure between writing the batch and noting it
        write(row, 0)
    assert distinct_flights.read_distinct_flights(spark, scratch).count() == 1


def test_flights_of_a_batch_are_read_without_a_shuffle(spark, scratch):
    row = spark.createDataFrame([leg("N1", date(2026, 1, 1), 800.0, 1.0, 1)], FLIGHT_LEGS_SCHEMA)
    distinct_flights._append(os.path.join(scratch, "flights"))(row, 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to be sent around
    try:
        found = distinct_flights.read_distinct_flights(spark, scratch)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and found.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def runs_of_late_arrivals(rows: list[tuple]) -> list[tuple]:
    """The alerts, from all rows at once."""
    arrivals: dict[str, dict] = {}
    for r in rows:
        start = datetime(r[17].year, r[17].month, r[17].day, tzinfo=timezone.utc)
        if r[3] and r[14] is not None and r[-1] < start + timedelta(days=3):
            own = arrivals.setdefault(r[3], {})
            own[r[17], r[9]] = max(r[14], own.get((r[17], r[9]), r[14]))
    out = []
    for tail, own in arrivals.items():
        run = []
        for (day, time), delay in sorted(own.items()):
            run = [*run, delay] if delay > 20 else []
            if len(run) == 3:
                out.append((tail, day, time, sum(run)))
    return sorted(out)


@pytest.mark.parametrize(("seed", "cuts"), [(3, []), (4, [0.1, 0.4, 0.41, 0.8])])
def test_alerts_equal_all_rows_at_once(spark, scratch, seed, cuts):
    rows = [r for r in feed(seed) if r[3] != "N9"]
    landing, alerts = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    last = leg(None, date(2026, 7, 1), 800.0, None, 1)  # lets the clock pass the other rows
    in_parts(spark, [*rows, last], landing, cuts, lambda: aircraft_alerts.start_aircraft_alerts(spark, landing, alerts, os.path.join(scratch, "checkpoint")))
    expected = runs_of_late_arrivals(rows)
    assert expected and sorted(map(tuple, aircraft_alerts.read_alerts(spark, alerts).collect())) == expected
