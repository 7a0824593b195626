"""Delay analyses against brute force, on small made-up flights and on the delivered tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.carrier_comparison import carrier_delay_comparison
from contrail.operators.connections import earliest_connections
from contrail.operators.delay_changes import delay_change_dates
from contrail.operators.delay_influence import airport_delay_influence
from contrail.operators.delay_sketches import daily_summaries, delay_quantiles
from contrail.operators.deliveries import latest_deliveries
from contrail.operators.tail_variants import tail_number_variants
from contrail.plans import analysis_queries
from contrail.schema import FLIGHT_LEGS_SCHEMA
from contrail.sources.tables import read_flight_legs


def leg(day=date(2026, 1, 5), origin="AAA", dest="BBB", time=900.0, length=60.0, dep=0.0, arr=0.0, carrier="AA", tail="N1"):
    return ("1", "1", carrier, tail, 1, "1", origin, "2", dest, time, time, dep, time, time, arr, length, 100, day, datetime(2026, 8, 1))


def table(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_LEGS_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_quantiles_are_within_the_error(spark, data_root, scale):
    base = str(data_root / scale)
    flights = latest_deliveries(read_flight_legs(spark, base)).filter("depdelaymins IS NOT NULL").select("origin", "fl_date", "depdelaymins").toPandas()
    months = flights.groupby([flights.origin, flights.fl_date.map(lambda d: d.replace(day=1))]).depdelaymins
    delays = {key: np.sort(own.to_numpy()) for key, own in months}
    got = analysis_queries.delay_quantiles_by_period(spark, base).collect()
    assert {(r.origin, r.month): r.flights for r in got} == {key: len(own) for key, own in delays.items()}
    for r in got:
        own = delays[r.origin, r.month]
        for q, value in ((0.5, r.median), (0.9, r.p90), (0.99, r.p99)):
            assert value in own
            assert np.searchsorted(own, value) / len(own) <= q + 0.005 and np.searchsorted(own, value, "right") / len(own) >= q - 0.005


def test_many_merged_days_keep_the_error(spark):
    # 400 days of 1,000 flights in ascending order of delay, so that every day covers another range.
    flights = spark.range(400_000).select(F.lit("AAA").alias("origin"), F.expr("date_add(date'2025-01-01', cast(id / 1000 as int))").alias("fl_date"), F.col("id").cast("double").alias("depdelaymins"))
    (row,) = delay_quantiles(daily_summaries(flights), F.lit("all").alias("period")).collect()
    assert row.flights == 400_000
    assert [row.median, row.p90, row.p99] == pytest.approx([200_000, 360_000, 396_000], abs=2_000)


def journeys(flights: list[tuple[str, str, float, float]]) -> dict[tuple[str, str], float]:
    """Earliest arrivals, by extending every journey until nothing improves."""
    best: dict[tuple[str, str], float] = {}
    changed = True
    while changed:
        changed = False
        for a, b, start, end in flights:
            if end <= start:
                continue
            for origin in {a} | {o for (o, d), t in best.items() if d == a and t + 30 <= start}:
                if end < best.get((origin, b), 1e9):
                    best[origin, b], changed = end, True
    return {k: v for k, v in best.items() if k[0] != k[1]}


@pytest.mark.parametrize("seed", [1, 2])
def test_earliest_connections_equal_brute_force(spark, seed):
    draw, rows = random.Random(seed), []
    for _ in range(300):
        origin, dest = draw.choices("ABCDEFGH", k=2)
        delay = draw.choice([None, 0.0, 15.0, 400.0, -20.0])
        clock = float(draw.randrange(24) * 100 + draw.randrange(60)) + draw.choice([0, 0, 0.9])
        rows.append(leg(date(2026, 1, draw.choice([5, 6])), origin, dest, clock, draw.choice([0.0, 45.0, 200.0]), delay, draw.choice([delay, None, 5.0])))
    expected = set()
    for day in (date(2026, 1, 5), date(2026, 1, 6)):
        own = [(r[6], r[8], r[9] // 100 * 60 + r[9] % 100 // 1, r) for r in rows if r[17] == day]
        planned = journeys([(a, b, t, t + r[15]) for a, b, t, r in own])
        flown = journeys([(a, b, t + r[11], t + r[15] + r[14]) for a, b, t, r in own if r[11] is not None and r[14] is not None])
        expected |= {(day, *pair, end, flown.get(pair)) for pair, end in planned.items()}
    assert len(expected) > 60
    assert set(map(tuple, earliest_connections(table(spark, rows)).collect())) == expected


def cheapest_cut(days: list[list[float]]) -> list[int]:
    """First days of the best cut, by trying all of them."""
    every = [x for d in days for x in d]
    apart = lambda x: sum((v - sum(x) / len(x)) ** 2 for v in x)
    further = 2 * apart(every) / len(every) * log(len(every))

    def cuts(start: int):
        yield [start]
        for nxt in range(start + 7, len(days) - 6):
            for rest in cuts(nxt):
                yield [start, *rest]

    cost = lambda cut: sum(apart([x for d in days[a:b] for x in d]) for a, b in zip(cut, [*cut[1:], len(days)])) + further * (len(cut) - 1)
    return min(cuts(0) if len(days) >= 14 else [[0]], key=lambda c: (round(cost(c), 6), len(c)))


def test_delay_changes_equal_every_cut(spark):
    draw, rows, expected = random.Random(7), [], []
    levels = {"STEP": [5] * 12 + [60] * 15, "FLAT": [20] * 30, "BAD": [10] * 10 + [300] + [10] * 16, "FEW": [0] * 6 + [90] * 7, "TWO": [0] * 9 + [50] * 8 + [5] * 11, "ODD": [draw.choice([0, 40]) for _ in range(29)]}
    for origin, level in levels.items():
        noise = 0 if origin == "FLAT" else 8
        days = [[float(draw.gauss(v, noise)) if noise else 20.1 for _ in range(draw.randint(1, 5))] for v in level]
        dates = [date(2026, 1, 1) + timedelta(days=k + k // 5) for k in range(len(days))]  # some days have no flights
        rows += [leg(day, origin, dep=x) for day, own in zip(dates, days) for x in own]
        cut = cheapest_cut(days)
        for a, b in zip(cut, [*cut[1:], len(days)]):
            own = [x for d in days[a:b] for x in d]
            expected.append((origin, dates[a], dates[b - 1], len(own), pytest.approx(sum(own) / len(own))))
    rows.append(leg(origin="NONE", dep=None))
    got = sorted(map(tuple, delay_change_dates(table(spark, rows)).collect()))
    assert got == sorted(expected, key=lambda r: r[:2])
    assert sum(r[0] == "STEP" for r in got) == 2 and sum(r[0] in ("FLAT", "BAD") for r in got) == 2


def test_influence_solves_the_equations(spark):
    draw = random.Random(3)
    rows = [leg(origin=a, dest=b, arr=draw.choice([None, -5.0, 0.0, 12.0, 90.0])) for a, b in (draw.choices("ABCDEFG", k=2) for _ in range(60))]
    rows += [leg(origin="H", dest="I", arr=None)]
    names, minutes = "ABCDEFGHI", np.zeros((9, 9))
    for r in rows:
        minutes[names.index(r[6]), names.index(r[8])] += max(r[14] or 0, 0)
    received = minutes.sum(axis=0)
    handed = np.where(received > 0, minutes / np.where(received > 0, received, 1), 1 / 9)
    exact = np.linalg.solve(np.eye(9) - 0.85 * handed, np.full(9, 0.15 / 9))
    got = {r.airport: r for r in airport_delay_influence(table(spark, rows)).collect()}
    assert [got[a].influence for a in names] == pytest.approx(exact, abs=1e-12)
    assert [got[a].late_mins for a in names] == pytest.approx(minutes.sum(axis=1))
    assert sum(r.influence for r in got.values()) == pytest.approx(1)


def test_adjusted_delays_solve_least_squares(spark):
    draw, rows = random.Random(4), []
    for _ in range(500):
        carrier, origin = draw.choice(["AA", "BB", "CC"]), draw.choice("XYZ")
        if carrier == "CC" and draw.random() < 0.8:
            origin = "Z"  # the bad airport
        rows.append(leg(origin=origin, time=draw.choice([600.0, 1259.9, 1800.0]), dep=draw.gauss(10, 5) + 40 * (origin == "Z") + 3 * (carrier == "BB"), carrier=carrier))
    rows.append(leg(carrier="DD", dep=None))
    design = np.array([[r[2] == c for c in ("AA", "BB", "CC")] + [r[6] == o for o in "XYZ"] + [r[9] // 100 == h for h in (6, 12, 18)] for r in rows[:-1]], float)
    delay = np.array([r[11] for r in rows[:-1]])
    own = np.linalg.lstsq(design, delay, rcond=None)[0][:3]
    share = design[:, :3].mean(axis=0)
    got = sorted(map(tuple, carrier_delay_comparison(table(spark, rows)).collect()))
    assert [r[0] for r in got] == ["AA", "BB", "CC"] and [r[1] for r in got] == design[:, :3].sum(axis=0).tolist()
    assert [r[3] for r in got] == pytest.approx(delay.mean() + own - share @ own)
    assert got[2][2] > got[1][2] + 10 and got[2][3] < got[1][3]


def test_tail_variants_by_place_of_the_difference(spark):
    # Made-up tail numbers: N100A with one change at every place, and values that only look alike.
    near = ["100A", "N100", "XN100A", "N1000A", "N100AA", "M100A", "N200A", "N100B", "n100a", "Ｎ100A", "N100A "]
    rows = [leg(tail=t) for t in ["N100A", "N100A", *near, "N1", "001NA", None, ""]] + [leg(tail="N100C", carrier="ZZ")]
    legs = table(spark, rows)
    found = defaultdict(dict)
    for r in tail_number_variants(legs, latest_deliveries(legs)).collect():
        found[r.tailnum][r.variant] = found[r.variant][r.tailnum] = r.edits
        assert r.tailnum < r.variant and (r.flights, r.variant_flights) == (1, 1)
    assert found["N100A"] == {t: int(t not in ("n100a", "Ｎ100A", "N100A ")) for t in near}


def test_analyses_of_no_flights(spark):
    nothing = table(spark, [])
    for analysis in (earliest_connections, delay_change_dates, airport_delay_influence, carrier_delay_comparison):
        assert analysis(nothing).collect() == []
    assert tail_number_variants(nothing, nothing).collect() == []
