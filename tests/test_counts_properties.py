"""Whole-table counts and aircraft rankings against plain-Python versions, on generated flights with
nulls, ties and repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.operators import aircraft, counts
from contrail.schema import FLIGHT_SCHEMA

delay = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 1.0, 20.0, 21.0, 40.0, 41.0, 90.0]))


@st.composite
def flight(draw):
    dep, arr = draw(delay), draw(delay)
    elapsed = draw(st.sampled_from([0.0, 20.0, 21.0, 120.0]))
    tail = draw(st.sampled_from([None, "", "N1", "N2", "n1", "N1 "]))
    return ("1", "1", "AA", tail, 1, "1", "ATL", "2", "DFW", 900.0, None, dep, 1000.0, None, arr, elapsed, 500)


def gt(x, t):
    return x is not None and x > t


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(flight(), max_size=30))
def test_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    got = counts.delay_counts(df).first().asDict()
    dep = [r[11] for r in rows]
    arr = [r[14] for r in rows]
    dur = [r[15] for r in rows]
    assert got["total_flights"] == len(rows)
    assert got["dep_delayed"] == sum(gt(d, 20) for d in dep)
    assert got["arr_delayed"] == sum(gt(d, 20) for d in dur)
    assert got["both_delayed_intended"] == sum(gt(d, 20) and gt(a, 20) for d, a in zip(dep, arr))
    assert got["either_delayed_intended"] == sum(gt(d, 20) or gt(a, 20) for d, a in zip(dep, arr))
    assert got["not_delayed_intended"] == sum(d == 0 and a == 0 for d, a in zip(dep, arr))
    assert got["not_delayed"] == sum(d == 0 and e == 20 for d, e in zip(dep, dur))
    assert got["total_delay_intended"] == got["dep_delayed"] + got["arr_delayed_intended"]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(flight(), max_size=30))
def test_tail_ranking_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[3], []).append(r[11])
    means = {t: sum(v for v in vs if v is not None) / len([v for v in vs if v is not None]) for t, vs in groups.items() if any(v is not None for v in vs)}
    # Highest mean first; ties by tail number with the NULL tail first.
    want = sorted(means.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:3]
    got = [(r.tailnum, r.avg_value) for r in aircraft.tails_highest_dep_delay(df).collect()]
    assert got == want
