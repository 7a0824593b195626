"""Rankings, means and correlations against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from contrail.plans import flight_queries as fq
from contrail.sources.tables import read_flight_legs


@pytest.fixture(scope="module")
def legs(spark, sf0001):
    return [r.asDict() for r in read_flight_legs(spark, sf0001).collect()]


def groups(legs, key):
    out = defaultdict(list)
    for row in legs:
        out[row[key]].append(row)
    return out


def values(rows, column):
    return [r[column] for r in rows if r[column] is not None]


def mean(xs):
    return math.fsum(xs) / len(xs) if xs else None


def close(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            assert x == pytest.approx(y, rel=1e-9) if isinstance(y, float) else x == y


def top(scored, k, largest=True):
    """The k keys of largest (or smallest) score, ties by key; groups without a score come last."""
    known = [(s, key) for key, s in scored.items() if s is not None]
    return [key for _, key in sorted(known, key=lambda x: (-x[0] if largest else x[0], x[1] is not None, x[1]))[:k]]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_top_destinations(spark, sf0001, legs):
    sizes = {k: len(v) for k, v in groups(legs, "dest").items()}
    assert rows_of(fq.top_destinations(spark, sf0001)) == [(k, sizes[k]) for k in top(sizes, 5)]


RANKINGS = [
    (fq.top_dest_delay, "dest", lambda g: sum(values(g, "crselapsedtime")), lambda g: sum(x != 0 for x in values(g, "crselapsedtime"))),
    (fq.top_dest_delay_intended, "dest", lambda g: sum(values(g, "arrdelay")), lambda g: sum(x > 0 for x in values(g, "arrdelay"))),
    (fq.top_dest_ontime, "dest", lambda g: sum(values(g, "crselapsedtime")), lambda g: sum(x == 0 for x in values(g, "crselapsedtime"))),
    (fq.top_dest_ontime_intended, "dest", lambda g: sum(x == 0 for x in values(g, "arrdelay")), lambda g: sum(x == 0 for x in values(g, "arrdelay"))),
    (fq.top_origin_ontime_intended, "origin", lambda g: sum(x == 0 for x in values(g, "depdelaymins")), lambda g: sum(x == 0 for x in values(g, "depdelaymins"))),
]


@pytest.mark.parametrize("query, key, score, counted", RANKINGS, ids=lambda x: getattr(x, "__name__", ""))
def test_airport_rankings(spark, sf0001, legs, query, key, score, counted):
    by = groups(legs, key)
    best = top({k: score(g) for k, g in by.items()}, 3)
    assert rows_of(query(spark, sf0001)) == [(k, len(by[k]), counted(by[k])) for k in best]


@pytest.mark.parametrize(
    "query, column",
    [(fq.avg_dep_delay_by_origin, "depdelaymins"), (fq.avg_arrival_by_origin, "crselapsedtime"), (fq.avg_arrival_by_origin_intended, "arrdelay")],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_means_by_origin(spark, sf0001, legs, query, column):
    close(sorted(rows_of(query(spark, sf0001))), sorted((k, mean(values(g, column))) for k, g in groups(legs, "origin").items()))


@pytest.mark.parametrize(
    "query, column, largest",
    [
        (fq.tails_highest_arrival, "crselapsedtime", True),
        (fq.tails_lowest_arrival, "crselapsedtime", False),
        (fq.tails_highest_arrival_intended, "arrdelay", True),
        (fq.tails_lowest_arrival_intended, "arrdelay", False),
    ],
    ids=lambda x: getattr(x, "__name__", str(x)),
)
def test_aircraft_rankings(spark, sf0001, legs, query, column, largest):
    means = {k: mean(values(g, column)) for k, g in groups(legs, "tailnum").items()}
    close([r[:2] for r in rows_of(query(spark, sf0001))], [(k, means[k]) for k in top(means, 3, largest)])


def pearson(pairs):
    xs, ys = zip(*pairs)
    mx, my = mean(xs), mean(ys)
    return math.fsum((x - mx) * (y - my) for x, y in pairs) / math.sqrt(math.fsum((x - mx) ** 2 for x in xs) * math.fsum((y - my) ** 2 for y in ys))


def test_correlations(spark, sf0001, legs):
    speed = [(r["dist"], r["dist"] / (r["crselapsedtime"] / 60)) for r in legs if r["crselapsedtime"]]
    delays = [(r["arrdelay"], r["depdelaymins"]) for r in legs if None not in (r["arrdelay"], r["depdelaymins"])]
    assert fq.corr_distance_speed(spark, sf0001).first()[0] == pytest.approx(pearson(speed), rel=1e-9)
    assert fq.corr_arr_dep_delay(spark, sf0001).first()[0] == pytest.approx(pearson(delays), rel=1e-9)


def test_late_aircraft(spark, sf0001, legs):
    flights = {tuple(v for k, v in r.items() if k != "loaded_at"): r for r in legs if r["tailnum"] and None not in (r["depdelaymins"], r["arrdelay"])}.values()
    days = defaultdict(list)
    for r in flights:
        days[r["tailnum"], r["fl_date"]].append(r)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for own in days.values():
        for r in own:
            earlier = [x for x in own if x["crsdeptime"] < r["crsdeptime"]]
            if earlier:
                time = max(x["crsdeptime"] for x in earlier)
                late = any(x["arrdelay"] > 20 for x in earlier if x["crsdeptime"] == time)
                at = expected[r["origin"]]
                at[0 if late else 2] += 1
                at[1 if late else 3] += r["depdelaymins"] > 20
    got = {r[0]: [r[1], r[2], r[4], r[5]] for r in rows_of(fq.late_aircraft_report(spark, sf0001))}
    assert got == dict(expected) and got
