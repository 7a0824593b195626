"""Approximate distinct counts stay within 5 % of the exact counts, and repeated rows change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators import aircraft, weekday
from contrail.sources.tables import read_flight_legs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_counts_within_bound(spark, data_root, scale):
    legs = read_flight_legs(spark, str(data_root / scale))
    exact = legs.agg(F.count_distinct("tailnum")).first()[0]
    approx = aircraft.approx_distinct_tails(legs).first().tails_approx
    assert abs(approx - exact) <= 0.05 * exact
    per_day = {r.dofW: r.planes for r in weekday.planes_by_weekday(legs).collect()}
    for r in weekday.approx_planes_by_weekday(legs).collect():
        assert abs(r.planes_approx - per_day[r.dofW]) <= 0.05 * per_day[r.dofW]


def test_repeats_do_not_change_the_estimate(spark, sf001):
    legs = read_flight_legs(spark, sf001)
    once = aircraft.approx_distinct_tails(legs).first()[0]
    assert aircraft.approx_distinct_tails(legs.unionByName(legs)).first()[0] == once
