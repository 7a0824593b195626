"""Relations that must hold between queries on the delivered tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import flight_queries as fq


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relations_between_queries(spark, data_root, scale):
    base = str(data_root / scale)
    either = fq.either_delayed_count_intended(spark, base).first().n
    total = fq.total_delay_count_intended(spark, base).first().n
    both = fq.both_delayed_count_intended(spark, base).first().n
    assert either == total - both

    days = fq.flights_by_weekday(spark, base).collect()
    if len(days) <= 7:
        assert sum(r.n for r in days) == fq.total_flights(spark, base).first().total_flights

    profile = fq.airport_delay_profile(spark, base).orderBy(F.desc_nulls_last("delay_mins"), "origin").limit(3)
    assert [r.origin for r in profile.collect()] == [r.origin for r in fq.top_origin_delay(spark, base).collect()]

    shares = fq.carrier_delay_profile(spark, base).collect()
    top = {r.carrier: r.pct for r in fq.carrier_delay_share(spark, base).collect()}
    for r in shares:
        if r.carrier in top:
            assert r.share_pct == pytest.approx(top[r.carrier])
    assert sum(r.share_pct for r in shares) == pytest.approx(100.0)
