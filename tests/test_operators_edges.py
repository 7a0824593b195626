"""Operators on hand-checkable rows, with row order asserted where the operator defines it."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import aircraft, airports, carriers, categories, correlation, counts, weekday
from contrail.schema import FLIGHT_SCHEMA
from tests.edge_rows import edge_flights


@pytest.fixture(scope="module")
def flights(spark):
    return edge_flights(spark).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_total_and_threshold_counts(flights):
    assert one(counts.total_flights(flights)) == (7,)
    assert one(counts.dep_delayed_count(flights)) == (3,)  # exactly 20 is not delayed
    assert one(counts.arr_delayed_count(flights)) == (5,)
    assert one(counts.total_delay_count(flights)) == (8,)
    assert one(counts.both_delayed_count(flights)) == (3,)
    assert one(counts.not_delayed_count(flights)) == (1,)


def test_intended_counts(flights):
    m = counts.INTENDED_MEASURE
    assert one(counts.arr_delayed_count(flights, m)) == (3,)
    assert one(counts.total_delay_count(flights, m)) == (6,)
    assert one(counts.both_delayed_count(flights, m)) == (2,)
    assert one(counts.not_delayed_count(flights, m, counts.INTENDED_NOT_DELAYED_VALUE)) == (2,)
    assert one(counts.either_delayed_count(flights, m)) == (6 - 2,)


def test_delay_counts_in_one_pass_agree(flights):
    row = counts.delay_counts(flights).first().asDict()
    assert row["total_flights"] == 7 and row["dep_delayed"] == 3 and row["total_delay"] == 8
    assert row["total_delay_intended"] == 6 and row["either_delayed_intended"] == 4
    assert math.isclose(row["delay_pct"], 3 / 7 * 100)


def test_overall_pct_and_empty_input(spark, flights):
    assert math.isclose(one(counts.overall_delay_pct(flights))[0], 3 / 7 * 100)
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    assert one(counts.overall_delay_pct(empty)) == (None,)
    assert one(counts.total_flights(empty)) == (0,)


def test_top_origins_breaks_ties_by_key(flights):
    assert [tuple(r) for r in airports.top_origins(flights).collect()] == [("ATL", 3), ("DFW", 2), ("LAX", 2)]


def test_ranked_profiles(flights):
    assert [tuple(r) for r in airports.top_origin_delay(flights).collect()] == [("ATL", 3, 2), ("LAX", 2, 1), ("DFW", 2, 1)]
    # A delay of -5 is neither delayed nor on time.
    assert [tuple(r) for r in airports.top_origin_ontime(flights).collect()] == [("ATL", 3, 1), ("LAX", 2, 0), ("DFW", 2, 1)]


def test_speed_mean_and_population_deviation(flights):
    got = {r.tailnum: (r.avg_speed, r.stddev_speed) for r in aircraft.tail_profile(flights).collect()}
    assert got["N1"] == pytest.approx((400.0, 100.0))
    assert got["N2"] == pytest.approx((450.0, 50.0))
    assert got["N3"] == pytest.approx((350.0, 0.0))
    assert got["N4"] == pytest.approx((180.0, 0.0))  # the zero-duration flight is skipped


def test_zero_duration_speed_is_null(flights):
    speeds = {r.speed for r in aircraft.flight_speed(flights).filter(F.col("tailnum") == "N4").collect()}
    assert speeds == {180.0, None}


def test_carrier_share_is_of_all_delays(flights):
    rows = [tuple(r) for r in carriers.carrier_delay_share(flights).collect()]
    assert [r[0] for r in rows] == ["WN", "DL"]
    assert rows[0][1] == pytest.approx(2 / 3 * 100) and rows[1][1] == pytest.approx(1 / 3 * 100)
    profile = {r.carrier: r for r in carriers.carrier_delay_profile(flights).collect()}
    assert profile["AA"].delayed == 0 and profile["AA"].share_pct == 0.0
    assert sum(r.share_pct for r in profile.values()) == pytest.approx(100.0)


def test_no_delays_gives_no_share_rows_and_null_share(spark):
    calm = spark.createDataFrame([("1", "1", "AA", "N1", 1, "1", "ATL", "2", "DFW", 900.0, 900.0, 0.0, 1000.0, 1000.0, 0.0, 60.0, 400)], FLIGHT_SCHEMA)
    assert carriers.carrier_delay_share(calm).count() == 0
    assert carriers.carrier_delay_profile(calm).first().share_pct is None


def test_correlation_of_constant_series_is_null(spark, flights):
    assert one(correlation.corr_arr_dep_delay(flights))[0] is not None
    constant = flights.withColumn("arrdelay", F.lit(7.0))
    assert one(correlation.corr_arr_dep_delay(constant)) == (None,)
    single = flights.limit(1)
    assert one(correlation.corr_distance_speed(single)) == (None,)


def test_weekday_sum_and_mean(flights):
    hours = {r.dofW: r.delay_hours for r in weekday.delay_hours_by_weekday(flights).collect()}
    assert hours["3"] == pytest.approx(20 / 60) and hours["1"] == pytest.approx(-5 / 60)
    mean = {r.dofW: r.delay_hours for r in weekday.delay_hours_by_weekday_intended(flights).collect()}
    assert mean["4"] == pytest.approx(30.5 / 60)
    n = [tuple(r) for r in weekday.flights_by_weekday(flights).collect()]
    assert [d for d, _ in n] == sorted(d for d, _ in n) and sum(c for _, c in n) == 7


def test_planes_count_distinct_spellings(spark):
    # Made-up tail numbers: one aircraft spelled five ways, and a missing one.
    rows = [("1", "1", "AA", t, 1, "1", "ATL", "2", "DFW", 900.0, 900.0, 0.0, 1000.0, 1000.0, 0.0, 60.0, 400)
            for t in ["N12AB", "n12ab", "N12AB ", "", None, "N12AB"]]
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    assert weekday.planes_by_weekday(df).first().planes == 4
    assert weekday.approx_planes_by_weekday(df).first().planes_approx == 4
    assert aircraft.approx_distinct_tails(df).first().tails_approx == 4


def test_tail_rankings_null_group_first_on_ties(spark):
    rows = [("1", "1", "AA", t, 1, "1", "ATL", "2", "DFW", 900.0, 900.0, d, 1000.0, 1000.0, 0.0, 60.0, 400)
            for t, d in [(None, 5.0), ("A", 5.0), ("B", 9.0), ("C", None)]]
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    assert [tuple(r) for r in aircraft.tails_highest_dep_delay(df).collect()] == [("B", 9.0), (None, 5.0), ("A", 5.0)]
    assert [tuple(r) for r in aircraft.tails_lowest_dep_delay(df).collect()] == [(None, 5.0), ("A", 5.0), ("B", 9.0)]


def test_distinct_category_values_lists_sides_separately(flights):
    rows = {tuple(r) for r in categories.distinct_category_values(flights).collect()}
    assert ("origin", "ATL") in rows and ("dest", "ATL") in rows
    assert len(rows) == 3 + 3 + 3


def test_results_do_not_depend_on_partitioning(flights):
    spread = flights.repartition(5)
    for op in (airports.airport_delay_profile, carriers.carrier_delay_profile, aircraft.tail_profile):
        assert sorted(map(tuple, op(flights).collect()), key=repr) == sorted(map(tuple, op(spread).collect()), key=repr)
