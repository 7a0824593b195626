"""The daily delay table load by load, and the month-by-month test of predicted delay risk."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from contrail.operators import daily_delays, risk_backtest
from contrail.operators.deliveries import late_aircraft_report
from contrail.plans.delivery_jobs import delay_risk_backtest
from contrail.schema import FLIGHT_LEGS_SCHEMA


def leg(number, day, delay, landed, carrier="AA"):
    """A made-up flight."""
    return ("1", "1", carrier, "N1", number, "1", "ATL", "2", "DFW", 900.0, 900.0, delay, 1000.0, 1000.0, 0.0, 60.0, 300, day, landed)


JAN, FEB = date(2026, 1, 5), date(2026, 2, 5)
FIRST = [leg(1, JAN, 30.0, datetime(2026, 1, 6)), leg(1, JAN, 30.0, datetime(2026, 1, 6)), leg(2, JAN, None, datetime(2026, 1, 31, 23, 59))]
SECOND = [
    leg(1, JAN, 30.0, datetime(2026, 2, 1)),  # delivered again
    leg(3, JAN, -5.0, datetime(2026, 2, 2)),  # landed late
    leg(4, FEB, None, datetime(2026, 2, 6), None),
    leg(5, None, 21.0, datetime(2026, 2, 6)),
]


def rows(spark, table):
    return {tuple(r) for r in daily_delays.read_daily_delays(spark, table).collect()}


def test_loads_correct_earlier_dates_and_can_be_repeated(spark, scratch):
    first, second = (spark.createDataFrame(x, FLIGHT_LEGS_SCHEMA) for x in (FIRST, SECOND))
    assert rows(spark, scratch) == set()
    daily_delays.load_landed_flights(first, scratch)
    assert rows(spark, scratch) == {(JAN, "AA", 2, 1, 1, 30.0)}
    after = {(JAN, "AA", 3, 1, 1, 25.0), (FEB, None, 1, 1, 0, None), (None, "AA", 1, 0, 1, 21.0)}
    for landed in (second, first, second, first.limit(0)):
        daily_delays.load_landed_flights(landed, scratch)
        assert rows(spark, scratch) == after


def test_reading_writes_nothing(spark, scratch):
    files = lambda: sorted(str(p) for p in Path(scratch).rglob("*"))
    assert rows(spark, scratch) == set() and files() == []
    daily_delays.load_landed_flights(spark.createDataFrame(FIRST, FLIGHT_LEGS_SCHEMA), scratch)
    before = files()
    assert rows(spark, scratch) and files() == before


def test_flight_without_a_scheduled_time_is_no_previous_flight(spark):
    late, next_ = list(leg(1, JAN, 30.0, datetime(2026, 1, 6))), list(leg(2, JAN, 30.0, datetime(2026, 1, 6)))
    late[9], late[14] = None, 90.0
    assert late_aircraft_report(spark.createDataFrame([tuple(late), tuple(next_)], FLIGHT_LEGS_SCHEMA)).collect() == []


def test_load_after_one_that_stored_flights_but_no_counts(spark, scratch):
    first = spark.createDataFrame(FIRST, FLIGHT_LEGS_SCHEMA)
    first.drop("loaded_at").write.partitionBy("fl_date").parquet(f"{scratch}/flights")
    daily_delays.load_landed_flights(first, scratch)
    assert rows(spark, scratch) == {(JAN, "AA", 2, 1, 1, 30.0)}


def test_tasks_that_seek_repeats_hold_a_bounded_number_of_flights(spark, monkeypatch):
    monkeypatch.setattr(daily_delays, "FLIGHTS_A_TASK", 100)
    flights = spark.createDataFrame([leg(n % 900, JAN, 0.0, None) for n in range(1000)], FLIGHT_LEGS_SCHEMA).coalesce(1)
    once = daily_delays._once(flights)
    held = once.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 900 and max(r["count"] for r in held) < 200
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.rindex("Exchange"):]  # nothing is gathered where the rows are read


def test_landing_months_hold_every_row_once(spark):
    legs = spark.createDataFrame([*SECOND, *FIRST, leg(6, JAN, 0.0, None), leg(7, JAN, 0.0, datetime(2026, 12, 31, 23))], FLIGHT_LEGS_SCHEMA)
    assert [m.count() for m in daily_delays.landing_months(legs)] == [1, 3, 4, 1]


def test_backtest_foretells_delays(spark, data_root):
    found = delay_risk_backtest(spark, str(data_root / "sf0.1")).collect()
    months = {r.test_month for r in found}
    assert months == {date(2026, 2, 1), date(2026, 3, 1)}
    for month in months:
        groups = {r.risk_group: r for r in found if r.test_month == month}
        flights, delayed = (sum(r[c] for r in groups.values()) for c in ("flights", "delayed"))
        assert sorted(groups) == list(range(1, 11))
        assert all(abs(r.flights - flights / 10) <= flights / 100 for r in groups.values())
        assert sum(r.expected_delayed for r in groups.values()) == pytest.approx(delayed, rel=0.1)
        assert groups[10].delayed / groups[10].flights >= 1.2 * delayed / flights


def test_backtest_of_flights_without_a_tested_month(spark):
    for legs in ([], FIRST):
        assert risk_backtest.delay_risk_backtest(spark.createDataFrame(legs, FLIGHT_LEGS_SCHEMA)).collect() == []


def test_backtest_scores_equal_flights_and_unseen_values(spark):
    later = [leg(n, FEB, 50.0 * (n % 2), None, "ZZ") for n in range(20)]
    found = risk_backtest.delay_risk_backtest(spark.createDataFrame(FIRST + later, FLIGHT_LEGS_SCHEMA)).collect()
    assert sorted((r.risk_group, r.flights) for r in found) == [(g, 2) for g in range(1, 11)]
    assert sum(r.delayed for r in found) == 10
