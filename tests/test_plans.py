"""Physical plans: pruned scans, pushed filters, top-k without a full sort, and no Python in the plans."""

from __future__ import annotations

import inspect
import re

import pytest

from contrail.plans import flight_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_QUERIES = [
    name
    for name, fn in inspect.getmembers(flight_queries, inspect.isfunction)
    if fn.__module__ == flight_queries.__name__ and not name.startswith("_")
]
TOP_K = [n for n in BATCH_QUERIES if n.startswith(("top_", "tails_")) or n in ("speed_preview", "carrier_delay_share")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_text(getattr(flight_queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_uses_take_ordered(spark, sf0001, name):
    plan = plan_text(getattr(flight_queries, name)(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1]


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(flight_queries.top_origin_delay(spark, sf0001))
    assert "ReadSchema: struct<origin:string,depdelaymins:double>" in plan


def test_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(flight_queries.carrier_delay_share(spark, sf0001))
    assert "PushedFilters: [IsNotNull(depdelaymins), GreaterThan(depdelaymins,20.0)]" in plan


def test_one_scan_per_ranked_airport_query(spark, sf0001):
    plan = plan_text(flight_queries.top_dest_ontime(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "HashAggregate(keys=[dest" in plan


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_shuffles_carry_aggregates_only(spark, sf0001, name):
    """Every exchange reads an aggregate's output: flight rows and lines are never shuffled."""
    lines = plan_text(getattr(flight_queries, name)(spark, sf0001)).split("\n")
    for i, line in enumerate(lines):
        if "Exchange " in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert re.search(r"(HashAggregate|SortAggregate|ObjectHashAggregate)", child), (line, child)


def test_scoring_stays_in_the_jvm(spark, sf0001):
    from contrail.plans.delay_model import fit_delay_model
    from contrail.sources.tables import read_flight_legs, read_scheduled_flights

    model, _ = fit_delay_model(read_flight_legs(spark, sf0001))
    plan = plan_text(model.score(read_scheduled_flights(spark, sf0001), "sched_id"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Exchange" not in plan  # scoring is a per-row map
