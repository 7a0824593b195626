"""Every query that has a SQL statement of its result matches DuckDB on the delivered tables."""

from __future__ import annotations

import importlib

import pytest

from contrail import expected_sql
from tests.compare import assert_rows_match, duck_rows

QUERY_MODULES = ["contrail.plans.flight_queries", "contrail.plans.model_queries", "contrail.plans.ingest_jobs", "contrail.plans.reports", "contrail.plans.delivery_jobs", "contrail.plans.analysis_queries"]


def find_query(name: str):
    for mod_name in QUERY_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", expected_sql.available())
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_query_matches_sql(spark, data_root, name, scale):
    base = str(data_root / scale)
    df = find_query(name)(spark, base)
    sql = expected_sql.expected_sql(name)
    cols, expected = duck_rows(base, sql)
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    ordered = "LIMIT" in sql and "ORDER BY" in sql.split("LIMIT")[-2].rsplit("FROM", 1)[-1] if "LIMIT" in sql else False
    assert_rows_match(actual, expected, ordered=ordered)


@pytest.mark.parametrize("name", expected_sql.available())
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    base = str(data_root / "odd")
    df = find_query(name)(spark, base)
    cols, expected = duck_rows(base, expected_sql.expected_sql(name))
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(actual, expected, ordered=False)
