"""DuckDB SQL that states what a query returns, kept as ``.sql`` files beside the query code.

The files read the tables as views named ``flight_legs``, ``flight_lines`` and ``scheduled_flights``.
The test suite runs them next to the Spark queries and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "plans" / "sql"]


def available() -> list[str]:
    """Names of the queries that have a SQL statement of their result."""
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql"))


def expected_sql(name: str) -> str:
    for d in SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
