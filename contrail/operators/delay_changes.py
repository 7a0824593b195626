"""Dates of lasting changes in an airport's departure delays.

An origin's days are cut into periods so that delays differ least from the mean of their period. Every further
period costs a fixed amount, so single bad days do not start one. Dynamic programming finds the best of all
possible cuts from the days' counts, means and variances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Successive days with flights that a period has at least.
LEAST_DAYS = 7


def best_cut(flights: np.ndarray, mean: np.ndarray, variance: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """First days of the periods of the cheapest cut, from each day's number of flights and their mean and variance.

    Costs that differ only by rounding count as equal, and of equal cuts one with fewest periods is taken.
    """
    days, n = len(flights), flights.sum()
    level = mean - (flights * mean).sum() / n
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (flights, flights * level, flights * (variance + level**2))]
    total = sums[2][-1]
    further = 2 * total / n * np.log(n)
    if days < 2 * least or total <= 1e-9 * n:
        return [0]
    cost, periods, cut = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[0] = -further  # the first period costs nothing extra
    for end in range(least, days + 1):
        count, first, second = (s[end] - s[: end - least + 1] for s in sums)
        costs = cost[: end - least + 1] + further + second - first**2 / count
        near = np.flatnonzero(costs <= costs.min() + 1e-9 * total)
        best = near[np.argmin(periods[near])]
        cost[end], periods[end], cut[end] = costs[best], periods[best] + 1, best
    starts = [int(cut[days])]
    while starts[-1]:
        starts.append(int(cut[starts[-1]]))
    return starts[::-1]


def _periods(days: pa.Table) -> pa.Table:
    days = days.sort_by("fl_date")
    flights, mean, variance = (days[c].to_numpy() for c in ("flights", "mean", "variance"))
    starts = best_cut(flights, mean, variance)
    ends = [*starts[1:], len(flights)]
    counts = np.add.reduceat(flights, starts)
    return pa.table({
        "origin": days["origin"].take(starts),
        "first_day": days["fl_date"].take(starts),
        "last_day": days["fl_date"].take([e - 1 for e in ends]),
        "flights": counts,
        "avg_dep_delay": np.add.reduceat(flights * mean, starts) / counts,
    })


def delay_change_dates(flights: DataFrame) -> DataFrame:
    """The periods of each origin, with their first and last day, flights and mean delay.

    Flights without a departure delay, a date or an origin do not count.
    """
    known = flights.filter("depdelaymins IS NOT NULL AND fl_date IS NOT NULL AND origin IS NOT NULL")
    days = known.groupBy("origin", "fl_date").agg(F.count(F.lit(1)).alias("flights"), F.avg("depdelaymins").alias("mean"), F.var_pop("depdelaymins").alias("variance"))
    return days.groupBy("origin").applyInArrow(_periods, "origin string, first_day date, last_day date, flights long, avg_dep_delay double")
