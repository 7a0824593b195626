"""The earliest same-day arrival between any two airports, with any number of changes.

A day's timetable is first reduced to the earliest arrival for each pair of airports and minute of departure,
so its size does not follow the number of flights. Each day is then scanned once in order of departure, for all
starting airports together: a flight can be taken from every start that reaches it in time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import truncated

#: Minutes needed to change flights.
CHANGE = 30


def timetable(flights: DataFrame) -> DataFrame:
    """(fl_date, origin, dest, actual, departure, arrival): planned and actual times in minutes after midnight.

    Flights that arrive no later than they depart are left out, planned and actual times separately.
    """
    clock = truncated("crsdeptime")
    departure = F.floor(clock / 100) * 60 + clock % 100
    arrival = departure + F.col("crselapsedtime")
    times = lambda actual, start, end: F.struct(F.lit(actual).alias("actual"), start.alias("departure"), end.alias("arrival"))
    both = F.array(times(False, departure, arrival), times(True, departure + F.col("depdelaymins"), arrival + F.col("arrdelay")))
    rows = flights.select("fl_date", "origin", "dest", F.inline(both)).filter("arrival > departure")
    return rows.groupBy("fl_date", "origin", "dest", "actual", "departure").agg(F.min("arrival").alias("arrival"))


def earliest_arrivals(airports: int, start: np.ndarray, end: np.ndarray, departure: np.ndarray, arrival: np.ndarray) -> np.ndarray:
    """Earliest arrival by start and end, infinite where there is no journey. Airports are numbered."""
    reached = np.full((airports, airports), np.inf)  # by end and start, so that a flight reads and writes whole rows
    for k in np.argsort(departure, kind="stable").tolist():
        a, b = start[k], end[k]
        can = reached[a] + CHANGE <= departure[k]
        can[a] = True
        reached[b, can] = np.minimum(reached[b, can], arrival[k])
    return reached.T


def _day_journeys(day: pa.Table) -> pa.Table:
    names, ends = np.unique(np.concatenate([day[c].to_numpy() for c in ("origin", "dest")]), return_inverse=True)
    start, end = ends.reshape(2, -1)
    actual, departure, arrival = (day[c].to_numpy() for c in ("actual", "departure", "arrival"))
    planned, flown = (earliest_arrivals(len(names), start[own], end[own], departure[own], arrival[own]) for own in (~actual, actual))
    np.fill_diagonal(planned, np.inf)
    a, b = np.nonzero(np.isfinite(planned))
    real = flown[a, b]
    return pa.table({
        "fl_date": pa.array([day["fl_date"][0].as_py()] * len(a), pa.date32()),
        "origin": names[a].astype(str),
        "dest": names[b].astype(str),
        "planned_arrival": planned[a, b],
        "actual_arrival": pa.array(real, mask=~np.isfinite(real)),
    })


def earliest_connections(flights: DataFrame) -> DataFrame:
    """Earliest planned and actual arrival per flight date, origin and dest, where there is a planned journey.

    Each further flight of a journey departs at least ``CHANGE`` minutes after the arrival before it. Flights
    without a date or an airport take no part.
    """
    known = timetable(flights.filter("fl_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL"))
    return known.groupBy("fl_date").applyInArrow(_day_journeys, "fl_date date, origin string, dest string, planned_arrival double, actual_arrival double")
