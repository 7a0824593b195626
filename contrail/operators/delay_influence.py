"""How much of the network's lateness starts at each airport.

Late minutes make a weighted graph of airports. Its size is that of the route map, however many flights there
are, so after one aggregation the ranking itself is worked out in a single small group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of its influence that an airport hands back to where its late minutes came from.
HANDED_BACK = 0.85


def influence(airports: int, start: np.ndarray, end: np.ndarray, minutes: np.ndarray) -> np.ndarray:
    """Influence of each airport, from the late minutes on routes between numbered airports.

    Repeats the exchange until nothing changes; each round leaves 0.85 of the error of the one before.
    """
    received = np.bincount(end, minutes, airports)
    share = minutes / np.where(received[end] > 0, received[end], 1)
    scores = np.full(airports, 1 / airports)
    while True:
        handed = np.bincount(start, share * scores[end], airports) + scores[received == 0].sum() / airports
        new = (1 - HANDED_BACK) / airports + HANDED_BACK * handed
        new /= new.sum()
        if np.abs(new - scores).sum() < 1e-14 * airports**0.5:
            return new
        scores = new


def _ranked(routes: pa.Table) -> pa.Table:
    names, ends = np.unique(np.concatenate([routes[c].to_numpy() for c in ("origin", "dest")]), return_inverse=True)
    start, end = ends.reshape(2, -1)
    minutes = routes["late_mins"].to_numpy()
    return pa.table({"airport": names.astype(str), "influence": influence(len(names), start, end, minutes), "late_mins": np.bincount(start, minutes, len(names))})


def airport_delay_influence(flights: DataFrame) -> DataFrame:
    """Influence and outgoing late minutes of every airport; the influences add up to 1.

    A flight is late by its arrival delay if that is over 0. Flights without an airport do not count.
    """
    late = F.sum(F.when(F.col("arrdelay") > 0, F.col("arrdelay")).otherwise(0.0)).alias("late_mins")
    routes = flights.filter("origin IS NOT NULL AND dest IS NOT NULL").groupBy("origin", "dest").agg(late)
    return routes.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_ranked, "airport string, influence double, late_mins double")
