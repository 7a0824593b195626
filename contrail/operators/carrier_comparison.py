"""Carriers' departure delays as if all departed from the same airports at the same hours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import truncated


def least_squares(factors: list[np.ndarray], flights: np.ndarray, delay: np.ndarray) -> list[np.ndarray]:
    """One value per level of every factor, chosen together so that their sums come closest to the delays.

    Every row stands for ``flights`` flights with the given levels and mean delay. Levels are numbered from 0.
    """
    sizes = [int(f.max()) + 1 for f in factors]
    starts = np.cumsum([0, *sizes])
    places = [f + s for f, s in zip(factors, starts)]
    normal, right = np.zeros((starts[-1], starts[-1])), np.zeros(starts[-1])
    for a in places:
        right += np.bincount(a, flights * delay, starts[-1])
        for b in places:
            np.add.at(normal, (a, b), flights)
    # Scaled by the number of flights, so that rare levels are found as exactly as common ones.
    scale = 1 / np.sqrt(np.diag(normal))
    values = scale * np.linalg.lstsq(normal * scale[:, None] * scale, right * scale, rcond=1e-11)[0]
    return np.split(values, starts[1:-1])


def _compare(cells: pa.Table) -> pa.Table:
    names, carrier = np.unique(cells["carrier"].to_numpy(), return_inverse=True)
    levels = [carrier, *(np.unique(cells[c].to_numpy(), return_inverse=True)[1] for c in ("origin", "hour"))]
    flights, delay = cells["flights"].to_numpy(), cells["delay"].to_numpy()
    mean = (flights * delay).sum() / flights.sum()
    own = least_squares(levels, flights, delay - mean)[0]
    count = np.bincount(carrier, flights)
    return pa.table({
        "carrier": names.astype(str),
        "flights": count.astype(np.int64),
        "avg_dep_delay": np.bincount(carrier, flights * delay) / count,
        "adjusted_delay": mean + own - (count * own).sum() / count.sum(),
    })


def carrier_delay_comparison(flights: DataFrame) -> DataFrame:
    """Flights, mean delay and adjusted mean delay of each carrier.

    A flight's expected delay is a sum of one value each for its carrier, its origin and its hour of departure.
    The adjusted delay is the mean of all flights plus the carrier's value. Flights are first added up by these
    three, so what is solved in one small group does not grow with them. Flights without a delay, a carrier, an
    origin or a scheduled time do not count.
    """
    hour = truncated(F.col("crsdeptime") / 100).alias("hour")
    known = flights.select("carrier", "origin", hour, "depdelaymins").dropna()
    cells = known.groupBy("carrier", "origin", "hour").agg(F.count(F.lit(1)).alias("flights"), F.avg("depdelaymins").alias("delay"))
    return cells.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_compare, "carrier string, flights long, avg_dep_delay double, adjusted_delay double")
