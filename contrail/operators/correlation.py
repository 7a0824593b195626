"""Pearson correlations over all flights, NULL rather than NaN when a series is constant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import flight_speed, pearson


def paired(x: Column, y: Column) -> tuple[Column, Column]:
    """x and y masked to the rows where both are present, so several correlations share one scan."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def distance_speed_pair() -> tuple[Column, Column]:
    return paired(F.col("dist").cast("double"), flight_speed())


def arr_dep_delay_pair() -> tuple[Column, Column]:
    return paired(F.col("arrdelay"), F.col("depdelaymins"))


def corr_distance_speed(flights: DataFrame) -> DataFrame:
    """Correlation of distance and scheduled speed, over flights with a speed."""
    return flights.agg(pearson(*distance_speed_pair()).alias("corr"))


def corr_arr_dep_delay(flights: DataFrame) -> DataFrame:
    """Correlation of arrival and departure delay, over flights with both."""
    return flights.agg(pearson(*arr_dep_delay_pair()).alias("corr"))
