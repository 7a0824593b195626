"""Per-carrier delay statistics: each carrier's own delay rate and its share of all delayed flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import DELAY_THRESHOLD, count_where, percent
from contrail.operators.ranking import top_k

TOP_CARRIERS = 10


def carrier_counts(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Per carrier: flights and flights delayed over ``threshold``."""
    return flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(F.col("depdelaymins") > threshold).alias("delayed"),
    )


def share_of_total(counts: DataFrame, count_col: str, out: str) -> DataFrame:
    """Each row's ``count_col`` as a percentage of the column's total over all rows (NULL for a 0 total).

    ``counts`` is already grouped by carrier, a bounded key set, so the total is a window over those few
    rows. A scalar subquery would instead repeat the grouping with a second scan of the flights.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(out, percent(F.col(count_col), total))


def carrier_delay_profile(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Every carrier: flights, delayed flights, its own delay rate and its share of all delays."""
    counts = carrier_counts(flights, threshold)
    return share_of_total(counts, "delayed", "share_pct").select(
        "carrier",
        "flights",
        "delayed",
        percent(F.col("delayed"), F.col("flights")).alias("delay_rate_pct"),
        "share_pct",
    )


def rank_carrier_share(counts: DataFrame, k: int = TOP_CARRIERS) -> DataFrame:
    """Top ``k`` carriers by share of all delayed flights; the total is taken before the cut."""
    shares = share_of_total(counts, "delayed", "pct").filter(F.col("delayed") > 0)
    return top_k(shares, "pct", "carrier", k).select("carrier", "pct")


def carrier_delay_share(flights: DataFrame, threshold: float = DELAY_THRESHOLD, k: int = TOP_CARRIERS) -> DataFrame:
    """Each carrier's share of all flights delayed over ``threshold``, for the top ``k`` carriers."""
    delayed = flights.filter(F.col("depdelaymins") > threshold)
    counts = delayed.groupBy("carrier").agg(F.count(F.lit(1)).alias("delayed"))
    return rank_carrier_share(counts, k)


def carrier_delay_rate_ranking(flights: DataFrame, threshold: float = DELAY_THRESHOLD, k: int = TOP_CARRIERS) -> DataFrame:
    """The ``k`` carriers with the highest own delay rate (delayed / flights * 100), ties by carrier."""
    rates = carrier_counts(flights, threshold).select(
        "carrier", "flights", "delayed", percent(F.col("delayed"), F.col("flights")).alias("delay_rate_pct")
    )
    return top_k(rates, "delay_rate_pct", "carrier", k)
