"""Distinct category values: the dictionaries behind the model's category numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_FIELDS = ("carrier", "origin", "dest")


def distinct_category_values(flights: DataFrame, fields: tuple[str, ...] = CATEGORY_FIELDS) -> DataFrame:
    """One row per (field, value) present; all fields in one scan and one shuffle.

    Each row is unpivoted into (field, value) pairs and de-duplicated by a hash aggregate that combines
    inside each task, so the shuffle carries at most one row per distinct value per task.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    return (
        flights.select(pairs.alias("p"))
        .select("p.field", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
