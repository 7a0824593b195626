"""Top-k selection with a deterministic tie-break.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
only those reach the final merge, so a top-k never sorts or shuffles the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, score: str | Column, key: str, k: int, descending: bool = True) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) score; ties by ``key`` ascending, NULL key first.

    A NULL score ranks after every other score either way.
    """
    s = F.col(score) if isinstance(score, str) else score
    s_order = s.desc_nulls_last() if descending else s.asc_nulls_last()
    return df.orderBy(s_order, F.col(key).asc_nulls_first()).limit(k)
