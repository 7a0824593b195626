"""How well past flights foretell long departure delays, tested month by month.

For each month but the first, a logistic regression learns from all earlier months and gives each flight of the
month a probability of a long delay. All earlier flights take part, none are thinned out, so the probabilities
add up to about the number of delays. Airports, carriers and calendar days are hashed into the feature vector:
values that training has not seen need no dictionary and are scored like the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import count_where, delay_label, unit_interval

CATEGORIES = ["dofM", "dofW", "carrier", "origin", "dest"]
NUMBERS = ["crsdeptime", "crsarrtime", "crselapsedtime"]
HASHED_FEATURES = 1 << 14
RISK_GROUPS = 10
#: Rank error of the group boundaries, as a share of the month's flights.
BOUNDARY_ERROR = 0.001
RESULT_SCHEMA = "test_month date, risk_group int, flights bigint, delayed bigint, expected_delayed double"


def fit_delay_risk(flights: DataFrame) -> PipelineModel:
    """Fit the delay probability on flights with a ``label``."""
    hasher = FeatureHasher(inputCols=CATEGORIES + NUMBERS, categoricalCols=CATEGORIES, outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(regParam=1e-4, maxIter=50)]).fit(flights)


def risk_groups(scored: DataFrame, groups: int = RISK_GROUPS) -> DataFrame:
    """Flights, delays and expected delays in equal groups by rising ``risk``.

    Boundaries are quantiles found in one distributed pass, not a sort of the month in one task. A tiny share
    of each flight's hash parts flights of equal risk, so that ties don't make groups uneven.
    """
    ranked = scored.withColumn("rank", F.col("risk") + unit_interval(0, "risk-ties", scored.columns) * 1e-9)
    bounds = ranked.approxQuantile("rank", [k / groups for k in range(1, groups)], BOUNDARY_ERROR)
    group = reduce(lambda total, bound: total + (F.col("rank") > bound).cast("int"), bounds, F.lit(1))
    return ranked.groupBy(group.alias("risk_group")).agg(
        F.count(F.lit(1)).alias("flights"), count_where(F.col("label") == 1).alias("delayed"), F.sum("risk").alias("expected_delayed")
    )


def delay_risk_backtest(flights: DataFrame) -> DataFrame:
    """One row per test month and risk group. ``flights`` holds each flight once and is read several times a month.

    Flights without a date belong to no month and take no part.
    """
    dated = flights.withColumn("month", F.trunc("fl_date", "month")).withColumn("label", delay_label())
    months = sorted(r.month for r in dated.select("month").distinct().collect() if r.month is not None)
    out = flights.sparkSession.createDataFrame([], RESULT_SCHEMA)
    for month in months[1:]:
        model = fit_delay_risk(dated.filter(F.col("fl_date") < F.lit(month)))
        scored = model.transform(dated.filter(F.col("month") == F.lit(month)))
        scored = scored.select(*flights.columns, "label", vector_to_array("probability")[1].alias("risk"))
        out = out.unionByName(risk_groups(scored).withColumn("test_month", F.lit(month)))
    return out
