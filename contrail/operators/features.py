"""Model inputs: category numbering, the labelled feature table, feature vectors and slot arities.

The category numbering is fitted once on all flights, before any sampling, from a single distributed
distinct-values pass. Its labels (one per carrier or airport, not per flight) become one
``StringIndexerModel`` per column that numbers values alphabetically from 0 and gives any value it
has not seen the extra index n, so future flights with new airports or carriers are still scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import checked_index, delay_label, truncated
from contrail.operators.categories import distinct_category_values

CATEGORY_COLUMNS = ("carrier", "origin", "dest")
INDEX_COLUMNS = tuple(f"{c}_idx" for c in CATEGORY_COLUMNS)

# The eight feature slots, in vector order.
FEATURE_COLUMNS = [
    "monthday",
    "weekday",
    "crsdeptime",
    "crsarrtime",
    "carrier_idx",
    "crselapsedtime",
    "origin_idx",
    "dest_idx",
]

# Calendar slots are categorical with fixed arities: days of month 1..31 and days of week 1..7.
MONTHDAY_ARITY = 31
WEEKDAY_ARITY = 7
CATEGORY_SLOTS = {"carrier": 4, "origin": 6, "dest": 7}


def fit_category_encoder(flights: DataFrame) -> PipelineModel:
    """Number carriers, origins and destinations, each in its own dictionary, alphabetically from 0.

    The distinct values come from one distributed pass; only the dictionaries (one entry per carrier
    or airport) reach the driver, as the fitted model.
    """
    rows = distinct_category_values(flights, CATEGORY_COLUMNS).collect()
    stages = []
    for column, index_column in zip(CATEGORY_COLUMNS, INDEX_COLUMNS):
        labels = sorted(r["value"] for r in rows if r["field"] == column)
        stages.append(
            StringIndexerModel.from_labels(labels, inputCol=column, outputCol=index_column, handleInvalid="keep")
        )
    return PipelineModel(stages)


def category_labels(encoder: PipelineModel, column: str) -> list[str]:
    """The dictionary of ``column``: its values in index order."""
    return list(encoder.stages[CATEGORY_COLUMNS.index(column)].labels)


def encoder_arities(encoder: PipelineModel) -> dict[int, int]:
    """Slot -> number of values for the categorical slots."""
    arities = {0: MONTHDAY_ARITY, 1: WEEKDAY_ARITY}
    for column in CATEGORY_COLUMNS:
        arities[CATEGORY_SLOTS[column]] = len(category_labels(encoder, column))
    return dict(sorted(arities.items()))


def encoding_table(flights: DataFrame, column: str, encoder: PipelineModel | None = None) -> DataFrame:
    """``column, column_idx`` for every value of ``column`` in the numbering."""
    encoder = encoder or fit_category_encoder(flights)
    labels = category_labels(encoder, column)
    spark = flights.sparkSession
    return spark.createDataFrame([(v, i) for i, v in enumerate(labels)], f"{column} string, {column}_idx int")


def _nominal(name: str, arity: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": arity, "name": name}}


def feature_columns(flights: DataFrame, encoder: PipelineModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight feature columns (plus ``keep``) with categorical metadata for the tree trainer.

    Fails the job on a day of month outside 1..31 or a day of week outside 1..7.
    """
    arities = encoder_arities(encoder)
    indexed = encoder.transform(flights)
    cat = {c: a for c, a in zip(INDEX_COLUMNS, (arities[4], arities[6], arities[7]))}
    return indexed.select(
        *keep,
        checked_index("dofM", 1, MONTHDAY_ARITY, "day of month").alias("monthday", metadata=_nominal("monthday", MONTHDAY_ARITY)),
        checked_index("dofW", 1, WEEKDAY_ARITY, "day of week").alias("weekday", metadata=_nominal("weekday", WEEKDAY_ARITY)),
        truncated("crsdeptime").alias("crsdeptime"),
        truncated("crsarrtime").alias("crsarrtime"),
        F.col("carrier_idx").alias("carrier_idx", metadata=_nominal("carrier_idx", cat["carrier_idx"])),
        F.col("crselapsedtime").cast("double").alias("crselapsedtime"),
        F.col("origin_idx").alias("origin_idx", metadata=_nominal("origin_idx", cat["origin_idx"])),
        F.col("dest_idx").alias("dest_idx", metadata=_nominal("dest_idx", cat["dest_idx"])),
    )


def feature_table(flights: DataFrame, encoder: PipelineModel | None = None) -> DataFrame:
    """One labelled example per flight: label (departure delay over 40 minutes) and eight features."""
    encoder = encoder or fit_category_encoder(flights)
    labelled = flights.select("*", delay_label().alias("label", metadata=_nominal("label", 2)))
    return feature_columns(labelled, encoder, keep=("label",))


def labeled_vectors(examples: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``label, features``: the eight feature columns packed in slot order, arities carried along."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    return assembler.transform(examples).select(*keep, "label", "features")


def feature_vectors(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``features`` for rows that have no label yet, such as flights still to be scored."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    return assembler.transform(rows).select(*keep, "features")


def categorical_arities(flights: DataFrame) -> DataFrame:
    """``slot, arity`` for the categorical slots: 31 and 7 for the calendar, dictionary sizes otherwise."""
    spark = flights.sparkSession
    slot_of = F.create_map(*[x for c, s in CATEGORY_SLOTS.items() for x in (F.lit(c), F.lit(s))])
    counted = (
        distinct_category_values(flights, CATEGORY_COLUMNS)
        .groupBy("field")
        .agg(F.count(F.lit(1)).cast("int").alias("arity"))
        .select(slot_of[F.col("field")].cast("int").alias("slot"), "arity")
    )
    fixed = spark.createDataFrame([(0, MONTHDAY_ARITY), (1, WEEKDAY_ARITY)], "slot int, arity int")
    return fixed.unionByName(counted)
