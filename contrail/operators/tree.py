"""The long-departure-delay decision tree: training, scoring and evaluation."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.expressions import count_where, percent
from contrail.session import run_folder

# Tree settings: Gini impurity, depth at most 9, and up to 7000 bins per continuous slot.
MAX_DEPTH = 9
MAX_BINS = 7000
IMPURITY = "gini"
TREE_SEED = 42


def delay_tree_estimator(max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = TREE_SEED) -> DecisionTreeClassifier:
    """The estimator. Node ids are cached and checkpointed so deep trees keep a short lineage."""
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label",
        impurity=IMPURITY,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def training_input(train: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write the training rows once and train from that table.

    The trainer passes over its input several times (size, split candidates, binning) before it caches
    it, so the rows should not be encoded anew each time. Each tree level gathers one statistics block
    per (partition, node), about 68 KB per node with 7000-bin slots. ``partitions`` deals the rows out to
    that many partitions first; by default they stay as they come, whatever the cluster's size.
    """
    spark = train.sparkSession
    folder = run_folder(spark, "tree_training")
    (train.repartition(partitions) if partitions else train).write.parquet(folder)
    return spark.read.schema(train.schema).parquet(folder)


def train_delay_tree(
    train: DataFrame, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, partitions: int | None = None
) -> DecisionTreeClassificationModel:
    """Fit the tree on labelled vectors; categorical slots come from the features' metadata."""
    return delay_tree_estimator(max_depth, max_bins).fit(training_input(train, partitions))


def tree_size(spark: SparkSession, model: DecisionTreeClassificationModel) -> DataFrame:
    """One row: depth (a single leaf is 0), number of nodes and number of features."""
    return spark.createDataFrame(
        [(int(model.depth), int(model.numNodes), int(model.numFeatures))],
        "depth int, num_nodes int, num_features int",
    )


def predict_delay(model: DecisionTreeClassificationModel, vectors: DataFrame, keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """The tree's class (0.0 or 1.0) next to the ``keep`` columns for every row."""
    return model.transform(vectors).select(*keep, "prediction")


def prediction_summary(scored: DataFrame) -> DataFrame:
    """Test rows, wrong and correct predictions, each with its percentage of the test rows."""
    wrong = F.col("label") != F.col("prediction")
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        count_where(wrong).alias("wrong_count"),
        count_where(~wrong).alias("correct_count"),
    ).select(
        "test_rows",
        "wrong_count",
        percent(F.col("wrong_count"), F.col("test_rows")).alias("wrong_pct"),
        "correct_count",
        percent(F.col("correct_count"), F.col("test_rows")).alias("correct_pct"),
    )
