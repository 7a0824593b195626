"""Delay-model queries over the delivered tables, one function per query, each ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import features, sampling, tree
from contrail.plans.delay_model import DelayModel, evaluate, fit_delay_model, split_examples
from contrail.session import run_folder
from contrail.sources.ingest import read_ingested_flights, write_ingest
from contrail.sources.tables import read_flight_legs, read_flight_lines, read_scheduled_flights


def _legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_flight_legs(spark, base_dir)


def encode_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.encoding_table(_legs(spark, base_dir), "carrier")


def encode_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.encoding_table(_legs(spark, base_dir), "origin")


def encode_dest(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.encoding_table(_legs(spark, base_dir), "dest")


def categorical_arities(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.categorical_arities(_legs(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_table(_legs(spark, base_dir))


def labeled_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.labeled_vectors(features.feature_table(_legs(spark, base_dir)))


def downsample_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.downsample_negatives(features.feature_table(_legs(spark, base_dir)))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_examples(_legs(spark, base_dir)).examples


def train_delay_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _ = fit_delay_model(_legs(spark, base_dir))
    return tree.tree_size(spark, model.tree)


def predict_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    model, test = fit_delay_model(_legs(spark, base_dir))
    return tree.predict_delay(model.tree, test)


def run_delay_classifier(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Ingest landed lines into ``work``, train on the accepted flights, evaluate on held-out flights."""
    ingest_path = os.path.join(work, "ingest")
    write_ingest(lines, ingest_path)
    model, test = fit_delay_model(read_ingested_flights(spark, ingest_path))
    model.save(os.path.join(work, "model"))
    return evaluate(model, test)


def delay_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_delay_classifier(spark, read_flight_lines(spark, base_dir), run_folder(spark, "delay_classifier"))


def train_scoring_model(spark: SparkSession, legs: DataFrame, model_path: str) -> DelayModel:
    """Train on past flights and save the model, for batch and streaming scoring alike."""
    model, _ = fit_delay_model(legs)
    model.save(model_path)
    return model


def run_scoring(model: DelayModel, scheduled: DataFrame, predictions_path: str) -> DataFrame:
    """Write one prediction per sched_id and return the predictions as written."""
    model.score(scheduled, "sched_id").write.mode("errorifexists").parquet(predictions_path)
    return scheduled.sparkSession.read.parquet(predictions_path)


def score_scheduled_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    work = run_folder(spark, "score_scheduled_flights")
    model = train_scoring_model(spark, _legs(spark, base_dir), os.path.join(work, "model"))
    return run_scoring(model, read_scheduled_flights(spark, base_dir), os.path.join(work, "predictions"))
