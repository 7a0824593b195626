"""The delay model: features, repeatable sampling, the tree and scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.functions.expressions import truncated
from contrail.operators import features, sampling, tree
from contrail.plans.delay_model import DelayModel, fit_delay_model, split_examples
from contrail.sources.tables import read_flight_legs
from tests.edge_rows import edge_flights, separable_flights


@pytest.fixture(scope="module")
def legs(spark, sf001):
    return read_flight_legs(spark, sf001)


def test_feature_table_values(spark):
    rows = features.feature_table(edge_flights(spark)).collect()
    by_label = [r.label for r in rows]
    assert by_label.count(1.0) == 1  # only the 41-minute delay; exactly 40 is 0.0
    third = [r for r in rows if r.crsarrtime == 1200.0][0]
    assert third.crsdeptime == 800.0 and third.monthday == 1.0 and third.weekday == 3.0
    # Alphabetical numbering: AA, DL, WN and ATL, DFW, LAX.
    assert third.carrier_idx == 2.0 and third.origin_idx == 0.0 and third.dest_idx == 2.0
    assert all(isinstance(v, float) for r in rows for v in r)


def test_feature_metadata_marks_categorical_slots(spark):
    vectors = features.labeled_vectors(features.feature_table(edge_flights(spark)))
    attrs = vectors.schema["features"].metadata["ml_attr"]["attrs"]
    nominal = {a["idx"]: a.get("num_vals") for a in attrs.get("nominal", [])}
    assert nominal == {0: 31, 1: 7, 4: 3, 6: 3, 7: 3}
    assert sorted(a["idx"] for a in attrs.get("numeric", [])) == [2, 3, 5]


def test_categorical_arities(spark):
    rows = sorted(map(tuple, features.categorical_arities(edge_flights(spark)).collect()))
    assert rows == [(0, 31), (1, 7), (4, 3), (6, 3), (7, 3)]


@pytest.mark.parametrize("column,value", [("dofM", "32"), ("dofM", "0"), ("dofW", "8"), ("dofM", "x")])
def test_out_of_range_days_fail(spark, column, value):
    bad = edge_flights(spark).withColumn(column, F.when(F.col("flnum") == 3, F.lit(value)).otherwise(F.col(column)))
    with pytest.raises(Exception, match="out of range"):
        features.feature_table(bad).collect()


def test_downsampling_keeps_positives_and_is_repeatable(legs):
    examples = features.feature_table(legs)
    kept = sampling.downsample_negatives(examples)
    counts = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    kept_counts = {r.label: r["count"] for r in kept.groupBy("label").count().collect()}
    assert kept_counts[1.0] == counts[1.0]
    n0, k = counts[0.0], kept_counts[0.0]
    assert abs(k - 0.85 * n0) <= 4 * math.sqrt(0.1275 * n0) + 1
    spread = sampling.downsample_negatives(examples.repartition(7))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, spread.collect()))
    other_seed = sampling.downsample_negatives(examples, seed=7)
    assert other_seed.count() != kept.count() or sorted(map(tuple, other_seed.collect())) != sorted(map(tuple, kept.collect()))


def test_split_covers_input_once_and_is_repeatable(legs):
    kept = sampling.downsample_negatives(features.feature_table(legs))
    split = sampling.train_test_split(kept)
    m = kept.count()
    t = split.filter(F.col("split") == "test").count()
    assert abs(t - 0.3 * m) <= 4 * math.sqrt(0.21 * m) + 1
    assert sorted(map(tuple, split.drop("split").collect())) == sorted(map(tuple, kept.collect()))
    again = sampling.train_test_split(kept.repartition(5))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_tree_learns_a_separable_rule(spark):
    vectors = features.labeled_vectors(features.feature_table(separable_flights(spark)))
    model = tree.train_delay_tree(vectors)
    size = tree.tree_size(spark, model).first()
    assert size.depth <= tree.MAX_DEPTH and size.num_nodes % 2 == 1 and size.num_nodes <= 1023 and size.num_features == 8
    summary = tree.prediction_summary(tree.predict_delay(model, vectors)).first()
    assert summary.wrong_count == 0 and summary.correct_pct == 100.0


def test_prediction_summary_with_a_fixed_rule(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    row = tree.prediction_summary(scored).first()
    assert (row.test_rows, row.wrong_count, row.correct_count) == (5, 2, 3)
    assert row.wrong_pct == pytest.approx(40.0) and row.correct_pct == pytest.approx(60.0)
    empty = tree.prediction_summary(scored.limit(0)).first()
    assert empty.test_rows == 0 and empty.wrong_pct is None


def test_model_on_delivered_flights(spark, legs, scratch):
    model, test = fit_delay_model(legs)
    assert model.tree.depth <= 9
    row = tree.prediction_summary(tree.predict_delay(model.tree, test)).first()
    assert row.wrong_count + row.correct_count == row.test_rows == test.count()
    share = test.agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    assert row.correct_pct >= majority * 100 - 1
    model.save(scratch + "/model")
    loaded = DelayModel.load(scratch + "/model")
    assert loaded.tree.numNodes == model.tree.numNodes


def test_unseen_categories_are_scored(spark, legs):
    model, _ = fit_delay_model(legs)
    new = legs.limit(20).withColumn("sched_id", F.monotonically_increasing_id())
    new = new.withColumn("carrier", F.when(F.col("sched_id") % 2 == 0, F.lit("ZZ")).otherwise(F.col("carrier")))
    new = new.withColumn("origin", F.when(F.col("sched_id") % 3 == 0, F.lit("QQQ")).otherwise(F.col("origin")))
    scored = model.score(new, "sched_id").collect()
    assert len(scored) == 20 and {r.prediction for r in scored} <= {0.0, 1.0}


def test_split_examples_fits_numbering_before_sampling(legs):
    split = split_examples(legs)
    labels = features.category_labels(split.encoder, "origin")
    assert len(labels) == legs.select("origin").distinct().count()


def test_training_keeps_every_partition_unless_told_otherwise(spark):
    rows = spark.range(2000).withColumnRenamed("id", "label")
    many = 8 * spark.sparkContext.defaultParallelism + 5
    written = [tree.training_input(rows.repartition(many), n) for n in (None, 3)]
    assert [len(df.inputFiles()) for df in written] == [many, 3]
    assert [df.count() for df in written] == [2000, 2000]


def test_clock_times_beyond_32_bits_are_truncated(spark):
    times = spark.createDataFrame([(99999999999.0,), (-0.5,), (800.9,), (1e30,), (None,)], "t double")
    assert [r[0] for r in times.select(truncated("t")).collect()] == [99999999999.0, 0.0, 800.0, 1e30, None]
