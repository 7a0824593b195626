"""Repeatable sampling: thinning out negative examples and the train/test split.

Spark's ``sampleBy`` and ``randomSplit`` draw per partition, so their result changes when the input is
partitioned differently (or a lost task is recomputed on a different split). Here each row's draw is a
hash of the seed, a salt and the row's values: the same row always gets the same draw, on any cluster
layout, and the filter runs inside the scan's codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import unit_interval

DEFAULT_SEED = 42
KEEP_NEGATIVES = 0.85
TEST_FRACTION = 0.3


def downsample_negatives(examples: DataFrame, keep: float = KEEP_NEGATIVES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every label-1.0 row and each label-0.0 row with probability ``keep``."""
    draw = unit_interval(seed, "keep-negatives", examples.columns)
    return examples.filter((F.col("label") != 0.0) | (draw < F.lit(keep)))


def train_test_split(examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row once, with ``split`` 'test' (probability ``test_fraction``) or 'train'."""
    draw = unit_interval(seed, "train-test-split", examples.columns)
    split = F.when(draw < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))
    return examples.select(split.alias("split"), *examples.columns)
