"""The delay model end to end: fit on past flights, evaluate on held-out flights, score new flights.

Steps, in order: fit the category numbering on all flights; build one labelled example per flight;
keep every long-delay example and about 85 % of the others; split 70/30; train the tree on the train
split; score the test split. The numbering and the tree are saved together, so a scoring job (batch or
streaming) uses exactly the model that was trained.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import features, sampling, tree


@dataclass
class DelayModel:
    """The fitted category numbering and the tree, saved and loaded together."""

    encoder: PipelineModel
    tree: DecisionTreeClassificationModel

    def save(self, path: str) -> None:
        """Save under ``path``, which must not exist yet; an existing model is never replaced."""
        self.encoder.write().save(os.path.join(path, "encoder"))
        self.tree.write().save(os.path.join(path, "tree"))

    @classmethod
    def load(cls, path: str) -> "DelayModel":
        return cls(
            PipelineModel.load(os.path.join(path, "encoder")),
            DecisionTreeClassificationModel.load(os.path.join(path, "tree")),
        )

    def score(self, flights: DataFrame, key: str) -> DataFrame:
        """``key, prediction`` for every flight; unseen carriers and airports get the unknown index."""
        feats = features.feature_columns(flights, self.encoder, keep=(key,))
        return tree.predict_delay(self.tree, features.feature_vectors(feats, keep=(key,)), keep=(key,))


@dataclass
class SplitExamples:
    """The numbering fitted on all flights and the downsampled examples with their split."""

    encoder: PipelineModel
    examples: DataFrame  # split, label and the eight features

    def part(self, name: str) -> DataFrame:
        return self.examples.filter(F.col("split") == name).drop("split")


def split_examples(
    flights: DataFrame,
    seed: int = sampling.DEFAULT_SEED,
    keep: float = sampling.KEEP_NEGATIVES,
    test_fraction: float = sampling.TEST_FRACTION,
) -> SplitExamples:
    """Numbering fitted on all flights, then examples, downsampling and the split, in that order."""
    encoder = features.fit_category_encoder(flights)
    examples = features.feature_table(flights, encoder)
    kept = sampling.downsample_negatives(examples, keep, seed)
    return SplitExamples(encoder, sampling.train_test_split(kept, test_fraction, seed))


def fit_delay_model(flights: DataFrame, seed: int = sampling.DEFAULT_SEED) -> tuple[DelayModel, DataFrame]:
    """Train on the train split; returns the model and the labelled test vectors."""
    split = split_examples(flights, seed)
    model = tree.train_delay_tree(features.labeled_vectors(split.part("train")))
    return DelayModel(split.encoder, model), features.labeled_vectors(split.part("test"))


def evaluate(model: DelayModel, test_vectors: DataFrame) -> DataFrame:
    """Wrong and correct predictions on the test vectors, with their percentages."""
    return tree.prediction_summary(tree.predict_delay(model.tree, test_vectors))
