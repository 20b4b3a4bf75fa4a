"""Soft-voting ensembles: fitting, cross-validating, scoring, saving and loading.

Models are saved as JSON and Parquet only, so loading one never executes code from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get, lit

from lotlens.ml.boosting import BoostedTrees
from lotlens.ml.classifiers import FittedForest, FittedMLP
from lotlens.ml.neighbors import NeighborIndex
from lotlens.ml.scaling import Scaler
from lotlens.ml.splits import FOLDS
from lotlens.ml.training_set import Label, TrainingSet
from lotlens.ml.voting import mean_probabilities, probability_of, top_class
from lotlens.session import map_concurrently, materialize
from lotlens.sources import filesystem

_MEMBER_CLASSES = {
    "knn": NeighborIndex,
    "rf": FittedForest,
    "mlp": FittedMLP,
    "gb": BoostedTrees,
}


class Member(Protocol):
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the array column `output_col`, with one probability per class."""

    def save(self, spark: SparkSession, path: str) -> None: ...


class Learner(Protocol):
    name: str

    def fit(self, training_set: TrainingSet) -> Member: ...


@dataclass(frozen=True)
class Ensemble:
    """An ensemble estimator. `feature_set` and `pass_label` are metadata for scoring and do not affect training."""

    learners: tuple[Learner, ...]
    feature_names: tuple[str, ...]
    feature_set: str | None = None
    pass_label: Label | None = None
    weights: tuple[float, ...] | None = None

    def fit(self, df: DataFrame) -> EnsembleModel:
        """Fit the scaler on the labelled rows, then fit all members on them concurrently."""
        training_set = TrainingSet.from_examples(df)
        learners = {learner.name: learner for learner in self.learners}
        members = dict.fromkeys(learners)
        if len(training_set.labels) > 1:
            members = map_concurrently(
                df.sparkSession, learners, lambda name: learners[name].fit(training_set)
            )
        metadata = (
            list(self.feature_names),
            self.feature_set,
            self.pass_label,
            self.weights,
        )
        return EnsembleModel(
            members, training_set.scaler, training_set.labels, *metadata
        )

    def cross_validate(self, df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
        """Return out-of-fold predictions, fitting the scaler and members for each `fold` on the other folds only."""

        def predict_fold(fold: int) -> DataFrame:
            model = self.fit(df.where(col("fold") != fold))
            predictions_df = model.transform(df.where(col("fold") == fold))
            return materialize(
                predictions_df.select("id", "fold", "label", "predicted")
            )

        return reduce(
            DataFrame.unionByName,
            map_concurrently(df.sparkSession, range(n_folds), predict_fold).values(),
        )


@dataclass(frozen=True)
class EnsembleModel:
    """A fitted ensemble. If the training data had only one label, fitting is skipped and the members are None."""

    members: dict[str, Member | None]
    scaler: Scaler
    labels: list[Label]
    feature_names: list[str]
    feature_set: str | None
    pass_label: Label | None
    weights: tuple[float, ...] | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace `features` with each member's `<name>_probs`, their mean `probabilities`, and the prediction.

        `predicted` holds the label, `choice` its class index and `confidence` its probability. Ties go to the
        label that sorts first.
        """
        scored_df = self.scaler.transform(df)
        for name, member in self.members.items():
            prob_col = f"{name}_probs"
            scored_df = (
                member.score(scored_df, prob_col)
                if member
                else scored_df.withColumn(prob_col, lit([1.0]))
            )
        mean = mean_probabilities(
            [f"{name}_probs" for name in self.members], len(self.labels), self.weights
        )
        return (
            scored_df.drop("features")
            .withColumn("probabilities", mean)
            .withColumns(
                {
                    "choice": top_class("probabilities"),
                    "confidence": array_max("probabilities"),
                }
            )
            .withColumn("predicted", get(lit(self.labels), col("choice")))
        )

    def pass_probability(self, prob_col: str = "probabilities") -> Column:
        """Return the probability of `pass_label` from a probability array column."""
        return probability_of(self.pass_label, self.labels, prob_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The manifest is written last, so a partially written model cannot be loaded."""
        fitted_members = {
            name: member for name, member in self.members.items() if member
        }
        map_concurrently(
            spark,
            fitted_members,
            lambda name: fitted_members[name].save(spark, f"{path}/{name}"),
        )
        self.scaler.save(spark, f"{path}/scaler.json")
        manifest = {
            name: value
            for name, value in vars(self).items()
            if name not in ("members", "scaler")
        }
        filesystem.write_json(
            spark, f"{path}/manifest.json", {"members": list(self.members), **manifest}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EnsembleModel:
        manifest = filesystem.read_json(spark, f"{path}/manifest.json")
        members = dict.fromkeys(manifest.pop("members"))
        if len(manifest["labels"]) > 1:
            members = map_concurrently(
                spark,
                members,
                lambda name: _MEMBER_CLASSES[name].load(spark, f"{path}/{name}"),
            )
        return cls(members, Scaler.load(spark, f"{path}/scaler.json"), **manifest)
