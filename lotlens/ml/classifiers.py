"""MLlib-backed ensemble members: the random forest and the multilayer perceptron."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DoubleType

from lotlens.ml.splits import SEED, is_sampled_sql
from lotlens.ml.training_set import TrainingSet
from lotlens.ml.voting import mean_probabilities
from lotlens.session import map_concurrently
from lotlens.sources import filesystem
from lotlens.vectors import softmax, to_matrix, to_vectors

_COLUMNS = {
    "featuresCol": "_vector",
    "labelCol": "target",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw",
    "predictionCol": "_prediction",
}

_TREES_PER_SUBFOREST = 25
_MIN_MLP_VALUES_PER_TASK = 60_000


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector("features"))


def _score(
    model: ProbabilisticClassificationModel, df: DataFrame, output_col: str
) -> DataFrame:
    scored_df = model.transform(_with_vector(df))
    return scored_df.select(
        *df.columns, vector_to_array("_probability").alias(output_col)
    )


@dataclass(frozen=True)
class Forest:
    """A random forest, trained concurrently as several independent subforests.

    MLlib shuffles one histogram per tree node and task, and ends a job after each level. Each subforest reads all
    rows in fewer tasks, which reduces that shuffle, and keeps the cores busy while another subforest waits.
    """

    trees: int = 100
    depth: int = 10
    seed: int = SEED
    name: ClassVar[str] = "rf"

    def fit(self, training_set: TrainingSet) -> FittedForest:
        n_subforests = math.ceil(self.trees / _TREES_PER_SUBFOREST)
        train_df = _with_vector(
            training_set.rows.coalesce(
                math.ceil(training_set.partitions / n_subforests)
            )
        )

        def fit_subforest(index: int) -> RandomForestClassificationModel:
            n_trees = len(range(index, self.trees, n_subforests))
            # MLlib adds the partition index to the seed, so the subforest seeds must be far apart.
            seed = self.seed + (index << 24)
            return RandomForestClassifier(
                numTrees=n_trees, maxDepth=self.depth, seed=seed, **_COLUMNS
            ).fit(train_df)

        return FittedForest(
            list(
                map_concurrently(
                    train_df.sparkSession, range(n_subforests), fit_subforest
                ).values()
            )
        )


@dataclass(frozen=True)
class FittedForest:
    groves: list[RandomForestClassificationModel]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        prob_cols = [f"_grove_{index}" for index in range(len(self.groves))]
        for model, prob_col in zip(self.groves, prob_cols, strict=True):
            df = _score(model, df, prob_col)
        mean = mean_probabilities(
            prob_cols,
            self.groves[0].numClasses,
            [model.getNumTrees for model in self.groves],
        )
        return df.withColumn(output_col, mean).drop(*prob_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        models = {
            f"{path}/grove-{index:03d}": model
            for index, model in enumerate(self.groves)
        }
        map_concurrently(
            spark,
            models,
            lambda model_path: models[model_path]
            .write()
            .session(spark)
            .save(model_path),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedForest:
        def load_subforest(name: str) -> RandomForestClassificationModel:
            return (
                RandomForestClassificationModel.read()
                .session(spark)
                .load(f"{path}/{name}")
            )

        return cls(
            list(
                map_concurrently(
                    spark, filesystem.list_child_names(spark, path), load_subforest
                ).values()
            )
        )


@dataclass(frozen=True)
class MLP:
    """A multilayer perceptron with early stopping.

    MLlib's network has no regularisation and overfits long before `max_iterations`. It is therefore trained
    `stage` iterations at a time, until the loss on a held-out `validation_share` of the rows stops improving. If
    the training or validation split is empty, early stopping is disabled.
    """

    hidden: tuple[int, ...]
    max_iterations: int
    stage: int = 20
    validation_share: float = 0.1
    min_improvement: float = 0.02
    seed: int = SEED
    name: ClassVar[str] = "mlp"

    def fit(self, training_set: TrainingSet) -> FittedMLP:
        df = training_set.in_tasks_of(_MIN_MLP_VALUES_PER_TASK)
        layers = [training_set.n_features, *self.hidden, len(training_set.labels)]

        def train(
            input_df: DataFrame, weights: DenseVector, max_iter: int
        ) -> FittedMLP:
            mlp = MultilayerPerceptronClassifier(
                layers=layers, maxIter=max_iter, initialWeights=weights, **_COLUMNS
            )
            return FittedMLP(mlp.fit(_with_vector(input_df)))

        weights, is_validation = self._initial_weights(layers), is_sampled_sql(
            self.validation_share, self.seed + 1
        )
        train_df = df.where(f"NOT ({is_validation})")
        validation_df = df.where(is_validation)
        if (
            self.max_iterations <= self.stage
            or validation_df.isEmpty()
            or train_df.isEmpty()
        ):
            return train(df, weights, self.max_iterations)

        best_mlp, best_loss = None, math.inf
        for iteration in range(0, self.max_iterations, self.stage):
            fitted_mlp = train(
                train_df, weights, min(self.stage, self.max_iterations - iteration)
            )
            loss = fitted_mlp.log_loss(validation_df)
            has_plateaued = loss > best_loss * (1 - self.min_improvement) - 1e-4
            if loss < best_loss:
                best_mlp, best_loss = fitted_mlp, loss
            if has_plateaued:
                break
            weights = fitted_mlp.model.weights
        return best_mlp

    def _initial_weights(self, layers: list[int]) -> DenseVector:
        """Initialise weights to preserve activation variance across sigmoid layers, halving the iterations needed.

        A sigmoid has slope 1/4 around the output 1/2, so later layers scale up by 4 and subtract that mean.
        """
        rng, params = np.random.default_rng(self.seed), []
        for layer_idx, (fan_in, fan_out) in enumerate(pairwise(layers)):
            gain, input_mean = (4, 0.5) if layer_idx else (1, 0.0)
            weights = rng.normal(0, gain / math.sqrt(fan_in), (fan_in, fan_out))
            params += [weights.ravel(), -input_mean * weights.sum(axis=0)]
        return DenseVector(np.concatenate(params))


@dataclass(frozen=True)
class FittedMLP:
    model: MultilayerPerceptronClassificationModel

    @cached_property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights (inputs x outputs) and biases."""
        flat_params = self.model.weights.toArray()
        layers = []
        for fan_in, fan_out in pairwise(self.model.getLayers()):
            layer_params, flat_params = np.split(flat_params, [(fan_in + 1) * fan_out])
            layers.append(
                (
                    layer_params[:-fan_out].reshape(fan_in, fan_out),
                    layer_params[-fan_out:],
                )
            )
        return layers

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Compute MLlib's probabilities in an Arrow UDF, which is faster and shares a pass with the boosted trees."""
        layers = self.layers

        @arrow_udf(ArrayType(DoubleType()))
        def predict_proba(features: pa.Array) -> pa.Array:
            # Multiply each row separately so that floating-point rounding does not depend on its position in the batch.
            activations = to_matrix(features, len(layers[0][0]))[:, None]
            for weights, bias in layers[:-1]:
                activations = 0.5 + 0.5 * np.tanh(0.5 * (activations @ weights + bias))
            weights, bias = layers[-1]
            return to_vectors(softmax((activations @ weights + bias)[:, 0].T).T)

        return df.withColumn(output_col, predict_proba("features"))

    def log_loss(self, df: DataFrame) -> float:
        loss = expr("avg(-ln(greatest(probabilities[target], 1e-6)))")
        return _score(self.model, df, "probabilities").agg(loss).first()[0]

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedMLP:
        return cls(
            MultilayerPerceptronClassificationModel.read().session(spark).load(path)
        )
