"""The training job: split the data, then cross-validate, fit and evaluate the retest and pattern ensembles."""

from __future__ import annotations

import statistics
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.maps.features import FEATURE_NAMES, with_features
from lotlens.ml import metrics
from lotlens.ml.boosting import Boosting
from lotlens.ml.classifiers import Forest, MLP
from lotlens.ml.ensemble import Ensemble, EnsembleModel
from lotlens.ml.neighbors import KNearestNeighbors
from lotlens.ml.splits import TEST, TEST_FRACTION, TRAIN, holdout_split
from lotlens.operators.readings import to_numeric_array
from lotlens.schemas import READINGS, column_names
from lotlens.session import (
    run_concurrently,
    map_concurrently,
    create_local_dataframe,
    materialize,
    spread,
)
from lotlens.sources import filesystem

PASS_LABEL = 1
TOP_FEATURES = 20

RETEST_NETWORK = MLP(hidden=(64, 32), max_iterations=300)
PATTERN_NETWORK = MLP(hidden=(128, 64, 32), max_iterations=500)

RETEST_ENSEMBLE = Ensemble(
    (KNearestNeighbors(), Forest(), RETEST_NETWORK), READINGS, pass_label=PASS_LABEL
)
PATTERN_ENSEMBLE = Ensemble(
    (Boosting(), PATTERN_NETWORK), FEATURE_NAMES, feature_set="polar"
)

# Small models that train in a few dozen scans and score without a shuffle.
COMPACT_NETWORK = MLP(hidden=(32,), max_iterations=30, stage=30)
COMPACT_RETEST_ENSEMBLE = replace(
    RETEST_ENSEMBLE, learners=(Forest(trees=20, depth=6), COMPACT_NETWORK)
)
COMPACT_PATTERN_ENSEMBLE = replace(
    PATTERN_ENSEMBLE, learners=(Boosting(rounds=12, depth=4, rate=0.4), COMPACT_NETWORK)
)

SUMMARY_SCHEMA = (
    "task string, n_train bigint, n_test bigint, n_features int, n_classes int, majority_rate double, "
    "cv_accuracy_mean double, cv_accuracy_std double, train_accuracy double, test_accuracy double"
)


def build_retest_examples(samples: DataFrame) -> DataFrame:
    """Convert retest samples to labelled examples. Null and NaN readings are filled with 0."""
    features = to_numeric_array(samples, READINGS).alias("features")
    return samples.select(
        col("sample_id").alias("id"), col("passed").alias("label"), features
    )


def build_pattern_examples(maps: DataFrame, feature_set: str = "polar") -> DataFrame:
    """Convert square wafer maps to labelled examples."""
    partitioned_maps = spread(
        maps.select(col("map_id").alias("id"), "label", "side", "cells")
    )
    return with_features(partitioned_maps, feature_set).drop("side")


def split_examples(
    examples: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add the `split` and `fold` columns. The result is materialized because fitting reads it many times."""
    return materialize(
        holdout_split(examples, test_fraction).select(
            *examples.columns, "split", "fold"
        )
    )


def filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.where(col("split") == TRAIN)


def mean_and_std(values: list[float]) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation, as reported for cross-validation."""
    return (
        (statistics.fmean(values), statistics.pstdev(values))
        if values
        else (None, None)
    )


@dataclass(frozen=True)
class TrainingRun:
    """A fitted ensemble, its predictions for all examples, and its evaluation metrics."""

    model: EnsembleModel
    scored: DataFrame
    evaluation: dict[str, Any]


def train_ensemble(ensemble: Ensemble, examples: DataFrame, path: str) -> TrainingRun:
    """Cross-validate and fit on 80% of the labelled examples, then save the model and its evaluation metrics."""
    spark = examples.sparkSession
    split_df = split_examples(examples)

    def fit_and_score() -> tuple[EnsembleModel, DataFrame]:
        model = ensemble.fit(filter_training_rows(split_df))
        scored, _ = run_concurrently(
            spark,
            [
                lambda: materialize(model.transform(split_df)),
                partial(model.save, spark, path),
            ],
        )
        return model, scored

    def compute_cv_accuracies() -> list[float]:
        fold_metrics = metrics.accuracy(
            ensemble.cross_validate(filter_training_rows(split_df)), ["fold"]
        ).collect()
        return [row.accuracy for row in sorted(fold_metrics)]

    (model, scored), cv_accuracies = run_concurrently(
        spark, [fit_and_score, compute_cv_accuracies]
    )
    metrics_by_split = {
        row.split: row.asDict() for row in metrics.accuracy(scored, ["split"]).collect()
    }
    train_metrics = metrics_by_split[TRAIN]
    test_metrics = metrics_by_split.get(TEST, {})
    evaluation = {
        "members": list(model.members),
        "n_train": train_metrics["n"],
        "n_test": test_metrics.get("n", 0),
        "n_features": len(model.feature_names),
        "n_classes": len(model.labels),
        "majority_rate": test_metrics.get("majority_rate"),
        "cv_accuracies": cv_accuracies,
        **dict(
            zip(
                ("cv_accuracy_mean", "cv_accuracy_std"),
                mean_and_std(cv_accuracies),
                strict=True,
            )
        ),
        "train_accuracy": train_metrics["accuracy"],
        "test_accuracy": test_metrics.get("accuracy"),
    }
    filesystem.write_json(spark, f"{path}/evaluation.json", evaluation)
    return TrainingRun(model, scored, evaluation)


def train_scoring_models(
    samples: DataFrame, pattern_examples: DataFrame, model_dir: str
) -> None:
    """Fit the compact ensembles without evaluation, and save them to the paths the scoring jobs load from."""
    spark = samples.sparkSession
    run_concurrently(
        spark,
        [
            lambda: COMPACT_RETEST_ENSEMBLE.fit(build_retest_examples(samples)).save(
                spark, f"{model_dir}/retest"
            ),
            lambda: COMPACT_PATTERN_ENSEMBLE.fit(pattern_examples).save(
                spark, f"{model_dir}/pattern"
            ),
        ],
    )


def get_feature_importances(
    spark: SparkSession, model: EnsembleModel, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return the `top_n` features by importance in the model's gradient-boosted trees, ranked from 1."""
    gbt_model = model.members["gb"]
    importances = zip(
        model.feature_names,
        gbt_model.importances() if gbt_model else [0.0] * len(model.feature_names),
        strict=True,
    )
    ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))[:top_n]
    rows = [(rank, *entry) for rank, entry in enumerate(ranked, 1)]
    return create_local_dataframe(
        spark, rows, "rank int, feature string, importance double"
    )


def _write_reports(run: TrainingRun, report_dir: str) -> None:
    spark = run.scored.sparkSession
    holdout = run.scored.where(col("split") == TEST)
    reports = {
        "classification_report": metrics.classification_report(holdout),
        "confusion_matrix": metrics.confusion_matrix(
            holdout, [str(label) for label in run.model.labels]
        ),
        "per_class_accuracy": metrics.per_class_accuracy(holdout),
    }
    if "gb" in run.model.members:
        reports["feature_importance"] = get_feature_importances(spark, run.model)
    run_concurrently(
        spark,
        [
            partial(report.write.json, f"{report_dir}/{name}")
            for name, report in reports.items()
        ],
    )


def train_and_evaluate(
    samples: DataFrame,
    maps: DataFrame,
    output_dir: str,
    retest: Ensemble = RETEST_ENSEMBLE,
    pattern: Ensemble = PATTERN_ENSEMBLE,
) -> DataFrame:
    """Train both ensembles, save them to a new `output_dir`, and return one summary row for each.

    Writes `models/<task>`, the holdout reports as `reports/<task>/<report>`, and `evaluation_results.json`.
    """
    spark = samples.sparkSession
    tasks = {
        "retest": (
            retest,
            build_retest_examples(samples.where(col("passed").isNotNull())),
        ),
        "pattern": (
            pattern,
            build_pattern_examples(
                maps.where(col("label").isNotNull()), pattern.feature_set
            ),
        ),
    }

    def run_task(task: str) -> dict[str, Any]:
        run = train_ensemble(*tasks[task], f"{output_dir}/models/{task}")
        _write_reports(run, f"{output_dir}/reports/{task}")
        return run.evaluation

    results = map_concurrently(spark, tasks, run_task)
    filesystem.write_json(spark, f"{output_dir}/evaluation_results.json", results)
    metric_names = column_names(SUMMARY_SCHEMA)[1:]
    return create_local_dataframe(
        spark,
        [(task, *map(result.get, metric_names)) for task, result in results.items()],
        SUMMARY_SCHEMA,
    )
