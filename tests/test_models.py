"""Test model accuracy on held-out data and save/load round trips."""

import json
from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector

from lotlens.cli import main
from lotlens.functions.patterns import CODEBOOKS
from lotlens.ml import boosting
from lotlens.ml.boosting import BINS, Boosting, compute_gradients_and_hessians
from lotlens.ml.classifiers import MLP
from lotlens.ml.ensemble import Ensemble, EnsembleModel
from lotlens.ml.training_set import TrainingSet
from lotlens.plans import training as jobs
from lotlens.queries import maps, scoring, streams
from lotlens.session import create_local_dataframe
from lotlens.sources.csv_files import write_csv
from lotlens.sources.tables import read_table
from tests.support import (
    as_dicts,
    assert_same_rows,
    finished_stages,
    read_table_rows,
    values,
)

EXAMPLES_SCHEMA = "id bigint, label int, features array<double>"


def compute_holdout_accuracy(rows, label_col="label"):
    """Return the accuracy and the majority-class baseline on the test split."""
    test_rows = [row for row in rows if row["split"] == "test"]
    baseline = max(Counter(row[label_col] for row in test_rows).values()) / len(
        test_rows
    )
    return fmean(row[label_col] == row["predicted"] for row in test_rows), baseline


def assert_mean_of_members(rows, ensemble_col, *member_cols):
    member_probs = [[row[member_col] for member_col in member_cols] for row in rows]
    assert all(0 <= min(probs) and max(probs) <= 1 for probs in member_probs) and any(
        len(set(probs)) == len(member_cols) for probs in member_probs
    )
    assert [row[ensemble_col] for row in rows] == pytest.approx(
        [fmean(probs) for probs in member_probs]
    )


def test_boosting_learns_interaction_and_ignores_constant_features(spark, tmp_path):
    points = np.random.default_rng(2).normal(size=(1200, 3))
    rows = [
        (row_id, int(a > 0) * (1 + int(b > 0)), [a, b, c, 7.0])
        for row_id, (a, b, c) in enumerate(points.tolist())
    ]
    examples_df = create_local_dataframe(spark, rows, EXAMPLES_SCHEMA)
    learner = Boosting(rounds=20, depth=2, rate=0.3)
    model = Ensemble((learner,), tuple("abcd")).fit(examples_df.where("id < 1000"))
    test_df = examples_df.where("id >= 1000")
    predictions = as_dicts(model.transform(test_df))
    assert fmean(row["label"] == row["predicted"] for row in predictions) > 0.95
    assert all(sum(row["probabilities"]) == pytest.approx(1) for row in predictions)
    a, b, _, constant = model.members["gb"].importances()
    assert a + b > 0.95
    assert constant == 0
    model.save(spark, str(tmp_path))
    assert_same_rows(
        EnsembleModel.load(spark, str(tmp_path)).transform(test_df), predictions
    )


def reference_tree_margins(bins, gradient, hessian, learner, depth):
    """Return one tree's margin update per row, using a brute-force split search over all features and thresholds."""

    def compute_node_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + learner.l2)

    updates = np.full(
        len(bins), -learner.rate * gradient.sum() / (hessian.sum() + learner.l2)
    )
    candidate_masks = [
        column <= threshold for column in bins.T for threshold in range(BINS)
    ]
    left_mask = max(
        candidate_masks,
        key=lambda mask: compute_node_score(mask) + compute_node_score(~mask),
    )
    if (
        depth
        and compute_node_score(left_mask)
        + compute_node_score(~left_mask)
        - compute_node_score(slice(None))
        > 1e-9
    ):
        for mask in (left_mask, ~left_mask):
            updates[mask] = reference_tree_margins(
                bins[mask], gradient[mask], hessian[mask], learner, depth - 1
            )
    return updates


def test_boosting_matches_sequential_reference_implementation(spark):
    points = np.random.default_rng(3).normal(size=(300, 5))
    labels = (points[:, 0] * points[:, 1] + points[:, 4] > 0) * (1 + (points[:, 2] > 0))
    rows = zip(range(len(points)), labels.tolist(), points[:, :4].tolist())
    training_set = TrainingSet.from_examples(
        create_local_dataframe(spark, rows, EXAMPLES_SCHEMA)
    )
    learner = Boosting(10, depth=3, rate=0.5)
    model = learner.fit(training_set)
    predictions = values(
        model.score(training_set.rows, "chances"), "id", "features", "target", "chances"
    )
    _, features, target, probabilities = map(np.array, zip(*predictions))
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(model.edges, features.T)
        ]
    )
    margins = np.log(np.bincount(target))[:, None] + np.zeros(len(target))
    for _ in range(learner.rounds):
        margins += [
            reference_tree_margins(bins, *grad_hess, learner, learner.depth)
            for grad_hess in zip(*compute_gradients_and_hessians(margins, target))
        ]
    assert probabilities.T == pytest.approx(
        np.exp(margins) / np.exp(margins).sum(axis=0), abs=1e-9
    )


def test_mlp_probabilities_match_mllib(spark):
    points = np.random.default_rng(4).random((40, 4)).tolist()
    rows = [(row_id, row_id % 3, point) for row_id, point in enumerate(points)]
    training_set = TrainingSet.from_examples(
        create_local_dataframe(spark, rows, EXAMPLES_SCHEMA)
    )
    mlp = MLP((6, 5), max_iterations=5).fit(training_set)
    scored_df = mlp.score(training_set.rows, "own")
    comparison_df = mlp.model.transform(
        scored_df.withColumn("_vector", array_to_vector("features"))
    )
    assert all(
        row.own == pytest.approx(list(row["_probability"]), abs=1e-12)
        for row in comparison_df.collect()
    )


def test_mlp_without_validation_set_trains_for_max_iterations(spark, monkeypatch):
    requested_iterations = []
    original_fit = MultilayerPerceptronClassifier.fit

    def spy_fit(classifier, df):
        requested_iterations.append(classifier.getMaxIter())
        return original_fit(classifier, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", spy_fit)
    training_set = TrainingSet.from_examples(
        create_local_dataframe(spark, [(1, 0, [1.0]), (2, 1, [2.0])], EXAMPLES_SCHEMA)
    )
    MLP((2,), max_iterations=7, stage=2, validation_share=0).fit(training_set)
    assert requested_iterations == [7]


def test_ensemble_handles_single_class_and_rejects_unlabeled_data(spark):
    examples_df = create_local_dataframe(
        spark, [(1, 0, [1.0]), (2, 0, [2.0]), (3, None, [3.0])], EXAMPLES_SCHEMA
    )
    model = jobs.RETEST_ENSEMBLE.fit(examples_df)
    scored_df = model.transform(examples_df).withColumn(
        "chance", model.pass_probability()
    )
    assert values(scored_df, "predicted", "chance") == [(0, 0.0)] * 3
    with pytest.raises(ValueError, match="no training rows"):
        jobs.RETEST_ENSEMBLE.fit(examples_df.where("id = 3"))


def test_training_job_saves_artifacts_for_scoring_jobs(spark, small_dir, tmp_path):
    retest_ensemble = replace(
        jobs.RETEST_ENSEMBLE,
        learners=(replace(jobs.COMPACT_NETWORK, max_iterations=3),),
    )
    pattern_ensemble = replace(
        jobs.PATTERN_ENSEMBLE, learners=(Boosting(rounds=4, depth=2, rate=0.5),)
    )
    samples_df = read_table(spark, small_dir, "retest_samples")
    wafers_df = read_table(spark, small_dir, "wafer_maps")
    jobs.train_and_evaluate(
        samples_df, wafers_df, str(tmp_path), retest_ensemble, pattern_ensemble
    )
    results = json.loads((tmp_path / "evaluation_results.json").read_text())
    assert [len(results[task]["cv_accuracies"]) for task in ("retest", "pattern")] == [
        5,
        5,
    ]
    reports = {path.name for path in (tmp_path / "reports/pattern").iterdir()}
    assert reports == {
        "classification_report",
        "confusion_matrix",
        "per_class_accuracy",
        "feature_importance",
    }

    features_df = maps.polar_feature_vector(spark, small_dir)
    model_args = ["--models", f"{tmp_path}/models"]
    write_csv(features_df, f"{tmp_path}/complete")
    write_csv(features_df.drop("solidity"), f"{tmp_path}/lacking")
    main(
        [
            "score-maps",
            *model_args,
            "--maps",
            f"{small_dir}/wafer_maps.parquet",
            "--out",
            f"{tmp_path}/of_maps",
        ]
    )
    main(
        [
            "score-csv",
            *model_args,
            "--csv",
            f"{tmp_path}/complete",
            "--out",
            f"{tmp_path}/of_csv",
        ]
    )
    map_predictions_df, csv_predictions_df = (
        spark.read.parquet(f"{tmp_path}/{name}/predictions")
        for name in ("of_maps", "of_csv")
    )
    assert_same_rows(csv_predictions_df, map_predictions_df.drop("label"))
    summary = json.loads((tmp_path / "of_maps/summary.json").read_text())
    assert (
        sum(summary["pattern_distribution"].values())
        == summary["n_wafers"]
        == wafers_df.count()
    )
    with pytest.raises(ValueError, match="lacks the columns solidity"):
        main(
            [
                "score-csv",
                *model_args,
                "--csv",
                f"{tmp_path}/lacking",
                "--out",
                f"{tmp_path}/refused",
            ]
        )

    write_csv(
        features_df.orderBy("map_id")
        .drop("map_id")
        .toDF(*(f"c{i}" for i in range(59))),
        f"{tmp_path}/bare",
    )
    main(
        [
            "score-bare-csv",
            *model_args,
            "--csv",
            f"{tmp_path}/bare",
            "--out",
            f"{tmp_path}/of_bare",
        ]
    )
    prediction_cols = ("pattern", "confidence", "retest_pass")
    expected = [
        (line_no, *row[1:])
        for line_no, row in enumerate(
            values(csv_predictions_df, "map_id", *prediction_cols), 1
        )
    ]
    actual = values(
        spark.read.parquet(f"{tmp_path}/of_bare/predictions"),
        "line_no",
        *prediction_cols,
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert json.loads((tmp_path / "of_bare/summary.json").read_text())[
        "n_wafers"
    ] == len(expected)
    with pytest.raises(ValueError, match="does not have 59 columns"):
        main(
            [
                "score-bare-csv",
                *model_args,
                "--csv",
                f"{tmp_path}/complete",
                "--out",
                f"{tmp_path}/refused",
            ]
        )


def test_patterns_are_predicted_for_dense_but_not_sparse_bin_maps(spark, medium_dir):
    predictions = [
        row
        for row in as_dicts(scoring.predict_wafer_pattern(spark, medium_dir))
        if row["wafer_signature"]
    ]
    assert all(
        CODEBOOKS["none_last"][row["pattern_code"]] == row["wafer_signature"]
        for row in predictions
    )
    assert (
        fmean(
            row["wafer_signature"] == "none"
            for row in predictions
            if row["marked_share"] < 0.01
        )
        >= 0.8
    )
    assert (
        fmean(
            row["wafer_signature"] == "none"
            for row in predictions
            if row["marked_share"] > 0.2
        )
        <= 0.2
    )


def test_only_unseen_wafers_are_scored(spark, medium_dir):
    rows = as_dicts(scoring.score_unseen_wafers(spark, medium_dir))
    assert all(
        row["unseen"]
        == (row["pattern"] is not None)
        == (row["retest_pass"] is not None)
        for row in rows
    )
    assert (
        fmean(
            row["label"] == row["pattern"]
            for row in rows
            if row["unseen"] and row["label"]
        )
        >= 0.75
    )


def test_streamed_maps_are_scored_exactly_once(spark, medium_dir):
    rows = as_dicts(streams.stream_pattern_scoring(spark, medium_dir))
    assert values(rows, "map_id") == values(
        read_table_rows(medium_dir, "wafer_maps"), "map_id"
    )
    assert compute_holdout_accuracy(rows)[0] >= 0.75


def make_noisy_training_set(spark):
    points = np.random.default_rng(5).normal(size=(900, 30))
    points[:, -1] = points[:, 0]
    labels = (points[:, 0] * points[:, 1] + points[:, 20] > 0) * (
        1 + (points[:, 2] > 0)
    )
    rows = zip(range(len(points)), labels.tolist(), points.tolist())
    return TrainingSet.from_examples(
        create_local_dataframe(spark, rows, EXAMPLES_SCHEMA)
    )


def test_distributed_boosting_builds_same_trees_without_collecting_histograms(
    spark, monkeypatch
):
    training_set = make_noisy_training_set(spark)
    learner = Boosting(rounds=2, depth=4)
    baseline_model = learner.fit(training_set)
    monkeypatch.setattr(boosting, "_MOST_UNSHARED_VALUES", 0, raising=False)
    monkeypatch.setattr(boosting, "_COUNTING_TASKS_PER_SEARCH", 1, raising=False)
    with finished_stages(spark) as stages:
        distributed_model = learner.fit(training_set)
    assert sum(stage.resultSize() for stage in stages) < 300_000
    np.testing.assert_equal(
        (vars(distributed_model.trees), distributed_model.gains),
        (vars(baseline_model.trees), baseline_model.gains),
    )


def test_boosting_does_not_overpartition_small_training_set(spark):
    features_expr = (
        f"array({', '.join(f'rand({seed})' for seed in range(50))}) AS features"
    )
    training_set = TrainingSet.from_examples(
        spark.range(20_000).selectExpr("id", "int(id % 3) AS label", features_expr)
    )
    with finished_stages(spark) as stages:
        Boosting(rounds=2, depth=2).fit(training_set)
    assert max(stage.numTasks() for stage in stages[-2:]) <= 2


def test_histogram_sums_are_exact_at_max_batch_size():
    n = boosting._ENTRY_BATCH_SIZE
    histograms = np.zeros((3, 1, BINS))
    weights = np.array([[2**-24 - 1], [0.25 - 2**-24]])
    boosting._accumulate_histograms(
        histograms,
        np.full((1, n), 3, np.uint8),
        np.arange(n),
        np.zeros(n, int),
        weights.repeat(n, axis=1),
    )
    assert (
        histograms[:, 0, 3].tolist()
        == histograms.sum(axis=(1, 2)).tolist()
        == [*(n * weights[:, 0]), n]
    )
