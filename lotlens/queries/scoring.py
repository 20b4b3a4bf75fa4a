"""Queries that run model inference and evaluate the predictions in the scoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from lotlens.functions.patterns import PATTERNS, pattern_code
from lotlens.maps import grids
from lotlens.ml import metrics
from lotlens.ml.ensemble import EnsembleModel
from lotlens.ml.splits import TRAIN
from lotlens.ml.voting import VOTERS, logged_votes, voter_predictions
from lotlens.plans import scoring, training
from lotlens.plans.report_models import train_signature_model
from lotlens.schemas import WAFER_BIN_KEYS
from lotlens.session import create_local_dataframe, materialize, new_scratch_path
from lotlens.sources import filesystem
from lotlens.sources.tables import read_table

RETEST_CLASSES = ("Fail", "Pass")


def score_unseen_wafers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the unlabelled and held-out maps, which the pattern model was not trained on."""
    maps = read_table(spark, data_dir, "wafer_maps")
    scratch_dir = new_scratch_path(spark, "scoring")
    examples = training.split_examples(training.build_pattern_examples(maps))
    samples = read_table(spark, data_dir, "retest_samples")
    training.train_scoring_models(
        samples, training.filter_training_rows(examples), f"{scratch_dir}/models"
    )

    splits = examples.select(
        col("id").alias("map_id"), "label", (col("split") != TRAIN).alias("unseen")
    )
    unseen_maps = maps.join(splits.where("unseen"), "map_id", "left_semi")
    scores = scoring.score_maps(
        unseen_maps, f"{scratch_dir}/models", f"{scratch_dir}/scores"
    )
    return splits.join(
        scores.select("map_id", "pattern", "retest_pass"), "map_id", "left"
    )


def predict_wafer_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then predict the defect pattern of each fail-bin map."""
    model_path = new_scratch_path(spark, "model")
    train_signature_model(read_table(spark, data_dir, "wafer_maps"), model_path)
    maps = grids.bin_maps(read_table(spark, data_dir, "die_results")).withColumn(
        "marked_share", grids.marked_share()
    )
    return scoring.name_patterns(maps, EnsembleModel.load(spark, model_path)).select(
        *WAFER_BIN_KEYS,
        "marked_share",
        pattern_code(col("wafer_signature")).alias("pattern_code"),
        "wafer_signature",
    )


def _load_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return logged_votes(read_table(spark, data_dir, "scoring_log"))


def _select_pattern_outcomes(votes: DataFrame) -> DataFrame:
    return votes.select(
        col("reviewed_label").alias("label"), col("pattern").alias("predicted")
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each logged wafer's pattern and retest outcome by averaging the ensemble members' probabilities."""
    return _load_votes(spark, data_dir).drop(
        "scored_at", "reviewed_label", "retest_passed"
    )


def ensemble_accuracy(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the accuracy of each ensemble and member on reviewed outcomes, and write it to `<out>/accuracy.json`."""
    accuracy_df = metrics.accuracy(
        voter_predictions(read_table(spark, data_dir, "scoring_log")), ["task", "voter"]
    )
    metrics_by_voter = {(row.task, row.voter): row[2:] for row in accuracy_df.collect()}
    rows = [
        (*voter, *metrics_by_voter.get(voter, (0, 0, None, None))) for voter in VOTERS
    ]
    metrics_by_task: dict[str, dict] = {}
    for task, voter, *values in rows:
        metrics_by_task.setdefault(task, {})[voter] = dict(
            zip(accuracy_df.columns[2:], values, strict=True)
        )
    filesystem.write_json(
        spark,
        f"{out or new_scratch_path(spark, 'metrics')}/accuracy.json",
        metrics_by_task,
    )
    return create_local_dataframe(spark, rows, accuracy_df.schema.toNullable())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for logged pattern predictions, with macro and weighted averages."""
    return metrics.classification_report(
        _select_pattern_outcomes(_load_votes(spark, data_dir))
    )


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of logged wafers classified correctly for each reviewed pattern."""
    return metrics.per_class_accuracy(
        _select_pattern_outcomes(_load_votes(spark, data_dir))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged pattern and retest predictions by actual and predicted class."""
    votes = materialize(
        _load_votes(spark, data_dir).select(
            "reviewed_label", "pattern", "retest_passed", "retest_pass"
        )
    )
    class_names = lit(list(RETEST_CLASSES))
    retest_outcomes = votes.select(
        get(class_names, col("retest_passed")).alias("label"),
        get(class_names, col("retest_pass")).alias("predicted"),
    )
    pattern_matrix = metrics.confusion_matrix(
        _select_pattern_outcomes(votes), PATTERNS
    ).selectExpr("'pattern' AS task", "*")
    return pattern_matrix.unionByName(
        metrics.confusion_matrix(retest_outcomes, RETEST_CLASSES).selectExpr(
            "'retest' AS task", "*"
        )
    )


def prediction_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return wafer counts per predicted pattern, the total wafer count and the retest pass rate.

    The summary is also written to `<out>/summary.json`.
    """
    summary = scoring.summarize_scores(_load_votes(spark, data_dir))
    filesystem.write_json(
        spark, f"{out or new_scratch_path(spark, 'scoring')}/summary.json", summary
    )
    totals = (summary["n_wafers"], summary["retest_pass_rate"])
    rows = [
        (pattern, wafer_count, *totals)
        for pattern, wafer_count in summary["pattern_distribution"].items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "pattern string, wafers bigint, n_wafers bigint, retest_pass_rate double",
    )
