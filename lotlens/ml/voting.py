"""Soft voting: average the ensemble members' probabilities and predict the class with the highest mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, expr

from lotlens.functions.numbers import double
from lotlens.functions.patterns import PATTERNS, pattern_name

PATTERN_MEMBERS = {"gb": "gb_probs", "mlp": "mlp_probs"}
RETEST_MEMBERS = {"knn": "knn_pass", "rf": "rf_pass", "mlp": "mlp_pass"}

# Weights for the weighted pattern vote: 0.6 for the gradient-boosted trees and 0.4 for the MLP.
PATTERN_WEIGHTS = (3, 2)


def _weighted_sum_sql(
    template: str, members: Sequence[str], weights: Sequence[float] | None
) -> str:
    terms = [template.format(member) for member in members]
    if weights:
        terms = [
            f"{term} * {double(weight)}"
            for term, weight in zip(terms, weights, strict=True)
        ]
    return f"({' + '.join(terms)})"


def _weighted_mean_sql(
    template: str, members: Sequence[str], weights: Sequence[float] | None
) -> str:
    total = _weighted_sum_sql(f"coalesce({template}, 0D)", members, weights)
    return f"try_divide({total}, {_weighted_sum_sql('nvl2({}, 1D, 0D)', members, weights)})"


def mean_probability(
    members: Sequence[str], weights: Sequence[float] | None = None
) -> Column:
    """Return the mean of the members' non-null probabilities, or null if all are null."""
    return expr(_weighted_mean_sql("{}", members, weights))


def mean_probabilities(
    members: Sequence[str], n_classes: int, weights: Sequence[float] | None = None
) -> Column:
    """Compute `mean_probability` per class for members that output probability arrays."""
    means = (
        _weighted_mean_sql(f"get({{}}, {index})", members, weights)
        for index in range(n_classes)
    )
    return expr(f"array({', '.join(means)})")


def top_class(probabilities: Column | str) -> Column:
    """Return the zero-based index of the highest probability (argmax). Ties resolve to the lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def probability_of(
    label: object, labels: Sequence, probabilities: str = "probabilities"
) -> Column:
    """Return the probability of `label` from an array aligned with `labels`, or 0 if it is not in `labels`."""
    return expr(f"{probabilities}[{labels.index(label)}]" if label in labels else "0D")


def predict_pass(probability: Column | str) -> Column:
    """Return 1 if the pass probability exceeds 0.5, otherwise 0."""
    column = col(probability) if isinstance(probability, str) else probability
    return (column > 0.5).cast("int")


def logged_votes(log_df: DataFrame) -> DataFrame:
    """Return one row per logged score, with pattern and retest predictions from equal-weight soft voting.

    The probability arrays are reduced to predictions first, so deduplication shuffles only narrow rows.
    """
    votes_df = log_df.withColumns(
        {
            "probabilities": mean_probabilities(
                list(PATTERN_MEMBERS.values()), len(PATTERNS)
            ),
            "pass_probability": mean_probability(list(RETEST_MEMBERS.values())),
        }
    ).withColumn("pattern_code", top_class("probabilities"))
    return votes_df.select(
        "score_id",
        "scored_at",
        "pattern_code",
        pattern_name(col("pattern_code"), col("codebook")).alias("pattern"),
        array_max("probabilities").alias("confidence"),
        "pass_probability",
        predict_pass("pass_probability").alias("retest_pass"),
        "reviewed_label",
        "retest_passed",
    ).dropDuplicates(["score_id"])


VOTERS = (
    *(("pattern", voter) for voter in (*PATTERN_MEMBERS, "equal", "weighted")),
    *(("retest", voter) for voter in (*RETEST_MEMBERS, "equal")),
)


def voter_predictions(log_df: DataFrame) -> DataFrame:
    """Return the `task`, `voter`, true `label` and `predicted` label for each logged score and entry in `VOTERS`."""
    pattern_members = list(PATTERN_MEMBERS.values())
    retest_members = list(RETEST_MEMBERS.values())
    votes_df = log_df.withColumns(
        {
            "equal": mean_probabilities(pattern_members, len(PATTERNS)),
            "weighted": mean_probabilities(
                pattern_members, len(PATTERNS), PATTERN_WEIGHTS
            ),
        }
    )
    pattern_preds = [
        pattern_name(top_class(name), col("codebook"))
        for name in (*pattern_members, "equal", "weighted")
    ]
    retest_preds = [
        predict_pass(prob).cast("string")
        for prob in (*retest_members, mean_probability(retest_members))
    ]
    predictions_df = votes_df.select(
        "score_id",
        col("reviewed_label").alias("pattern"),
        col("retest_passed").cast("string").alias("retest"),
        *(
            pred.alias(f"{task}_{voter}")
            for (task, voter), pred in zip(
                VOTERS, pattern_preds + retest_preds, strict=True
            )
        ),
    ).distinct()
    stack_args = ", ".join(
        f"'{task}', '{voter}', {task}, {task}_{voter}" for task, voter in VOTERS
    )
    return predictions_df.selectExpr(
        f"stack({len(VOTERS)}, {stack_args}) AS (task, voter, label, predicted)"
    )
