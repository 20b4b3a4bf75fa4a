import pytest
from lotlens.ml.voting import logged_votes
from lotlens.schemas import INPUT_TABLES
from lotlens.session import create_local_dataframe
from tests.support import make_df, values

REPORT_COLUMNS = ("label", "precision", "recall", "f1", "support")


def make_predictions(spark, *pairs):
    return create_local_dataframe(spark, pairs, "label string, predicted string")


def test_soft_voting_favors_confident_model_and_breaks_ties_by_lowest_code(spark):
    class_0_probs = [1.0] + [0.0] * 8
    class_1_probs = [0.0, 1.0] + [0.0] * 7
    tied_row = {
        "score_id": 1,
        "codebook": "none_last",
        "gb_probs": class_1_probs,
        "mlp_probs": class_0_probs,
        "rf_pass": 0.5,
    }
    confident_model_row = {
        "score_id": 2,
        "codebook": "none_first",
        "knn_pass": 0.4,
        "rf_pass": 0.4,
        "mlp_pass": 0.9,
    }
    single_model_row = {
        "score_id": 3,
        "codebook": "none_first",
        "mlp_probs": class_0_probs,
    }
    votes_df = logged_votes(
        make_df(
            spark,
            INPUT_TABLES["scoring_log"],
            [tied_row, tied_row, confident_model_row, single_model_row],
        )
    )
    actual = values(votes_df, "score_id", "pattern", "confidence", "retest_pass")
    assert actual == [(1, "Center", 0.5, 0), (2, None, None, 1), (3, "none", 1.0, None)]
