"""DuckDB reference SQL for the `scoring` queries that read the scoring log."""

_LABELS_NONE_FIRST = "['none', 'Center', 'Donut', 'Edge-Local', 'Edge-Ring', 'Local', 'Random', 'Scratch', 'Near-full']"
_LABELS_NONE_LAST = "['Center', 'Donut', 'Edge-Local', 'Edge-Ring', 'Local', 'Random', 'Scratch', 'Near-full', 'none']"


def _predicted_label_sql(scores: str) -> str:
    return f"""(CASE codebook WHEN 'none_first' THEN {_LABELS_NONE_FIRST} WHEN 'none_last' THEN {_LABELS_NONE_LAST} END)
               [list_position({scores}, list_max({scores}))]"""


def _blend_probabilities_sql(blend_expr: str) -> str:
    return f"""CASE WHEN gb_probs IS NULL THEN mlp_probs WHEN mlp_probs IS NULL THEN gb_probs
               ELSE list_transform(gb_probs, lambda p, i: {blend_expr}) END"""


VOTES = f"""(
    SELECT *, {_predicted_label_sql("mean")} AS pattern, list_position(mean, list_max(mean)) - 1 AS pattern_code,
           list_max(mean) AS confidence,
           (pass_probability > 0.5)::INT AS retest_pass
    FROM (SELECT DISTINCT *, {_blend_probabilities_sql("(p + mlp_probs[i]) / 2")} AS mean,
                 {_blend_probabilities_sql("3 * p + 2 * mlp_probs[i]")} AS weighted,
                 list_avg([knn_pass, rf_pass, mlp_pass]) AS pass_probability
          FROM scoring_log))"""

SOFT_VOTE = f"SELECT score_id, pattern_code, pattern, confidence, pass_probability, retest_pass FROM {VOTES}"

_PREDICTION_EXPRESSIONS = {
    ("pattern", "reviewed_label"): {
        "gb": _predicted_label_sql("gb_probs"),
        "mlp": _predicted_label_sql("mlp_probs"),
        "equal": "pattern",
        "weighted": _predicted_label_sql("weighted"),
    },
    ("retest", "retest_passed"): {
        "knn": "(knn_pass > 0.5)::INT",
        "rf": "(rf_pass > 0.5)::INT",
        "mlp": "(mlp_pass > 0.5)::INT",
        "equal": "retest_pass",
    },
}

ENSEMBLE_ACCURACY = " UNION ALL ".join(
    f"""SELECT '{task}' AS task, '{voter}' AS voter, count(*) AS n, count(*) FILTER (truth = answer) AS correct,
               correct / nullif(n, 0) AS accuracy, max(alike) / nullif(n, 0) AS majority_rate
        FROM (SELECT {label_col} AS truth, {prediction_expr} AS answer, count(*) OVER (PARTITION BY truth) AS alike
              FROM {VOTES} WHERE truth IS NOT NULL AND answer IS NOT NULL)"""
    for (task, label_col), voters in _PREDICTION_EXPRESSIONS.items()
    for voter, prediction_expr in voters.items()
)

_REVIEWED_PREDICTIONS = f"""
    (SELECT reviewed_label AS truth, pattern AS vote FROM {VOTES} WHERE truth IS NOT NULL AND vote IS NOT NULL)"""

PER_CLASS_ACCURACY = f"""
    SELECT truth AS label, count(*) AS n, count(*) FILTER (truth = vote) AS correct, correct / n AS accuracy
    FROM {_REVIEWED_PREDICTIONS} GROUP BY truth"""

CLASSIFICATION_REPORT = f"""
    WITH scores AS {_REVIEWED_PREDICTIONS},
    classes AS (
        SELECT label, coalesce(hits / nullif(votes, 0), 0) AS precision,
               coalesce(hits / nullif(support, 0), 0) AS recall,
               coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
        FROM (SELECT label, count(*) FILTER (truth = label AND vote = label) AS hits,
                     count(*) FILTER (vote = label) AS votes,
                     count(*) FILTER (truth = label) AS support
              FROM (SELECT truth AS label FROM scores UNION SELECT vote FROM scores)
                    JOIN scores ON label IN (truth, vote)
              GROUP BY label))
    SELECT * FROM classes
    UNION ALL SELECT 'macro avg', coalesce(avg(COLUMNS('precision|recall|f1')), 0),
                     coalesce(sum(support), 0)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', coalesce(weighted_avg(COLUMNS('precision|recall|f1'), support), 0),
                     coalesce(sum(support), 0)::BIGINT FROM classes"""

CONFUSION_MATRIX = f"""
    WITH classes AS (SELECT 'pattern' AS task, unnest({_LABELS_NONE_FIRST}) AS name UNION ALL SELECT 'retest',
                            unnest(['Fail', 'Pass'])),
    scores AS (
        SELECT 'pattern' AS task, reviewed_label AS truth, pattern AS vote FROM {VOTES}
        UNION ALL SELECT 'retest', CASE retest_passed WHEN 1 THEN 'Pass' WHEN 0 THEN 'Fail' END,
                         CASE retest_pass WHEN 1 THEN 'Pass' WHEN 0 THEN 'Fail' END FROM {VOTES})
    SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY task, actual), 0), 0) AS row_share
    FROM (SELECT a.task, a.name AS actual, p.name AS predicted, count(truth) AS n
          FROM classes a JOIN classes p USING (task)
          LEFT JOIN scores s ON s.task = a.task AND truth = a.name AND vote = p.name
          GROUP BY ALL)"""

PREDICTION_SUMMARY = f"""
    WITH votes AS {VOTES}
    SELECT name AS pattern, (SELECT count(*) FROM votes WHERE votes.pattern = name) AS wafers,
           (SELECT count(*) FROM votes) AS n_wafers, (SELECT round(avg(retest_pass), 4) FROM votes) AS retest_pass_rate
    FROM (SELECT unnest({_LABELS_NONE_FIRST}) AS name)"""
