"""Streaming jobs that score incoming wafer maps with the pattern model and monitor its accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotlens.ml.ensemble import EnsembleModel
from lotlens.ml.voting import logged_votes
from lotlens.plans.training import build_pattern_examples
from lotlens.sources.store import KeyedTable, StoredTable
from lotlens.streaming.runner import run_stream

PREDICTIONS_SCHEMA = "map_id bigint, label string, predicted string, confidence double"
VOTES_SCHEMA = "day date, score_id bigint, pattern string, reviewed_label string"
DAILY_SUMMARY_SCHEMA = "day date, pattern string, wafers bigint, reviewed bigint, correct bigint, accuracy double"


def score_arriving_maps(
    maps: DataFrame, model_path: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append the pattern of each square map in a stream to `<folder>/predictions`, and return that table."""
    spark = maps.sparkSession
    model = EnsembleModel.load(spark, model_path)
    table = StoredTable(spark, f"{output_dir}/predictions")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.transform(build_pattern_examples(batch_df, model.feature_set))
        table.append(
            scored.select(
                col("id").alias("map_id"), "label", "predicted", "confidence"
            ),
            batch_id=batch_id,
        )

    run_stream(maps, f"{output_dir}/checkpoint", score_batch, interval=interval)
    return table.read_or_empty(PREDICTIONS_SCHEMA)


def summarize_daily_patterns(votes: DataFrame) -> DataFrame:
    """Compute total, reviewed and correctly classified wafer counts, and accuracy, per `day` and voted `pattern`."""
    count_exprs = (
        "count(*) AS wafers",
        "count(reviewed_label) AS reviewed",
        "count_if(reviewed_label = pattern) AS correct",
    )
    summary = votes.groupBy("day", "pattern").agg(*map(expr, count_exprs))
    return summary.selectExpr("*", "try_divide(correct, reviewed) AS accuracy")


def track_pattern_summary(
    score_log: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update `<output_dir>/daily_summary` from a stream of logged scores, and return it.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state. Instead, votes are
    upserted into a table partitioned by day, and each batch reads and re-aggregates only the affected days.
    """
    spark = score_log.sparkSession
    partition_expr = "unix_date(day)"
    votes = KeyedTable(
        spark, f"{output_dir}/votes", ("day", "score_id"), VOTES_SCHEMA, partition_expr
    )
    summary = KeyedTable(
        spark,
        f"{output_dir}/daily_summary",
        ("day", "pattern"),
        DAILY_SUMMARY_SCHEMA,
        "year(day)",
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        new_votes = logged_votes(batch_df).where("pattern_code IS NOT NULL")
        days = votes.upsert(
            new_votes.selectExpr(
                "date(scored_at) AS day", "score_id", "pattern", "reviewed_label"
            )
        )
        summary.upsert(summarize_daily_patterns(votes.read(days)))

    run_stream(score_log, f"{output_dir}/checkpoint", upsert_batch, interval=interval)
    return summary.read()
