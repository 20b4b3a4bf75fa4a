"""Approximate quantiles of count-weighted values, which Spark's approximate percentile does not support.

Each group's values are hashed into shards, and each shard is downsampled to values at evenly spaced ranks. Only
those are merged, so the final step processes a bounded number of rows regardless of the group's cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotlens.functions.numbers import double

ACCURACY = 1000
SHARDS = 1024


def describe_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = ACCURACY,
    shards: int = SHARDS,
) -> DataFrame:
    """Compute exact counts, min and max, and the named `quantiles` per group from `value` and `count` columns.

    Each quantile is an observed value with a relative rank error of at most 1 / `accuracy`. Groups with only null
    values are omitted.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY value"
    agg_exprs = (
        "sum(count) FILTER (WHERE value IS NOT NULL) AS n_values",
        "sum(nvl2(value, 0, count)) AS n_nulls",
        "min(value) AS min_value",
        "max(value) AS max_value",
        *(
            f"min(value) FILTER (WHERE upto >= total * {double(level)}) AS {name}"
            for name, level in quantiles.items()
        ),
    )
    ranked_df = _with_ranks(
        _compress_value_counts(counts_df, keys, accuracy, shards),
        "nvl2(value, count, 0)",
        window_spec,
    )
    return ranked_df.groupBy(*keys).agg(*map(expr, agg_exprs)).where("n_values > 0")


def _with_ranks(df: DataFrame, weight: str, window_spec: str) -> DataFrame:
    cumulative_weight = f"sum({weight}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    total_weight = f"sum({weight}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return df.selectExpr(
        "*", f"{cumulative_weight} AS upto", f"{total_weight} AS total"
    )


def _compress_value_counts(
    counts_df: DataFrame, keys: Sequence[str], accuracy: int, shards: int
) -> DataFrame:
    """Keep each shard's first value and the last of each rank interval, adding dropped counts to the next kept row."""
    # Put nulls in separate shards so that their counts are never merged with those of non-null values.
    shard_sql = f"pmod(hash(*), {shards:d}) + nvl2(value, 0, {shards:d})"
    sharded_df = counts_df.selectExpr(*keys, "value", "count", f"{shard_sql} AS shard")
    window_spec = f"PARTITION BY shard, {', '.join(keys)} ORDER BY value"
    return (
        _with_ranks(sharded_df, "count", window_spec)
        .where(
            f"upto = count OR upto * {accuracy:d} DIV total > (upto - count) * {accuracy:d} DIV total"
        )
        .selectExpr(
            *keys,
            "value",
            f"upto - lag(upto, 1, 0L) OVER ({window_spec}, upto) AS count",
        )
    )
