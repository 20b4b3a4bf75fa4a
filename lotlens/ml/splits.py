"""Seeded, stratified train/test splits. Splits hash the row ids, so row order and partitioning do not affect them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotlens.functions.numbers import double
from lotlens.operators.joins import join_null_safe
from lotlens.session import materialize

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Number of hash buckets per label, so that no single task has to sort all of a label's rows.
_RANK_BUCKETS = 4096
_THRESHOLD_BUCKETS = 65536


def _id_hash_sql(seed: int) -> str:
    """Return SQL for a seeded hash of `id`. Hashing twice decorrelates the low bits of consecutive ids."""
    return f"xxhash64(xxhash64({seed:d}, id))"


def _assign_buckets(df: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    return df.selectExpr("*", f"pmod({_id_hash_sql(seed)}, {n_buckets}) AS _bucket")


def _bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Compute the `_size`, row offset within the label (`_before`) and `label_count` per label and bucket."""
    return (
        bucketed_df.groupBy("label", "_bucket")
        .agg(expr("count(*) AS _size"))
        .selectExpr(
            "*",
            "sum(_size) OVER (PARTITION BY label ORDER BY _bucket) - _size AS _before",
            "sum(_size) OVER (PARTITION BY label) AS label_count",
        )
    )


def _split_sql(is_test: str) -> str:
    return f"CASE WHEN label IS NULL THEN '{UNLABELLED}' WHEN {is_test} THEN '{TEST}' ELSE '{TRAIN}' END"


def holdout_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign an exact stratified split, adding `label_count`, `test_count`, `split` and `fold`.

    For each label, `test_fraction` of the rows (rounded to the nearest integer) are marked `test`. The rest are
    marked `train` and distributed evenly across `n_folds` folds. Rows with a null label are marked `unlabelled`.
    """
    bucketed_df = _assign_buckets(df, _RANK_BUCKETS, seed)
    bucket_rank = f"row_number() OVER (PARTITION BY label, _bucket ORDER BY {_id_hash_sql(seed)}, id) - 1 AS _in_bucket"
    rank = "(_before + _in_bucket)"
    # An inner join would let Spark broadcast the rows to the offsets, which have only one task per label.
    ranked_df = join_null_safe(
        bucketed_df.selectExpr("*", bucket_rank),
        _bucket_offsets(bucketed_df),
        ["label", "_bucket"],
        "left",
    )
    return ranked_df.selectExpr(
        *df.columns,
        "label_count",
        f"floor(label_count * {double(test_fraction)} + 0.5D) AS test_count",
        f"{_split_sql(f'{rank} < test_count')} AS split",
        f"if(split = '{TRAIN}', int(({rank} - test_count) % {n_folds:d}), NULL) AS fold",
    )


def approximate_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `label_count` and `split` to the labelled rows without sorting or shuffling them.

    Each label gets one hash threshold, derived from an exact histogram. The error in its test fraction is at most
    half a bucket, or about 1 row in 130,000.
    """
    bucketed_df = _assign_buckets(
        df.where("label IS NOT NULL"), _THRESHOLD_BUCKETS, seed
    )
    last_test_bucket = f"max(_bucket) FILTER (WHERE _before + _size / 2 < label_count * {double(test_fraction)})"
    thresholds_df = (
        _bucket_offsets(bucketed_df)
        .groupBy("label", "label_count")
        .agg(expr(f"{last_test_bucket} AS _last"))
    )
    split_sql = _split_sql("_bucket <= _last")
    return bucketed_df.join(materialize(thresholds_df), "label").selectExpr(
        *df.columns, "label_count", f"{split_sql} AS split"
    )


def is_sampled_sql(fraction: float, seed: int = SEED) -> str:
    """Return a SQL predicate that selects a pseudo-random `fraction` of the ids."""
    return f"pmod({_id_hash_sql(seed)}, {_THRESHOLD_BUCKETS}) < {double(fraction * _THRESHOLD_BUCKETS)}"


def random_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`, holding out each labelled row with probability `test_fraction`. Needs no extra scan or shuffle."""
    return df.selectExpr(
        "*", f"{_split_sql(is_sampled_sql(test_fraction, seed))} AS split"
    )
