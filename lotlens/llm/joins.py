"""Skew-resistant joins for tables where a single duplicate group can account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lotlens.functions.keys import quoted

# A key is hot if its rows would fill more than this fraction of an average shuffle partition.
_HOT_KEY_FRACTION = 0.5


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    size_col: str,
    total_rows: int | None = None,
) -> DataFrame:
    """Inner join `df` with `groups` on `key`, salting hot keys to avoid skew.

    `groups` must be materialized and have one row per key, with that key's row count in `size_col`. Each hot key
    gets a number of salts proportional to its size. The sizes sum to `total_rows`, so there are at most two hot keys
    per shuffle partition, and only those are broadcast.
    """
    if total_rows is None:
        total_rows = groups.agg(F.sum(size_col)).first()[0] or 0
    rows_per_salt = (
        int(_HOT_KEY_FRACTION * total_rows / get_shuffle_partitions(df.sparkSession))
        + 1
    )
    n_salts = ceil(col(size_col) / rows_per_salt)
    hot_keys = groups.where(col(size_col) > rows_per_salt).select(
        key, n_salts.alias("_salts")
    )
    salt = pmod(xxhash64(*df.columns), coalesce("_salts", lit(1)))
    salted = df.join(broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated = groups.withColumn(
        "_salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_salts")


def deduplicate_matching(
    df: DataFrame, target_keys: DataFrame, key_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one matching row of `df`, with all its columns, for each key in `target_keys`.

    `key_exprs` maps the key columns of `target_keys` to expressions over `df`. The original columns are packed into
    a struct to avoid name collisions. If several rows match a key, an arbitrary one is kept.
    """
    packed = df.select(
        *(expr.alias(name) for name, expr in key_exprs.items()),
        struct("*").alias("_row"),
    )
    matched = packed.dropDuplicates(list(key_exprs)).join(
        target_keys.select(*map(quoted, key_exprs)), list(key_exprs), "left_semi"
    )
    return matched.select("_row.*")
