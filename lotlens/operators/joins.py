"""Null-safe joins, in which null join keys match each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from lotlens.session import materialize

_MOST_BROADCAST_BYTES = 32 << 20

# A key's hash selects one Bloom filter word, and its high bits select four bit positions within that word.
_FILTER_WORDS = 1 << 20
_BIT_INDEX_SHIFTS = (40, 46, 52, 58)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, with an optional extra `condition`.

    Each join key appears once in the output.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            [
                *(f"{key} <=> {alias}" for key, alias in key_aliases.items()),
                f"({condition})",
            ]
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def drop_matching(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe anti join on a DataFrame that is too wide to shuffle in full.

    The keys of `exclude_df` are broadcast if they total at most 32 MiB as JSON. Otherwise a bounded-size Bloom filter
    is broadcast instead: definite non-matches skip the shuffle, and a second scan sends only the candidate matches
    through the exact join.
    """
    exclude_df = materialize(exclude_df.select(*keys))
    key_bytes = (
        exclude_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if key_bytes <= _MOST_BROADCAST_BYTES:
        return join_null_safe(df, broadcast(exclude_df), keys, "left_anti")

    # Cast the keys to common types, since equal values of different types can hash differently.
    key_schema = df.select(*keys).union(exclude_df).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in _BIT_INDEX_SHIFTS
    )

    def with_word_index(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_hash", key_hash).selectExpr(
            "*", f"pmod(_hash, {_FILTER_WORDS}) AS _word"
        )

    bloom_filter_df = materialize(
        with_word_index(exclude_df)
        .groupBy("_word")
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed_df = with_word_index(df).join(broadcast(bloom_filter_df), "_word", "left")
    may_match = expr(f"(({bitmask}) & ~_bits) <=> 0")
    unmatched_df, candidates_df = (
        probed_df.where(predicate).drop("_hash", "_word", "_bits")
        for predicate in (~may_match, may_match)
    )
    return unmatched_df.union(
        join_null_safe(candidates_df, exclude_df, keys, "left_anti")
    )
