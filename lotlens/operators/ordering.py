"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from lotlens.operators.joins import join_null_safe
from lotlens.session import materialize

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition id in the upper bits.
_PARTITION_SHIFT = 33

_ROWS_PER_CHUNK = 1 << 18


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add one-based row numbers ordered by `order_cols`, which must uniquely identify a row.

    Rows are numbered within each range partition. Only the partition sizes are collected, to compute the offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("_row", monotonically_increasing_id())
    )
    partition_id = shiftright("_row", _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        output_col, partition_offset + col("_row") % (1 << _PARTITION_SHIFT)
    ).drop("_row")


def add_group_row_numbers(
    df: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add one-based row numbers within each group. Every group must be contiguous in `position_col`.

    The join key includes a chunk index derived from the position, which spreads a skewed group across many tasks.
    """
    chunk_ids = f"sequence(min({position_col}) div {_ROWS_PER_CHUNK}, max({position_col}) div {_ROWS_PER_CHUNK})"
    offsets_df = df.groupBy(*group_cols).agg(
        F.min(position_col).alias("_first"), expr(f"explode({chunk_ids}) AS _stretch")
    )
    chunked_df = df.withColumn(
        "_stretch", expr(f"{position_col} div {_ROWS_PER_CHUNK}")
    )
    joined_df = join_null_safe(chunked_df, offsets_df, [*group_cols, "_stretch"])
    return joined_df.withColumn(output_col, expr(f"{position_col} - _first + 1")).drop(
        "_first", "_stretch"
    )
