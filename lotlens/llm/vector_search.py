"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Random projections map each vector to a key on each of several Hilbert curves. Spark range-partitions the keys to
assign each vector a position on each curve, without skew from duplicate keys. Each query is compared with the vectors
in a window around its positions, and the top candidates from all windows are merged and ranked by exact similarity.

The required window size depends on the data: clustered vectors need narrow windows, while unstructured vectors need a
large fraction of the table. It is therefore estimated from the exact neighbours of a bounded sample of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, desc, expr, size, xxhash64

from lotlens.llm.hilbert import HilbertCurve
from lotlens.operators.ordering import add_row_numbers
from lotlens.session import create_local_dataframe, materialize
from lotlens.vectors import to_matrix

NEIGHBORS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"

# NaN sorts above infinity in Spark, so one comparison rules out both.
_IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) "
    "AND exists(embedding, x -> x != 0)"
)

_LEAST_BLOCK, _MOST_BLOCK = 16, 2048
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorTable:
    """A materialized table of `count` valid vectors of equal dimension: `vec_id`, `embedding` and `is_query`."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, vectors: DataFrame, is_query: Column) -> VectorTable:
        flagged = vectors.select(
            expr("bigint(vec_id) AS vec_id"), "embedding", is_query.alias("is_query")
        )
        valid_by_id = flagged.where(_IS_VALID_VECTOR).groupBy("vec_id")
        deduplicated = materialize(
            valid_by_id.agg(
                expr("min(embedding) AS embedding"), expr("any(is_query) AS is_query")
            )
        )
        modal_dim = (
            deduplicated.groupBy(size("embedding").alias("width"))
            .count()
            .orderBy(desc("count"), "width")
            .first()
        )
        return (
            cls(
                deduplicated.where(size("embedding") == modal_dim.width),
                modal_dim["count"],
            )
            if modal_dim
            else cls(deduplicated, 0)
        )


def nearest_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    curves: int = 12,
    window: int | None = None,
    target_recall: float = 0.95,
    sample_size: int = 256,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the approximate `k` nearest neighbours of each `is_query` row.

    `vectors` must have `vec_id` and `embedding`. All rows are indexed, and all but the query itself are candidates.
    `score` is the exact cosine similarity in double precision; ties go to the smaller id. The search covers at least
    `window` positions on each side. This defaults to the smallest radius that achieves `target_recall` on
    `sample_size` queries. The same number of vectors is sampled to scale the curves' grids.

    Rows are dropped if the id is null or the vector is null, zero, not of the most common dimension, or has a null or
    non-finite component. Duplicate ids keep the vector that sorts first. A query with fewer than `k` candidates
    returns all of them. Extra columns are ignored.
    """
    table = VectorTable.of(vectors, is_query)
    if not table.count:
        return create_local_dataframe(vectors.sparkSession, [], NEIGHBORS_SCHEMA)
    sample = _VectorBlock(_sample_vectors(table.rows, sample_size)).units
    rng = np.random.default_rng(0)
    positions = _compute_curve_positions(
        table, [HilbertCurve.through(sample, rng) for _ in range(curves)]
    )
    if window is None:
        window = _estimate_window_radius(
            positions, exact_neighbors(table, k, sample_size), target_recall
        )
    return _best(_search_windows(table, positions, max(window, k), k), k)


def exact_neighbors(table: VectorTable, k: int, sample_size: int) -> DataFrame:
    """Find the exact `k` nearest neighbours of up to `sample_size` hash-sampled queries in a single scan."""
    queries = _sample_vectors(table.rows.where("is_query"), sample_size)
    if not len(queries):
        return create_local_dataframe(table.rows.sparkSession, [], NEIGHBORS_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MOST_BLOCK):
                yield from _VectorBlock(batch.slice(start, _MOST_BLOCK)).nearest_to(
                    queries, k
                )

    return _best(table.rows.mapInArrow(scan_partition, _PAIRS_SCHEMA), k)


def _sample_vectors(df: DataFrame, sample_size: int) -> pa.Table:
    return (
        df.select("vec_id", "embedding")
        .orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _compute_curve_positions(
    table: VectorTable, curves: list[HilbertCurve]
) -> DataFrame:
    """Return each vector's zero-based position (`place`) on each `curve`. Only keys and ids are sorted."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_VectorBlock, batches):
            for curve_id, curve in enumerate(curves):
                curve_ids = np.full(len(block.ids), curve_id)
                yield pa.record_batch(
                    [curve_ids, curve.keys(block.units), block.ids],
                    ["curve", "key", "vec_id"],
                )

    keys = table.rows.mapInArrow(
        compute_keys, "curve bigint, key bigint, vec_id bigint"
    )
    numbered = add_row_numbers(keys, ["curve", "key", "vec_id"])
    return numbered.selectExpr(
        "vec_id", "curve", f"position - 1 - curve * {table.count}L AS place"
    )


def _estimate_window_radius(
    positions: DataFrame, ground_truth: DataFrame, target_recall: float
) -> int:
    """Return the `target_recall` quantile of the ground-truth pairs' minimum distances along any curve."""
    endpoints = ground_truth.selectExpr(
        "query_id", "rank", "explode(array(query_id, vec_id)) AS vec_id"
    )
    endpoint_positions = positions.join(broadcast(endpoints), "vec_id")
    gaps = endpoint_positions.groupBy("query_id", "rank", "curve").agg(
        expr("max(place) - min(place) AS gap")
    )
    min_gaps = [
        row.gap
        for row in gaps.groupBy("query_id", "rank")
        .agg(F.min("gap").alias("gap"))
        .collect()
    ]
    return int(np.quantile(min_gaps or [0], target_recall, method="higher"))


def _search_windows(
    table: VectorTable, positions: DataFrame, radius: int, k: int
) -> DataFrame:
    """Split the curves into fixed-size blocks and search the blocks that overlap each query's windows.

    Each task keeps one block in memory at a time and streams that block's queries against it.
    """
    block_size = min(max(radius // 2, _LEAST_BLOCK), _MOST_BLOCK)
    max_position = table.count - 1
    positioned_vectors = positions.join(table.rows, "vec_id")
    window_blocks_expr = f"sequence(greatest(place - {radius}, 0) div {block_size}, least(place + {radius}, {max_position}) div {block_size})"
    index_block_expr = f"array(struct(place div {block_size} AS block, false AS asks))"
    assignments_expr = f"if(is_query, concat({index_block_expr}, transform({window_blocks_expr}, block -> struct(block AS block, true AS asks))), {index_block_expr})"
    assignments = positioned_vectors.selectExpr(
        "curve", f"inline({assignments_expr})", "vec_id", "embedding"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, candidate_batches = None, []
        for (*block_key, is_query), rows in _split_batches_by_key(
            batches, ["curve", "block", "asks"]
        ):
            if block_key != current_key:
                current_key, candidate_batches = block_key, []
            if is_query:
                yield from _VectorBlock(
                    pa.Table.from_batches(candidate_batches)
                ).nearest_to(rows, k)
            else:
                candidate_batches.append(rows)

    by_block = assignments.repartition("curve", "block").sortWithinPartitions(
        "curve", "block", "asks"
    )
    return by_block.mapInArrow(search_partition, _PAIRS_SCHEMA)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_columns: list[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split each batch wherever a value in `key_columns` changes, yielding (key, rows) pairs."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in key_columns]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs per query, deduplicating pairs found in multiple windows."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


class _VectorBlock:
    """In-memory vectors, each scaled by a power of two to prevent overflow without changing cosine similarity."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.ids = rows["vec_id"].to_numpy()
        vectors = to_matrix(rows["embedding"], len(rows["embedding"][0])).astype(
            np.float64
        )
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]

    def nearest_to(
        self, queries: pa.Table | pa.RecordBatch, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top `k` in this block. Pairs are rescored individually so scores match across blocks."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_block = _VectorBlock(queries.slice(start, _QUERY_BATCH_SIZE))
            similarities = query_block.units @ self.units.T
            similarities[query_block.ids[:, None] == self.ids] = -np.inf
            kth = -min(k, len(self.ids))
            thresholds = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]], -1
            )
            query_idx, neighbor_idx = np.nonzero(similarities >= thresholds - 1e-12)
            order = np.lexsort(
                (
                    self.ids[neighbor_idx],
                    -similarities[query_idx, neighbor_idx].round(12),
                    query_idx,
                )
            )
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            query_idx = query_idx[top_k]
            neighbor_idx = neighbor_idx[top_k]
            dot_products = (
                query_block.vectors[query_idx] * self.vectors[neighbor_idx]
            ).sum(axis=1)
            scores = dot_products / (
                query_block.norms[query_idx] * self.norms[neighbor_idx]
            )
            yield pa.record_batch(
                [query_block.ids[query_idx], self.ids[neighbor_idx], scores],
                ["query_id", "vec_id", "score"],
            )
