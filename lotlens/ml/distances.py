"""Batched Euclidean distance computations for nearest neighbour search tasks.

Matrix products are used only to select candidates, with a relative tolerance for rounding error. Exact distances
determine the final result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, lit

from lotlens.vectors import to_matrix, to_vectors

_ROUNDING_TOLERANCE = 1e-10
_QUERY_BATCH_SIZE = 128
_TILE_ROWS = 256
_DISTANCE_BATCH_SIZE = 1 << 21
_CHUNKS_PER_NEIGHBOR = 8


def find_nearest_rows(
    queries: np.ndarray,
    block: np.ndarray,
    ids: np.ndarray,
    k: int,
    radius: np.ndarray | float = math.inf,
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index in `block` and distance of each query's k nearest rows within `radius`.

    Ties go to the smaller id. Candidate chunks are selected in float32, falling back to float64 if too many remain.
    """
    results = [empty := (np.empty(0, int), np.empty(0, int), np.empty(0))]
    if not len(block) or not len(queries):
        return empty
    radius = np.broadcast_to(radius, len(queries))
    centre = np.median(block[:_TILE_ROWS], axis=0)
    chunk_size = min(max(math.isqrt(len(block)) // 16, 1), _TILE_ROWS)
    chunks_per_tile = min(_TILE_ROWS, len(block)) // chunk_size
    get_tiles = cache(
        partial(_build_tiles, block, centre, chunk_size * chunks_per_tile)
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch, top_k = slice(start, start + _QUERY_BATCH_SIZE), empty
        for precision in (np.float32, np.float64):
            with np.errstate(over="ignore", invalid="ignore"):
                chunk_idx, query_idx = _select_candidates(
                    queries[batch] - centre,
                    get_tiles(precision),
                    chunk_size,
                    k,
                    radius[batch],
                )
            if len(chunk_idx) <= _QUERY_BATCH_SIZE * _CHUNKS_PER_NEIGHBOR * k:
                break
        for pair_slice in _row_slices(len(chunk_idx), chunk_size * block.shape[1]):
            tile, offset = np.divmod(chunk_idx[pair_slice, None], chunks_per_tile)
            row = (
                (tile * chunk_size + np.arange(chunk_size)) * chunks_per_tile + offset
            ).ravel()
            query, row = (
                np.repeat(start + query_idx[pair_slice], chunk_size)[row < len(block)],
                row[row < len(block)],
            )
            distance = np.sqrt(np.square(queries[query] - block[row]).sum(axis=1))
            in_radius = distance <= radius[query]
            query, row, distance = (
                np.append(old, new[in_radius])
                for old, new in zip(top_k, (query, row, distance))
            )
            order = np.lexsort((ids[row], distance, query))
            top_k_idx = order[
                np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
            ]
            top_k = query[top_k_idx], row[top_k_idx], distance[top_k_idx]
        results.append(top_k)
    return tuple(map(np.concatenate, zip(*results)))


def _build_tiles(
    block: np.ndarray, centre: np.ndarray, size: int, precision: type
) -> np.ndarray:
    """Arrange each row's squared-distance terms into tiles whose matrix products fit in the CPU cache."""
    terms = np.zeros(
        (math.ceil(len(block) / size) * size, block.shape[1] + 1), precision
    )
    points = np.subtract(block, centre, out=terms[: len(block), :-1])
    terms[: len(block), -1], terms[len(block) :, -1] = (
        np.einsum("ij,ij->i", points, points),
        np.inf,
    )
    return terms.reshape(-1, size, terms.shape[1])


def _select_candidates(
    queries: np.ndarray, tiles: np.ndarray, chunk_size: int, k: int, radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (chunk, query) pairs that may contain a neighbour. A chunk is `chunk_size` strided rows of a tile."""
    factors = np.vstack([-2 * queries.T, np.ones(len(queries))]).astype(
        tiles.dtype, order="C"
    )
    scores = np.empty((tiles.shape[1], len(queries)), tiles.dtype)
    chunk_mins = np.empty((len(tiles), scores.size // chunk_size), tiles.dtype)
    chunk_scores = scores.reshape(chunk_size, -1)
    for tile, tile_mins in zip(tiles, chunk_mins):
        np.matmul(tile, factors, out=scores)
        np.minimum.reduce(chunk_scores, out=tile_mins)
    chunk_mins = chunk_mins.reshape(-1, len(queries))

    # The minima of k distinct chunk groups give an upper bound on the k-th distance, far more cheaply than a full sort.
    n_groups = min(_CHUNKS_PER_NEIGHBOR * k, len(chunk_mins))
    sq_norms = np.square(queries).sum(axis=1)
    group_mins = (
        chunk_mins[: len(chunk_mins) // n_groups * n_groups]
        .reshape(-1, n_groups, len(queries))
        .min(axis=0)
    )
    bound = np.minimum(
        np.sort(group_mins, axis=0)[k - 1] + sq_norms if n_groups >= k else np.inf,
        np.square(radius),
    )
    float_info = np.finfo(tiles.dtype)
    bound += (
        8
        * (len(factors) + 4)
        * (float_info.eps * (sq_norms + abs(bound)) + float_info.tiny)
    )
    # Disable pruning for queries whose products may have overflowed.
    threshold = np.where(
        8 * (sq_norms + bound) < float_info.max, bound - sq_norms, np.inf
    ).astype(tiles.dtype)
    return np.divmod(np.flatnonzero(~(chunk_mins > threshold)), len(queries))


def _squared_distances(
    points: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances and a per-point bound on their rounding error."""
    point_sq_norms = np.square(points).sum(axis=1)[:, None]
    other_sq_norms = np.square(others).sum(axis=1)
    sq_dists = points @ (-2 * others.T)
    sq_dists += other_sq_norms
    sq_dists += point_sq_norms
    return sq_dists, _ROUNDING_TOLERANCE * (1 + point_sq_norms + other_sq_norms.max())


def _row_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Return row slices that fit in memory at `width` values per row, such as the distances to all pivots."""
    step = max(1, _DISTANCE_BATCH_SIZE // width)
    return (slice(start, start + step) for start in range(0, max(n_rows, 1), step))


def cells_by_distance(pivots: np.ndarray, n_cells: int) -> Column:
    """Return the `n_cells` cells whose pivots are nearest to a row's `features`, nearest first."""

    def find_nearest_cells(points: np.ndarray) -> np.ndarray:
        sq_dists, _ = _squared_distances(points, pivots)
        cells = (
            sq_dists.argmin(axis=1)[:, None]
            if n_cells == 1
            else np.argsort(sq_dists, axis=1)[:, :n_cells]
        )
        return cells.astype(np.int32)

    @arrow_udf("array<int>")
    def nearest_cells_udf(features: pa.Array) -> pa.Array:
        points = to_matrix(features, pivots.shape[1])
        return to_vectors(
            np.vstack(
                [
                    find_nearest_cells(points[batch])
                    for batch in _row_slices(len(points), len(pivots))
                ]
            )
        )

    return nearest_cells_udf("features") if len(pivots) > 1 else expr("array(0)")


def distance_to_pivot(pivots: np.ndarray) -> Column:
    """Return the distance from a row's `features` to its `cell` pivot, or 0 for a single cell, as it is never pruned."""

    @arrow_udf("double")
    def distance_udf(features: pa.Array, cell: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm(
                to_matrix(features, pivots.shape[1]) - pivots[cell.to_numpy()], axis=1
            )
        )

    return distance_udf("features", "cell") if len(pivots) > 1 else lit(0.0)


def cells_within_radius(pivots: np.ndarray, cell_radii: np.ndarray) -> Column:
    """Return the cells other than `home` whose boundary with it and bounding sphere are both within a row's `reach`."""

    def find_candidate_cells(
        points: np.ndarray, home_cell: np.ndarray, radius: np.ndarray
    ) -> pa.Array:
        sq_dists, tol = _squared_distances(points, pivots)
        pivot_sq_dists, pivot_tol = _squared_distances(pivots[home_cell], pivots)
        home_idx = (np.arange(len(points)), home_cell)
        boundary_dist = (sq_dists - sq_dists[home_idx][:, None] - 4 * tol) / (
            2 * np.sqrt(pivot_sq_dists + pivot_tol)
        )
        sphere_dist = np.sqrt(np.maximum(sq_dists - 2 * tol, 0)) - cell_radii
        is_candidate = np.maximum(boundary_dist, sphere_dist) <= radius[:, None]
        is_candidate[home_idx] = False
        offsets = np.concatenate([[0], np.cumsum(is_candidate.sum(axis=1))])
        return pa.ListArray.from_arrays(
            offsets, np.nonzero(is_candidate)[1].astype(np.int32)
        )

    @arrow_udf("array<int>")
    def candidate_cells_udf(
        features: pa.Array, home_cell: pa.Array, radius: pa.Array
    ) -> pa.Array:
        columns = (
            to_matrix(features, pivots.shape[1]),
            home_cell.to_numpy(),
            radius.to_numpy(),
        )
        batches = _row_slices(len(features), len(pivots))
        return pa.concat_arrays(
            [
                find_candidate_cells(*(column[batch] for column in columns))
                for batch in batches
            ]
        )

    return candidate_cells_udf("features", "home", "reach")
