"""Spatial features of maps as Spark columns: 13 densities, 40 Radon projection values and 6 shape descriptors.

There are two sets of 59 features with the same names. `grid` suits bin maps of any shape and is normalized by map
size; `polar` suits square maps of a round wafer. Spark distributes the maps across executors, and each task
processes its Arrow batches with vectorized operations, so feature extraction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_set,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from lotlens.functions.keys import IS_FAILED
from lotlens.maps.grids import placed_dies
from lotlens.maps.projections import (
    POLAR_ANGLES,
    PROFILE_POINTS,
    angle_profiles,
    position_profiles,
)
from lotlens.maps.regions import BANDS, DENSITY_NAMES, grid_regions, polar_regions
from lotlens.maps.shapes import (
    SHAPE_NAMES,
    Cells,
    list_clusters,
    measure_largest_cluster,
)
from lotlens.schemas import WAFER_BIN_KEYS
from lotlens.vectors import to_vectors

PROFILE_NAMES = tuple(
    f"radon_{statistic}_{point}"
    for statistic in ("mean", "std")
    for point in range(PROFILE_POINTS)
)
FEATURE_NAMES = (*DENSITY_NAMES, *PROFILE_NAMES, *SHAPE_NAMES)

# Maps are processed in batches of up to this many grid cells in total.
_CELL_BATCH_SIZE = 1 << 21

FeatureExtractor = Callable[[Cells, int, int], np.ndarray]


def _grid_densities(cells: Cells, n_rows: int, n_cols: int) -> np.ndarray:
    regions = grid_regions(cells.row, cells.col, n_rows, n_cols)
    return np.column_stack([100 * (cells.total(mask) / area) for mask, area in regions])


def _grid_shape(cells: Cells, n_rows: int, n_cols: int) -> np.ndarray:
    """Compute shape features normalized by map size. A map with no marked cells is treated as fully marked."""
    features = measure_largest_cluster(cells, corners=False)
    if (is_empty := features[:, 0] == 0).any():
        row, col = np.indices((n_rows, n_cols)).reshape(2, -1)
        features[is_empty] = measure_largest_cluster(
            Cells(1, np.zeros(len(row)), row, col), corners=False
        )
    diagonal = np.hypot(n_rows, n_cols)
    return features / [n_rows * n_cols, diagonal, diagonal, diagonal, 1, 1]


def _polar_densities(cells: Cells, side: int, _: int) -> np.ndarray:
    regions = polar_regions(*np.indices((side, side)), side)
    return np.column_stack(
        [
            cells.total(mask[cells.row, cells.col]) / max(mask.sum(), 1)
            for mask in regions
        ]
    )


def _polar_profiles(cells: Cells, side: int, _: int) -> np.ndarray:
    return angle_profiles(cells, side)


def _polar_shape(cells: Cells, *_: int) -> np.ndarray:
    return measure_largest_cluster(cells, corners=True)


_PARTS = {"densities": DENSITY_NAMES, "profiles": PROFILE_NAMES, "shape": SHAPE_NAMES}
FEATURE_SETS: dict[str, dict[str, FeatureExtractor]] = {
    "grid": {
        "densities": _grid_densities,
        "profiles": position_profiles,
        "shape": _grid_shape,
    },
    "polar": {
        "densities": _polar_densities,
        "profiles": _polar_profiles,
        "shape": _polar_shape,
    },
}


def map_features(maps: DataFrame, feature_set: str, group: str | None = None) -> Column:
    """Return an array column of the 59 `FEATURE_NAMES`, or of one feature `group`: densities, profiles or shape.

    `grid` features are null for a map with a side under five cells; `polar` features require square maps.
    """
    is_square = "side" in maps.columns
    if feature_set == "polar" and not is_square:
        raise ValueError("Polar features need square maps")
    groups = [group] if group else list(_PARTS)
    extractors = [FEATURE_SETS[feature_set][name] for name in groups]
    n_features = sum(len(_PARTS[name]) for name in groups)
    min_side = BANDS if feature_set == "grid" else 0

    @arrow_udf("array<double>")
    def extract_features(
        n_rows: pa.Array, n_cols: pa.Array, cell_lists: pa.Array
    ) -> pa.Array:
        sizes = np.column_stack([n_rows, n_cols])
        too_small = sizes.min(axis=1) < min_side
        features = np.zeros((len(sizes), n_features))
        for height, width in np.unique(sizes[~too_small], axis=0).tolist():
            same_size_indices = np.flatnonzero((sizes == (height, width)).all(axis=1))
            batch_size = max(_CELL_BATCH_SIZE // max(height * width, 1), 1)
            for batch_indices in np.split(
                same_size_indices, range(batch_size, len(same_size_indices), batch_size)
            ):
                batch = cell_lists.take(batch_indices)
                cells = (
                    Cells.from_dense(batch, width)
                    if is_square
                    else Cells.from_marked(batch)
                )
                features[batch_indices] = np.hstack(
                    [extractor(cells, height, width) for extractor in extractors]
                )
        return to_vectors(features, too_small)

    return (
        extract_features("side", "side", "cells")
        if is_square
        else extract_features("n_rows", "n_cols", "marked")
    )


def with_features(maps: DataFrame, feature_set: str) -> DataFrame:
    """Replace each map's cells with its 59 `features`."""
    return maps.withColumn("features", map_features(maps, feature_set)).drop(
        "cells", "marked"
    )


def profile_rows(
    maps: DataFrame, feature_set: str, id_cols: tuple[str, ...]
) -> DataFrame:
    """Return the projection features in long format: one row per map and `point` (grid) or `angle` (polar)."""
    axis_name, axis_values = (
        ("point", range(PROFILE_POINTS))
        if feature_set == "grid"
        else ("angle", POLAR_ANGLES)
    )
    profiles = F.col("profiles")
    columns = {
        axis_name: lit(list(axis_values)),
        "radon_mean": F.slice(profiles, 1, PROFILE_POINTS),
        "radon_std": F.slice(profiles, PROFILE_POINTS + 1, PROFILE_POINTS),
    }
    return maps.withColumn(
        "profiles", map_features(maps, feature_set, "profiles")
    ).select(
        *id_cols,
        inline(
            arrays_zip(*(values.alias(column) for column, values in columns.items()))
        ),
    )


def defect_clusters(dies: DataFrame) -> DataFrame:
    """Return the 4-connected clusters of failed die positions for each wafer and bin, ranked by size."""

    @arrow_udf(
        "array<struct<row: bigint, col: bigint, area: bigint, width: bigint, height: bigint>>"
    )
    def find_clusters(marked: pa.Array) -> pa.Array:
        return list_clusters(Cells.from_marked(marked))

    maps = (
        placed_dies(dies)
        .where(IS_FAILED)
        .groupBy(*WAFER_BIN_KEYS)
        .agg(sort_array(collect_set(struct("y", "x"))).alias("marked"))
    )
    by_size = transform(
        find_clusters("marked"),
        lambda cluster: struct(-cluster.area, cluster.alias("found")),
    )
    return maps.select(
        *WAFER_BIN_KEYS, posexplode(sort_array(by_size).found).alias("rank", "cluster")
    ).select(
        *WAFER_BIN_KEYS,
        F.col("cluster.row").cast("int").alias("first_y"),
        F.col("cluster.col").cast("int").alias("first_x"),
        "cluster.area",
        F.col("cluster.width").cast("int").alias("width"),
        F.col("cluster.height").cast("int").alias("height"),
        (F.col("rank") + 1).alias("size_rank"),
    )
