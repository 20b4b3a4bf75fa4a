"""Queries on wafer maps and their spatial features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from lotlens.functions.keys import IS_FAILED
from lotlens.maps import densities, features, grids
from lotlens.maps.shapes import SHAPE_NAMES
from lotlens.operators.readings import array_to_columns
from lotlens.schemas import WAFER_BIN_KEYS
from lotlens.session import spread
from lotlens.sources.tables import read_table


def _load_fail_bin_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.bin_maps(read_table(spark, data_dir, "die_results"))


def _load_square_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "wafer_maps"))


def _select_feature_columns(
    maps: DataFrame, keys: Sequence[str], feature_set: str, subset: str | None = None
) -> DataFrame:
    features_df = maps.withColumn(
        "features", features.map_features(maps, feature_set, subset)
    )
    return features_df.select(
        *keys,
        *array_to_columns(
            "features", SHAPE_NAMES if subset else features.FEATURE_NAMES
        ),
    )


def wafer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dense grid per wafer and bin."""
    maps = grids.draw_maps(
        grids.bin_maps(read_table(spark, data_dir, "die_results"), failed_only=False)
    )
    return maps.select(
        *WAFER_BIN_KEYS, *grids.BOX_COLUMNS, size("marked").alias("marked"), "cells"
    )


def defect_only_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `wafer_map` grids with passing cells cleared, keeping only defects. The bounding box is unchanged."""
    maps = grids.bin_maps(read_table(spark, data_dir, "die_results"), failed_only=False)
    count_exprs = (
        f"if({IS_FAILED}, size(marked), 0) AS defects",
        f"if({IS_FAILED}, 0, size(marked)) AS cleared",
    )
    return grids.draw_maps(maps, defects_only=True).selectExpr(
        *WAFER_BIN_KEYS, *grids.BOX_COLUMNS, *count_exprs, "cells"
    )


def stacked_lot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each lot's wafers by die position to reveal positions that fail repeatedly."""
    return grids.stack_wafers(read_table(spark, data_dir, "die_results"))


def defect_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of failed dies per wafer and bin."""
    return features.defect_clusters(read_table(spark, data_dir, "die_results"))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fail percentages for the four edge bands and nine inner blocks of each fail-bin map."""
    return densities.grid_densities(read_table(spark, data_dir, "die_results"))


def radon_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation across angles of each fail-bin map's Radon transform at 20 points."""
    maps = _load_fail_bin_maps(spark, data_dir).where(grids.is_measurable())
    return features.profile_rows(maps, "grid", WAFER_BIN_KEYS)


def region_geometry_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six shape features for the largest cluster in each fail-bin map, normalized by map size."""
    return _select_feature_columns(
        _load_fail_bin_maps(spark, data_dir), WAFER_BIN_KEYS, "grid", "shape"
    )


def grid_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 59 grid features used by the report's pattern model for each fail-bin map."""
    return _select_feature_columns(
        _load_fail_bin_maps(spark, data_dir), WAFER_BIN_KEYS, "grid"
    )


def disc_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the defect rate within the circular wafer area of each square map."""
    return densities.disc_defect_rates(read_table(spark, data_dir, "wafer_maps"))


def polar_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defect fractions for the five concentric discs and eight sectors of each square map."""
    return densities.polar_densities(read_table(spark, data_dir, "wafer_maps"))


def projection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each square map's projection mean and standard deviation at 20 angles to detect scratches and rings."""
    return features.profile_rows(
        _load_square_maps(spark, data_dir), "polar", ("map_id",)
    )


def region_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six shape features for the largest defect cluster in each square map."""
    return _select_feature_columns(
        _load_square_maps(spark, data_dir), ["map_id"], "polar", "shape"
    )


def polar_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 59 polar features used by the pattern ensemble for each square map."""
    return _select_feature_columns(
        _load_square_maps(spark, data_dir), ["map_id"], "polar"
    )
