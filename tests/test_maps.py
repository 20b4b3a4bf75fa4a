import numpy as np
import pytest

from lotlens.maps import densities, features
from lotlens.maps.features import FEATURE_NAMES
from lotlens.maps.regions import DENSITY_NAMES
from lotlens.maps.shapes import SHAPE_NAMES
from lotlens.queries import maps as queries
from lotlens.queries.maps_sql import WAFER_MAP
from lotlens.schemas import INPUT_TABLES, WAFER_BIN_KEYS
from lotlens.session import create_local_dataframe
from tests import maps_by_hand
from tests.support import (
    as_dicts,
    assert_same_rows,
    make_dies,
    query_duckdb,
    read_table_rows,
    values,
)


def make_square_maps(spark, *grids):
    rows = [
        (map_id, None, len(grid), np.ravel(grid).astype(int).tolist())
        for map_id, grid in enumerate(grids)
    ]
    return create_local_dataframe(spark, rows, INPUT_TABLES["wafer_maps"])


def make_dies_from_grids(spark, *grids):
    """Create one wafer per grid, with defective cells in bin 5 and coordinates shifted to start below zero."""
    cells = (
        (wafer, row, col, defect)
        for wafer, grid in enumerate(grids)
        for (row, col), defect in np.ndenumerate(grid)
    )
    return make_dies(
        spark,
        *(
            {"wafer": w, "y": r - 3, "x": c - 2, "sbin": 5 * int(defect)}
            for w, r, c, defect in cells
        ),
    )


def columns(rows, *names):
    return [{name: row[name] for name in names} for row in rows]


def unpivot_profiles(rows, keys, step_column, steps):
    return [
        {key: row[key] for key in keys}
        | {
            step_column: step,
            "radon_mean": row[f"radon_mean_{i}"],
            "radon_std": row[f"radon_std_{i}"],
        }
        for row in rows
        if row["area"] is not None
        for i, step in enumerate(steps)
    ]


def test_grid_queries_match_reference_implementation(spark, small_dir):
    expected = []
    for row in query_duckdb(small_dir, f"SELECT * FROM ({WAFER_MAP}) WHERE sbin != 0"):
        grid = (
            (np.array(list(row["cells"])) == "2")
            .reshape(row["n_rows"], row["n_cols"])
            .astype(float)
        )
        grid_features = dict(
            zip(FEATURE_NAMES, maps_by_hand.compute_grid_features(grid), strict=True)
        )
        expected.append({key: row[key] for key in WAFER_BIN_KEYS} | grid_features)
    assert_same_rows(queries.grid_feature_vector(spark, small_dir), expected, 1e-6)
    shapes = columns(expected, *WAFER_BIN_KEYS, *SHAPE_NAMES)
    assert_same_rows(queries.region_geometry_normalized(spark, small_dir), shapes, 1e-6)
    profiles = unpivot_profiles(expected, WAFER_BIN_KEYS, "point", range(20))
    assert_same_rows(queries.radon_profiles(spark, small_dir), profiles, 1e-12)


def test_polar_queries_match_reference_implementation(spark, small_dir):
    expected = []
    for row in read_table_rows(small_dir, "wafer_maps"):
        grid = np.array(row["cells"], float).reshape(row["side"], row["side"])
        expected.append(
            {
                "map_id": row["map_id"],
                **dict(zip(FEATURE_NAMES, maps_by_hand.compute_polar_features(grid))),
            }
        )
    assert_same_rows(queries.polar_feature_vector(spark, small_dir), expected, 1e-6)
    assert_same_rows(
        queries.region_geometry(spark, small_dir),
        columns(expected, "map_id", *SHAPE_NAMES),
        1e-6,
    )
    profiles = unpivot_profiles(expected, ["map_id"], "angle", range(0, 180, 9))
    assert_same_rows(queries.projection_features(spark, small_dir), profiles)


def test_polar_features_handle_small_empty_and_full_maps(spark):
    rng = np.random.default_rng(3)
    grids = [
        rng.random((side, side)) < rate
        for side in (1, 2, 3, 4, 5, 10, 11)
        for rate in (0, 0.3, 0.6, 1)
    ]
    maps = make_square_maps(spark, *grids)
    expected = [
        maps_by_hand.compute_polar_features(grid.astype(float)) for grid in grids
    ]
    actual = [
        vector
        for _, vector in values(
            features.with_features(maps, "polar"), "map_id", "features"
        )
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    aggregated_densities = [
        row[1:]
        for row in values(densities.polar_densities(maps), "map_id", *DENSITY_NAMES)
    ]
    np.testing.assert_allclose(
        aggregated_densities, np.array(expected)[:, :13], atol=1e-12
    )


def test_solid_square_has_expected_shape_features(spark):
    [row] = as_dicts(
        features.with_features(
            make_square_maps(spark, np.pad(np.ones((3, 3)), 2)), "polar"
        )
    )
    assert row["features"][-6:] == pytest.approx(
        [9, 8, 3.26599, 3.26599, 0, 1], abs=1e-5
    )


def test_corner_cell_counts_in_both_edge_regions(spark):
    corner = np.pad([[1]], (0, 4))
    assert values(
        densities.grid_densities(make_dies_from_grids(spark, corner)), *DENSITY_NAMES
    ) == [(20, 0, 0, 20, *[0] * 9)]


def test_standard_wafer_disc_has_1961_cells(spark):
    rates = densities.disc_defect_rates(make_square_maps(spark, np.ones((52, 52))))
    assert values(rates, "disc_cells", "outside_defects", "defect_rate") == [
        (1961, 743, 1.0)
    ]


def test_defect_clusters_use_4_connectivity(spark):
    rows = ["111110", "000010", "111010", "100010", "111110", "000001"]
    clusters = features.defect_clusters(
        make_dies_from_grids(spark, [list(map(int, row)) for row in rows])
    )
    actual = values(
        clusters, "size_rank", "first_y", "first_x", "area", "width", "height"
    )
    assert actual == [(1, -3, -2, 17, 5, 5), (2, 2, 3, 1, 1, 1)]


def test_features_are_independent_of_other_maps_in_batch(spark):
    rng = np.random.default_rng(5)
    maps = make_square_maps(spark, *(rng.random((20, 20)) < 0.2 for _ in range(12)))
    single_partition, multi_partition = (
        features.with_features(maps.repartition(n), "polar") for n in (1, 7)
    )
    assert values(single_partition, "map_id", "features") == values(
        multi_partition, "map_id", "features"
    )
