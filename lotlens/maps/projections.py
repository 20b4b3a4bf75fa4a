"""Radon projections, vectorized over a batch of equally sized maps.

Marked cells are sparse, so only they are processed rather than the whole grid. The summation order is fixed per
map, so a map's results do not depend on how maps are batched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lotlens.maps.shapes import Cells

PROFILE_POINTS = 20
POLAR_ANGLES = tuple(range(0, 180, 9))
POLAR_SAMPLES = 50

# The weight of a marked cell in a bin map's profile, and the divisor applied to the final profile.
CELL_WEIGHT, PROFILE_SCALE = 2 / 255, 100

_MIN_SPLINE_POINTS = 4


def resample(values: np.ndarray, n_points: int) -> np.ndarray:
    """Evaluate each column's not-a-knot cubic spline at `n_points` evenly spaced points, including the endpoints."""
    n = len(values)
    # On a uniform grid, the not-a-knot condition directly gives the curvature at the second and second-to-last knots.
    curvature = np.zeros_like(values)
    curvature[1:-1] = values[:-2] - 2 * values[1:-1] + values[2:]
    upper_diag = np.zeros(n)
    for i in range(2, n - 2):
        upper_diag[i] = 1 / (4 - upper_diag[i - 1])
        curvature[i] = (6 * curvature[i] - curvature[i - 1]) * upper_diag[i]
    for i in range(n - 3, 1, -1):
        curvature[i] -= upper_diag[i] * curvature[i + 1]
    curvature[0], curvature[-1] = (
        2 * curvature[1] - curvature[2],
        2 * curvature[-2] - curvature[-3],
    )

    positions = np.linspace(0, n - 1, n_points)
    left = np.minimum(positions.astype(int), n - 2)
    right_weight = (positions - left)[:, None]
    left_weight = 1 - right_weight
    cubic_term = (left_weight**3 - left_weight) * curvature[left] + (
        right_weight**3 - right_weight
    ) * curvature[left + 1]
    return left_weight * values[left] + right_weight * values[left + 1] + cubic_term / 6


def _project(
    cells: Cells, side: int, centre: float, degrees: np.ndarray, clip: bool
) -> Iterator[np.ndarray]:
    """Rotate the maps by each angle with bilinear interpolation and yield the column sums, shaped (side, n_maps).

    Each cell contributes to the 3 x 3 samples around its rotated position. With `clip`, a sample outside
    the map is 0 instead of being interpolated with the zero padding.
    """
    unique_positions, inverse = np.unique(
        cells.row * side + cells.col, return_inverse=True
    )
    row, col = (index - centre for index in np.divmod(unique_positions, side))
    offsets = np.arange(-1, 2)
    padding = side // 2 + 3
    for angle in np.radians(degrees):
        cos, sin = (
            0.0 if abs(value) < 1e-12 else value
            for value in (np.cos(angle), np.sin(angle))
        )
        sample_row = np.rint(row * cos - col * sin + centre) + offsets[:, None, None]
        sample_col = np.rint(row * sin + col * cos + centre) + offsets[:, None]
        source_row = (sample_row - centre) * cos + (sample_col - centre) * sin
        source_col = (sample_col - centre) * cos - (sample_row - centre) * sin
        weight = np.maximum(1 - abs(source_row - row), 0) * np.maximum(
            1 - abs(source_col - col), 0
        )
        weight *= (sample_row >= 0) & (sample_row < side)
        if clip:
            weight *= np.maximum(abs(source_row), abs(source_col)) <= centre

        n_bins = (side + 2 * padding) * cells.n_maps
        bin_index = (sample_col[1].astype(np.int64) + padding)[
            inverse
        ] * cells.n_maps + cells.owner
        sums = np.zeros((side, cells.n_maps))
        for offset, col_weight in zip(offsets, weight[0] + weight[1] + weight[2]):
            sums += np.bincount(bin_index, col_weight[inverse], n_bins).reshape(
                -1, cells.n_maps
            )[padding - offset :][:side]
        yield sums


def _mean_and_std(
    arrays: Iterator[np.ndarray] | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the element-wise mean and population std of `arrays` in one pass (Welford's algorithm)."""
    mean, sum_sq_dev, count = 0.0, 0.0, 0
    for count, values in enumerate(arrays, 1):
        deviation = values - mean
        mean = mean + deviation / count
        sum_sq_dev = sum_sq_dev + deviation * (values - mean)
    return mean, np.sqrt(sum_sq_dev / count)


def position_profiles(cells: Cells, n_rows: int, n_cols: int) -> np.ndarray:
    """Project each map's central square and return the mean, then the std, across angles at 20 positions."""
    side = min(n_rows, n_cols)
    n_angles = max(n_rows, n_cols)
    row = cells.row - (n_rows - side + 1) // 2
    col = cells.col - (n_cols - side + 1) // 2
    in_bounds = (np.minimum(row, col) >= 0) & (np.maximum(row, col) < side)
    cropped = Cells(
        cells.n_maps, cells.owner[in_bounds], row[in_bounds], col[in_bounds]
    )
    degrees = -np.linspace(0, 180, n_angles, endpoint=False)
    profiles = _mean_and_std(_project(cropped, side, side // 2, degrees, clip=False))
    return np.vstack([resample(profile, PROFILE_POINTS) for profile in profiles]).T * (
        CELL_WEIGHT / PROFILE_SCALE
    )


def angle_profiles(cells: Cells, side: int) -> np.ndarray:
    """Project each square map at 20 angles and return the per-angle means, followed by the per-angle stds."""
    if side < _MIN_SPLINE_POINTS:
        return np.zeros((cells.n_maps, 2 * len(POLAR_ANGLES)))
    projections = np.hstack(
        list(_project(cells, side, (side - 1) / 2, np.array(POLAR_ANGLES), clip=True))
    )
    return (
        np.concatenate(_mean_and_std(resample(projections, POLAR_SAMPLES)))
        .reshape(-1, cells.n_maps)
        .T
    )
