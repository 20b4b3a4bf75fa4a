"""Cell-by-cell reference implementations of the wafer map features, used to validate the batched code."""

from __future__ import annotations

import math
from itertools import product

import numpy as np

EDGE_OFFSETS = ((0, 1), (1, 0), (0, -1), (-1, 0))
CORNER_OFFSETS = ((1, 1), (1, -1), (-1, 1), (-1, -1))


def interpolate_spline(samples: np.ndarray, num_points: int) -> np.ndarray:
    """Resample to `num_points` evenly spaced points with a not-a-knot cubic spline.

    The spline is a sum of cubic B-splines with a continuous third derivative at the first and last interior knots.
    """
    n = len(samples)

    def evaluate_basis(positions):
        distance = np.abs(np.subtract.outer(positions, np.arange(-1, n + 1)))
        return np.maximum(2 - distance, 0) ** 3 - 4 * np.maximum(1 - distance, 0) ** 3

    constraints = np.zeros((2, n + 2))
    constraints[0, :5] = constraints[1, -5:] = (1, -4, 6, -4, 1)
    weights = np.linalg.solve(
        np.vstack([evaluate_basis(np.arange(n)), constraints]), [*samples, 0, 0]
    )
    return evaluate_basis(np.linspace(0, n - 1, num_points)) @ weights


def interpolate_bilinear(
    grid: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    margin = len(grid) + 2
    padded = np.pad(grid, margin)
    top = np.floor(rows).astype(int)
    left = np.floor(cols).astype(int)
    return sum(
        padded[row + margin, col + margin]
        * (1 - abs(rows - row))
        * (1 - abs(cols - col))
        for row, col in product((top, top + 1), (left, left + 1))
    )


def compute_grid_profiles(grid: np.ndarray) -> list[float]:
    n = min(grid.shape)
    top, left = (math.ceil((size - n) / 2) for size in grid.shape)
    square = grid[top : top + n, left : left + n] * (2 / 255)
    center = n // 2
    y, x = np.indices((n, n)) - center
    sinogram = [
        interpolate_bilinear(
            square,
            center + y * math.cos(a) - x * math.sin(a),
            center + x * math.cos(a) + y * math.sin(a),
        ).sum(axis=0)
        for a in np.linspace(0, math.pi, max(grid.shape), endpoint=False)
    ]
    return [
        *interpolate_spline(np.mean(sinogram, axis=0), 20) / 100,
        *interpolate_spline(np.std(sinogram, axis=0), 20) / 100,
    ]


def compute_polar_profiles(grid: np.ndarray) -> list[float]:
    n = len(grid)
    if n < 4:
        return [0.0] * 40
    center, projections = (n - 1) / 2, []
    y, x = np.indices((n, n)) - center
    for angle in range(0, 180, 9):
        cos, sin = (
            (0, 1)
            if angle == 90
            else (math.cos(math.radians(angle)), math.sin(math.radians(angle)))
        )
        rows = center + y * cos + x * sin
        cols = center - y * sin + x * cos
        in_bounds = (rows >= 0) & (rows <= n - 1) & (cols >= 0) & (cols <= n - 1)
        projections.append(
            interpolate_spline(
                (interpolate_bilinear(grid, rows, cols) * in_bounds).sum(axis=0), 50
            )
        )
    return [*np.mean(projections, axis=1), *np.std(projections, axis=1)]


def find_largest_cluster(
    grid: np.ndarray, neighbor_offsets: tuple
) -> set[tuple[int, int]]:
    unvisited = set(map(tuple, np.argwhere(grid).tolist()))
    largest = set()
    for start in sorted(unvisited):
        cluster, stack = set(), [start]
        while stack:
            cell = stack.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                cluster.add(cell)
                stack += [(cell[0] + dy, cell[1] + dx) for dy, dx in neighbor_offsets]
        largest = max(largest, cluster, key=len)
    return largest


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def count_cells_in_hull(cluster: set, shape: tuple[int, int]) -> int:
    midpoints, hull = (
        sorted(
            {
                (2 * row + dy, 2 * col + dx)
                for row, col in cluster
                for dy, dx in EDGE_OFFSETS
            }
        ),
        [],
    )
    for points in (midpoints, midpoints[::-1]):
        chain = []
        for point in points:
            while len(chain) > 1 and _cross_product(*chain[-2:], point) <= 0:
                chain.pop()
            chain.append(point)
        hull += chain[:-1]
    centers = 2 * np.indices(shape)
    return np.all(
        [_cross_product(a, b, centers) >= 0 for a, b in zip(hull, hull[1:] + hull[:1])],
        axis=0,
    ).sum()


def compute_shape_features(grid: np.ndarray, neighbor_offsets: tuple) -> list[float]:
    cluster = find_largest_cluster(grid, neighbor_offsets)
    if not cluster:
        return [0.0] * 6

    def count_neighbors(cell, cells, offsets):
        return sum((cell[0] + dy, cell[1] + dx) in cells for dy, dx in offsets)

    border = {
        cell for cell in cluster if count_neighbors(cell, cluster, EDGE_OFFSETS) < 4
    }
    perimeter_weights = dict.fromkeys((5, 7, 15, 17, 25, 27), 1) | dict.fromkeys(
        (21, 33), 2**0.5
    )
    perimeter_weights |= dict.fromkeys((13, 23), (1 + 2**0.5) / 2)
    codes = [
        1
        + 2 * count_neighbors(cell, border, EDGE_OFFSETS)
        + 10 * count_neighbors(cell, border, CORNER_OFFSETS)
        for cell in border
    ]
    min_eigval, max_eigval = np.maximum(
        np.linalg.eigvalsh(np.cov(np.array(list(cluster)).T, bias=True)), 0
    )
    ellipse = [
        4 * max_eigval**0.5,
        4 * min_eigval**0.5,
        (1 - min_eigval / max_eigval) ** 0.5 if max_eigval else 0.0,
    ]
    perimeter = float(sum(perimeter_weights.get(code, 0) for code in codes))
    return [
        float(len(cluster)),
        perimeter,
        *ellipse,
        len(cluster) / count_cells_in_hull(cluster, grid.shape),
    ]


def compute_grid_features(grid: np.ndarray) -> list[float | None]:
    if min(grid.shape) < 5:
        return [None] * 59
    rows, cols = (
        [slice(i * (n // 5), (i + 1) * (n // 5) if i < 4 else n) for i in range(5)]
        for n in grid.shape
    )
    regions = [grid[rows[0]], grid[:, cols[4]], grid[rows[4]], grid[:, cols[0]]]
    regions += [grid[block] for block in product(rows[1:4], cols[1:4])]
    diagonal = math.hypot(*grid.shape)
    shape_features = np.divide(
        compute_shape_features(grid, EDGE_OFFSETS),
        [grid.size, diagonal, diagonal, diagonal, 1, 1],
    )
    return [
        *(100 * region.mean() for region in regions),
        *compute_grid_profiles(grid),
        *shape_features,
    ]


def compute_polar_features(grid: np.ndarray) -> list[float]:
    radius = len(grid) / 2
    y, x = np.indices(grid.shape) - radius
    squared_distance = x * x + y * y
    angle = np.round(np.degrees(np.arctan2(y, x)), 9)
    regions = [25 * squared_distance < (radius * step) ** 2 for step in range(1, 6)]
    regions += [
        (angle >= start) & (angle < start + 45) for start in range(-180, 180, 45)
    ]
    region_cells = [
        grid[region & (squared_distance <= (radius - 1) ** 2)] for region in regions
    ]
    densities = [cells.mean() if len(cells) else 0.0 for cells in region_cells]
    return [
        *densities,
        *compute_polar_profiles(grid),
        *compute_shape_features(grid, EDGE_OFFSETS + CORNER_OFFSETS),
    ]
