"""Region definitions for defect density features.

Only arithmetic and comparisons are used, so the same definitions work on Spark columns and NumPy arrays.
"""

from __future__ import annotations

from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Values = TypeVar("Values", Column, np.ndarray)

BANDS = 5
DISCS = 5
DENSITY_NAMES = tuple(f"density_{number}" for number in range(13))


def grid_regions(
    row: Values, col: Values, n_rows: Values | int, n_cols: Values | int
) -> list[tuple[Values, Values]]:
    """Return (mask, area) for the top, right, bottom and left bands, then the nine inner blocks in row-major order.

    The last band of each axis includes the remainder. Bands span the full map, so corners are counted twice.
    """
    height = (n_rows - n_rows % BANDS) / BANDS
    width = (n_cols - n_cols % BANDS) / BANDS
    bottom = height * (BANDS - 1)
    right = width * (BANDS - 1)
    inner_bands = range(1, BANDS - 1)
    in_row_band = [
        (row >= height * band) & (row < height * (band + 1)) for band in inner_bands
    ]
    in_col_band = [
        (col >= width * band) & (col < width * (band + 1)) for band in inner_bands
    ]
    block_area = height * width
    return [
        (row < height, height * n_cols),
        (col >= right, (n_cols - right) * n_rows),
        (row >= bottom, (n_rows - bottom) * n_cols),
        (col < width, width * n_rows),
        *(
            (in_rows & in_cols, block_area)
            for in_rows in in_row_band
            for in_cols in in_col_band
        ),
    ]


def in_disc(row: Values, col: Values, side: Values | int) -> Values:
    """Return whether a cell of a square map lies on the wafer: within `side / 2 - 1` of `(side / 2, side / 2)`."""
    dx, dy = col * 2 - side, row * 2 - side
    return dx * dx + dy * dy <= (side - 2) * (side - 2)


def polar_regions(row: Values, col: Values, side: Values | int) -> list[Values]:
    """Return on-wafer masks for five concentric discs and eight 45-degree sectors starting at -180 degrees.

    Coordinates are doubled to keep all comparisons in integers, so cells on an axis or diagonal are assigned exactly.
    The ray at +180 degrees belongs to no sector, and the centre belongs to the fifth.
    """
    dx, dy = col * 2 - side, row * 2 - side
    squared_distance = dx * dx + dy * dy
    discs = [
        squared_distance * DISCS**2 < side * side * step**2
        for step in range(1, DISCS + 1)
    ]
    below, above = dy < 0, dy > 0
    sectors = [
        below & (dx < dy),
        (dx < 0) & (dx >= dy),
        (dx >= 0) & (dx < -dy),
        below & (dx >= -dy),
        ((dy >= 0) & (dx > dy)) | (squared_distance == 0),
        (dx > 0) & (dx <= dy),
        (dx <= 0) & (-dx < dy),
        above & (-dx >= dy),
    ]
    on_wafer = in_disc(row, col, side)
    return [on_wafer & region for region in discs + sectors]
