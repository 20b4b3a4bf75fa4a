"""Connected components (clusters) of marked cells and their shape descriptors, vectorized over a batch of maps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHAPE_NAMES = (
    "area",
    "perimeter",
    "major_axis",
    "minor_axis",
    "eccentricity",
    "solidity",
)

EDGE_OFFSETS = ((0, 1), (1, 0), (0, -1), (-1, 0))
CORNER_OFFSETS = ((1, -1), (1, 1), (-1, -1), (-1, 1))

# A border cell's perimeter contribution by neighborhood code: 1, plus 2 per orthogonal and 10 per diagonal border cell.
PERIMETER_WEIGHTS = {
    (5, 7, 15, 17, 25, 27): 1.0,
    (21, 33): np.sqrt(2),
    (13, 23): (1 + np.sqrt(2)) / 2,
}

_COLUMN_BITS = 34


class Cells:
    """Sparse coordinates of the marked cells in `n_maps` maps, sorted by map index (`owner`), `row` and `col`."""

    def __init__(
        self, n_maps: int, owner: np.ndarray, row: np.ndarray, col: np.ndarray
    ):
        self.n_maps = n_maps
        self.owner, self.row, self.col = (
            np.asarray(values, np.int64) for values in (owner, row, col)
        )
        # Assign batch-wide row numbers that are consecutive only for adjacent rows of the same map.
        row_deltas = np.where(
            np.diff(self.owner) > 0, 2, np.minimum(np.diff(self.row), 2)
        )
        self.line = np.concatenate([[0], np.cumsum(row_deltas)])[: len(self.owner)]
        self._keys = (self.line << _COLUMN_BITS) + self.col

    @classmethod
    def from_marked(cls, marked: pa.ListArray) -> Cells:
        """Build from one sorted list of (row, col) pairs per map."""
        map_index = np.repeat(
            np.arange(len(marked)), pc.list_value_length(marked).to_numpy()
        )
        return cls(len(marked), map_index, *marked.flatten().flatten())

    @classmethod
    def from_dense(cls, cells: pa.ListArray, n_cols: int) -> Cells:
        """Build from one dense row-major list per map, where 1 indicates a marked cell."""
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(cells).to_numpy())]
        )
        marked_indices = np.flatnonzero(cells.flatten().fill_null(0).to_numpy() == 1)
        map_index = np.searchsorted(offsets, marked_indices, side="right") - 1
        return cls(
            len(cells),
            map_index,
            *np.divmod(marked_indices - offsets[map_index], max(n_cols, 1)),
        )

    def __len__(self) -> int:
        return len(self.owner)

    def where(self, mask: np.ndarray) -> Cells:
        return Cells(self.n_maps, self.owner[mask], self.row[mask], self.col[mask])

    def neighbor(self, offset: tuple[int, int]) -> np.ndarray:
        """Return the index of each cell's marked neighbor at `offset`, or -1 if there is none."""
        neighbor_keys = self._keys + (offset[0] << _COLUMN_BITS) + offset[1]
        indices = np.minimum(np.searchsorted(self._keys, neighbor_keys), len(self) - 1)
        return np.where(self._keys[indices] == neighbor_keys, indices, -1)

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum `values` over each map's cells, or count the cells if `values` is None."""
        return np.bincount(self.owner, values, self.n_maps).astype(float)


def cluster_roots(cells: Cells, corners: bool) -> np.ndarray:
    """Label each cell with the index of its cluster's first cell, using 8-connectivity if `corners`, else 4."""
    neighbors = [
        cells.neighbor(offset)
        for offset in EDGE_OFFSETS[:2] + (CORNER_OFFSETS[:2] if corners else ())
    ]
    src = np.concatenate([np.flatnonzero(indices >= 0) for indices in neighbors])
    dst = np.concatenate([indices[indices >= 0] for indices in neighbors])
    root = np.arange(len(cells))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def list_clusters(cells: Cells) -> pa.ListArray:
    """List each map's 4-connected clusters with their first cell, area and bounding box size."""
    roots, labels, area = np.unique(
        cluster_roots(cells, corners=False), return_inverse=True, return_counts=True
    )
    left = cells.col[roots]
    right = cells.col[roots]
    bottom = cells.row[roots]
    np.minimum.at(left, labels, cells.col)
    np.maximum.at(right, labels, cells.col)
    np.maximum.at(bottom, labels, cells.row)
    top = cells.row[roots]
    first_col = cells.col[roots]
    columns = {
        "row": top,
        "col": first_col,
        "area": area,
        "width": right - left + 1,
        "height": bottom - top + 1,
    }
    offsets = np.searchsorted(cells.owner[roots], np.arange(cells.n_maps + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns))
    )


def _largest_clusters(cells: Cells, corners: bool) -> Cells:
    """Return each map's largest cluster, breaking ties by the earliest first cell."""
    root = cluster_roots(cells, corners)
    score = np.bincount(root, minlength=len(cells))[root] * len(cells) - root
    max_score = np.zeros(cells.n_maps, np.int64)
    np.maximum.at(max_score, cells.owner, score)
    return cells.where(score == max_score[cells.owner])


def _perimeter(cluster: Cells) -> np.ndarray:
    border = cluster.where(
        np.any([cluster.neighbor(offset) < 0 for offset in EDGE_OFFSETS], axis=0)
    )
    n_orthogonal, n_diagonal = (
        sum(border.neighbor(o) >= 0 for o in offsets)
        for offsets in (EDGE_OFFSETS, CORNER_OFFSETS)
    )
    code = 1 + 2 * n_orthogonal + 10 * n_diagonal
    return sum(
        border.total(np.isin(code, codes)) * length
        for codes, length in PERIMETER_WEIGHTS.items()
    )


def _ellipse(cluster: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the major axis, minor axis and eccentricity. Integer moments keep results exact for lines and discs."""
    n = cluster.total()
    first_index = np.searchsorted(cluster.owner, cluster.owner)
    row = cluster.row - cluster.row[first_index]
    col = cluster.col - cluster.col[first_index]
    row_sum = cluster.total(row)
    col_sum = cluster.total(col)
    row_moment = n * cluster.total(row * row) - row_sum**2
    col_moment = n * cluster.total(col * col) - col_sum**2
    cross_moment = n * cluster.total(row * col) - row_sum * col_sum
    eigengap = np.hypot(row_moment - col_moment, 2 * cross_moment)
    major_eigval = (row_moment + col_moment + eigengap) / 2
    divisor = np.where(major_eigval > 0, major_eigval, 1)
    minor_eigval = np.maximum(row_moment * col_moment - cross_moment**2, 0) / divisor
    scale = 4 / np.maximum(n, 1)
    return (
        scale * np.sqrt(major_eigval),
        scale * np.sqrt(minor_eigval),
        np.sqrt(np.minimum(eigengap / divisor, 1)),
    )


def _hull_edge(map_index: np.ndarray, first_col: np.ndarray) -> np.ndarray:
    """For each row of a cluster, return the first column inside the convex hull of the cluster's cell edge midpoints."""
    # Use a half-row grid: each row has one entry for its left edge, between entries for its top and bottom boundaries.
    row_pos = (
        2 * np.arange(len(map_index))
        + np.concatenate([[0], np.cumsum(np.diff(map_index) > 0)])
        + 1
    )
    min_col = np.full(row_pos[-1] + 2, np.inf)
    map_ids = np.zeros(row_pos[-1] + 2, np.int64)
    for offset, midpoint in ((-1, first_col), (0, first_col - 0.5), (1, first_col)):
        min_col[row_pos + offset], map_ids[row_pos + offset] = (
            np.minimum(min_col[row_pos + offset], midpoint),
            map_index,
        )
    hull = np.arange(len(min_col))
    while True:
        prev, curr, nxt = hull[:-2], hull[1:-1], hull[2:]
        non_convex = (min_col[curr] - min_col[prev]) * (nxt - prev) >= (
            min_col[nxt] - min_col[prev]
        ) * (curr - prev)
        non_convex &= map_ids[prev] == map_ids[nxt]
        if not non_convex.any():
            return np.ceil(np.interp(row_pos, hull, min_col[hull]) - 1e-9)
        hull = np.delete(hull, 1 + np.flatnonzero(non_convex))


def _hull_area(cluster: Cells) -> np.ndarray:
    row_starts = np.flatnonzero(np.diff(cluster.line, prepend=-1))
    row_ends = np.append(row_starts[1:], len(cluster)) - 1
    map_index = cluster.owner[row_starts]
    widths = (
        -_hull_edge(map_index, -cluster.col[row_ends])
        - _hull_edge(map_index, cluster.col[row_starts])
        + 1
    )
    return np.bincount(map_index, widths, cluster.n_maps)


def measure_largest_cluster(cells: Cells, corners: bool) -> np.ndarray:
    """Compute the `SHAPE_NAMES` features of each map's largest cluster; zeros for a map with no marked cells."""
    if not len(cells):
        return np.zeros((cells.n_maps, len(SHAPE_NAMES)))
    cluster = _largest_clusters(cells, corners)
    area = cluster.total()
    return np.column_stack(
        [
            area,
            _perimeter(cluster),
            *_ellipse(cluster),
            area / np.maximum(_hull_area(cluster), 1),
        ]
    )
