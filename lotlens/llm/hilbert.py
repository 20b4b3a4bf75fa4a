"""Locality-preserving sort keys for vectors, based on randomly shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 20
BITS_PER_AXIS = 3

# Grid width and maximum shift of the grid centre, in standard deviations of the projected vectors.
_GRID_WIDTH = 6.0
_MAX_SHIFT = 0.3


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = np.array(cells.T, np.uint8, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


@dataclass(frozen=True)
class HilbertCurve:
    """An affine map from unit vectors to an `AXES`-dimensional grid indexed by a Hilbert curve."""

    directions: np.ndarray
    origin: np.ndarray

    @classmethod
    def through(cls, sample: np.ndarray, rng: np.random.Generator) -> HilbertCurve:
        """Build a curve from a random projection, scaled so that `sample` fills the grid, then randomly shifted."""
        n_dims = sample.shape[1]
        directions = np.linalg.qr(rng.standard_normal((max(n_dims, AXES), AXES))).Q[
            :n_dims
        ]
        projected = sample @ directions
        centre = projected.mean(axis=0)
        std = np.maximum(projected.std(axis=0), 1e-9)
        centre += std * rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, AXES)
        scale = (1 << BITS_PER_AXIS) / (_GRID_WIDTH * std)
        return cls(directions * scale, (1 << BITS_PER_AXIS) / 2 - centre * scale)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        cells = np.clip(
            unit_vectors @ self.directions + self.origin, 0, (1 << BITS_PER_AXIS) - 1
        )
        return hilbert_index(cells, BITS_PER_AXIS)
