"""Conversions between numeric Arrow list arrays and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Every list must have `width` elements."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_vectors(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert a matrix to a list array with one list per row, or null where `null_mask` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if null_mask is None else pa.array(null_mask)
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins (classes x rows) to probabilities. Summation order is the same regardless of row count."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / reduce(np.add, exp_margins)
