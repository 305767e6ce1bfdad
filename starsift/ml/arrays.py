"""Convert vector columns between Arrow and NumPy without creating a Python object per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def inverse_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's inverse L2 norm. Zero vectors get 0, so their cosine similarity is 0."""
    norms = np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))
    return np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors * inverse_lengths(vectors)
