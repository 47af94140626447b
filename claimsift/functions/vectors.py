"""Vectorized conversion of ``array<double>`` columns between Arrow and NumPy."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a 2-D array with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take ``indices`` known to be valid, skipping a bounds check that costs more than the lookup."""
    return values.take(indices, mode="wrap")
