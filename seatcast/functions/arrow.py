"""Conversions between Arrow list columns and NumPy matrices, for use on executors."""

import numpy as np
import pyarrow as pa


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    return (
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ).flatten()


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list; null elements become NaN."""
    return _flatten_lists(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def null_mask(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a mask of null elements, to distinguish them from real NaNs in ``to_matrix``."""
    return (
        _flatten_lists(lists)
        .is_null()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert a matrix to one list per row, with nulls where ``mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    elements = pa.array(matrix.ravel(), mask=None if mask is None else mask.ravel())
    return pa.ListArray.from_arrays(offsets, elements)
