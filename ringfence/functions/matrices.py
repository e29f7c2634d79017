"""Conversions between Arrow columns and NumPy matrices, and row-wise distance functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_ROWS = 512


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of at most ``SLICE_ROWS`` rows to limit the size of downstream matrices."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Null elements become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column. NaN becomes null."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to a single binary value to avoid per-element overhead in Spark."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (width * matrix.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), n_rows, buffers)


def unpack_rows(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Deserialize a non-empty column produced by :func:`pack_rows` into a read-only matrix."""
    row_bytes = len(column[0].as_py())
    fixed_width = column.cast(pa.binary(row_bytes))
    data = fixed_width.buffers()[1].slice(
        fixed_width.offset * row_bytes, len(fixed_width) * row_bytes
    )
    return np.frombuffer(data, dtype).reshape(len(fixed_width), -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between points (rows) and a small set of centroids (columns).

    Differences are computed directly, so identical points give identical results and ties are preserved.
    """
    return np.column_stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    )


def find_nearest_centroid(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and Euclidean distance. Ties resolve to the lowest index."""
    sq_distances = squared_distances(points, centroids)
    return sq_distances.argmin(axis=1).astype(np.int32), np.sqrt(
        sq_distances.min(axis=1)
    )


def sum_by_group(
    matrix: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum matrix rows by group ID, returning one row per group."""
    width = matrix.shape[1]
    flat_indices = group_ids.astype(np.intp)[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), matrix.ravel(), n_groups * width).reshape(
        n_groups, width
    )


def add_to_groups(sums: np.ndarray, group_ids: np.ndarray, matrix: np.ndarray) -> None:
    """Add each matrix row, in order, to its group's row of ``sums`` in place. ``sums`` must be contiguous."""
    width = matrix.shape[1]
    flat_indices = group_ids.astype(np.intp)[:, None] * width + np.arange(width)
    np.add.at(sums.reshape(-1), flat_indices.ravel(), matrix.ravel())
