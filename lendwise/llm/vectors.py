"""Vectors as rows of one matrix, straight from an Arrow column of lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix in double precision) for each length of usable vector.

    Vectors that are null or empty, or hold null or non-finite components,
    are left out.
    """
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    found = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = values[(ends[rows] - length)[:, None] + np.arange(length)]
        usable = np.isfinite(matrix).all(axis=1)  # nulls arrive as NaN
        found.append((rows[usable], matrix[usable]))
    return found


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row as bytes (little-endian doubles)."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix, "<f8")], pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The matrix whose rows :func:`packed` wrote; all of one length."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)
