"""Conversions between NumPy arrays and Arrow list columns, without per-element Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list of doubles per row."""
    n_rows, width = matrix.shape
    return to_list_array(
        matrix.astype(np.float64, copy=False).ravel(), np.full(n_rows, width)
    )


def to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with `width` columns."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def extend(
    record_batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with `columns` appended."""
    for name, values in columns.items():
        record_batch = record_batch.append_column(name, pa.array(values))
    return record_batch


def as_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a table to a single record batch, even if it is empty."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
