"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqframe.llm.texts import find_sorted

_L1_PENALTY = 0.25
_N_STEPS = 500


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: the `rows`, `columns` and `values` of its non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    @classmethod
    def of_lists(cls, columns: pa.ListArray, n_columns: int) -> SparseRows:
        """Build a multi-hot matrix from each row's list of column indices."""
        row_indices = pc.list_parent_indices(columns).to_numpy()
        column_indices = columns.flatten().to_numpy()
        return cls(
            row_indices,
            column_indices,
            np.ones(len(row_indices)),
            len(columns),
            n_columns,
        )

    def select_columns(self, sorted_columns: np.ndarray) -> SparseRows:
        selected, columns = find_sorted(sorted_columns, self.columns)
        return SparseRows(
            self.rows[selected],
            columns,
            self.values[selected],
            self.n_rows,
            len(sorted_columns),
        )

    def with_dense(self, dense: np.ndarray) -> SparseRows:
        """Append the columns of `dense` and a column of ones for the intercept."""
        dense = np.column_stack([dense, np.ones(self.n_rows)])
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            np.append(self.rows, rows),
            np.append(self.columns, self.n_columns + columns),
            np.append(self.values, dense),
            self.n_rows,
            self.n_columns + dense.shape[1],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.n_columns
        )


def fit_logistic(
    inputs: SparseRows, targets: np.ndarray, is_used: np.ndarray
) -> np.ndarray:
    """Fit L1-regularised weights on non-negative inputs by accelerated proximal gradient descent.

    The last column is the intercept. One negative pseudo-observation with no features is added,
    so that an empty training set yields a low probability.
    """
    is_intercept = np.arange(inputs.n_columns) == inputs.n_columns - 1
    row_sums = inputs.dot(np.ones(inputs.n_columns)) * is_used
    step_sizes = 4 / (inputs.column_sums(row_sums) + 1)
    weights = lookahead = np.zeros(inputs.n_columns)
    for step in range(_N_STEPS):
        residuals = (sigmoid(inputs.dot(lookahead)) - targets) * is_used
        updated = lookahead - step_sizes * (
            inputs.column_sums(residuals) + is_intercept * sigmoid(lookahead)
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _L1_PENALTY, 0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return weights
