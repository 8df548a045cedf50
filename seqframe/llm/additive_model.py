"""An additive model with pairwise interactions (Lou et al., 2013), fitted on a bounded sample.

A row's log odds are a sum of lookup table entries: one table per feature, indexed by the feature's
bin, and one per selected feature pair. Cyclic boosting updates the tables round-robin, adding a
shallow tree over one table's bins at each step, so that feature order does not bias attribution.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from seqframe.llm.logistic import sigmoid

_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    n_cycles: int = 60
    learning_rate: float = 0.1
    n_bins: int = 128
    n_pairs: int = 6
    n_pair_bins: int = 16


class Term(NamedTuple):
    """A lookup table with one axis per feature, and the bin edges along each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[Term]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return sigmoid(
            self.intercept + sum(t.table.take(t.cells(rows)) for t in self.terms)
        )


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(rows), intercept)

    def init_terms(n_features: int, n_bins: int) -> list[Term]:
        edges = [_quantile_bin_edges(column, n_bins) for column in rows.T]
        return [
            Term(
                features,
                tuple(edges[f] for f in features),
                np.zeros([len(edges[f]) + 1 for f in features]),
            )
            for features in itertools.combinations(range(rows.shape[1]), n_features)
        ]

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        predicted = sigmoid(margins)
        neg_gradients, hessians = (
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        return _fit_shallow_tree(np.stack([neg_gradients, hessians]))

    def boost(terms: list[Term]) -> list[Term]:
        for term, cells in [
            (term, term.cells(rows)) for term in terms
        ] * config.n_cycles:
            update = config.learning_rate * fit_tree(term, cells)[1]
            term.table[...] += update
            margins[:] += update.take(cells)
        return terms

    main_effects = boost(init_terms(1, config.n_bins))
    interactions = init_terms(2, config.n_pair_bins)
    interactions.sort(key=lambda term: -fit_tree(term, term.cells(rows))[0])
    return AdditiveModel(
        intercept, main_effects + boost(interactions[: config.n_pairs])
    )


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed midway between adjacent values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.cumsum(counts) * n_bins // max(len(values), 1)
    ends_bin = np.diff(quantile_indices, prepend=0) > 0
    fills_bin = counts * n_bins >= len(values)
    edge_indices = np.flatnonzero(ends_bin[:-1] | fills_bin[1:])
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _fit_shallow_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin Newton step of the best depth-two tree.

    `hist` holds the negative gradient and Hessian sums per bin. For a feature pair, the tree splits
    on one feature and then splits each side on the other. The search over these trees is
    exhaustive, since neither split may help on its own.
    """
    if hist.ndim == 2:
        split = _compute_split_gains(hist).argmax()
        left = _compute_split_gains(hist[:, :split]).argmax()
        right = split + _compute_split_gains(hist[:, split:]).argmax()
        return _evaluate_leaves(
            hist,
            [np.s_[:left,], np.s_[left:split,], np.s_[split:right,], np.s_[right:,]],
        )
    gain, steps = _fit_interaction_tree(hist)
    transposed_gain, transposed_steps = _fit_interaction_tree(hist.swapaxes(1, 2))
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    prefix_sums = np.cumulative_sum(hist, axis=1, include_initial=True)
    left_gains = _compute_split_gains(prefix_sums)
    right_gains = _compute_split_gains(prefix_sums[:, -1:] - prefix_sums)
    split = (left_gains.max(axis=1) + right_gains.max(axis=1)).argmax()
    left = left_gains[split].argmax()
    right = right_gains[split].argmax()
    return _evaluate_leaves(
        hist,
        [
            np.s_[:split, :left],
            np.s_[:split, left:],
            np.s_[split:, :right],
            np.s_[split:, right:],
        ],
    )


def _compute_split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain from splitting the last axis before each bin and after the final bin."""
    prefix_sums = np.cumulative_sum(hist, axis=-1, include_initial=True)
    child_sums = prefix_sums, prefix_sums[..., -1:] - prefix_sums
    return sum(
        neg_gradient**2 / (hessian + _LEAF_L2_PENALTY)
        for neg_gradient, hessian in child_sums
    )


def _evaluate_leaves(
    hist: np.ndarray, leaves: list[tuple[slice, ...]]
) -> tuple[float, np.ndarray]:
    neg_gradients, hessians = hist
    steps = np.zeros(neg_gradients.shape)
    for leaf in leaves:
        steps[leaf] = neg_gradients[leaf].sum() / (
            hessians[leaf].sum() + _LEAF_L2_PENALTY
        )
    return float((steps * neg_gradients).sum()), steps
