"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features (Lou et
al., "Accurate Intelligible Models with Pairwise Interactions", 2013). Tables are trained by cyclic
gradient boosting: each in turn is updated with a shallow tree fitted to the model's residuals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `damping` is an L2 penalty that shrinks low-weight leaves."""

    bins: int = 32
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 25
    depth: int = 2
    learning_rate: float = 0.1
    damping: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin `edges` per feature and a log-odds table per term (feature indices)."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions with the highest gain on the residuals.

    With no training rows, every probability is 0.5. With one class, all are close to that label.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel([], intercept, {})
    edges = [_compute_bin_edges(values, config.bins) for values in features.T]
    bins = _bin_features(features, edges)
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def fit_term(term: Term) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit one tree and return its value per cell, each row's cell index and its gain."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _sigmoid(log_odds)
        gradient, hessian = (
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        tree = _fit_tree(gradient, hessian, config.depth, config.damping)
        return tree, cells, float((tree * gradient).sum())

    def boost(terms: Sequence[Term], cycles: int) -> None:
        for term in [*terms] * cycles:
            tree, cells, _ = fit_term(term)
            tables[term] = tables.get(term, 0) + config.learning_rate * tree
            log_odds[:] += config.learning_rate * tree.ravel()[cells]

    boost([(feature,) for feature in range(len(edges))], config.cycles)
    pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda term: -fit_term(term)[2]
    )
    boost(pairs[: config.pairs], config.pair_cycles)
    return AdditiveModel(edges, intercept, tables)


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, l2_reg: float
) -> np.ndarray:
    """Fit a greedy tree over a grid of bins and return the Newton step for each cell."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + l2_reg)
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(dim for dim in range(gradient.ndim) if dim != axis)
        left_grad, left_hess = (
            values.sum(other_axes).cumsum()[:-1] for values in (gradient, hessian)
        )
        gains = left_grad**2 / (left_hess + l2_reg) + (grad_sum - left_grad) ** 2 / (
            hess_sum - left_hess + l2_reg
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, grad_sum / (hess_sum + l2_reg))
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1, l2_reg) for child in children], best_split[1]
    )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile and equal-width edges, half of each, so sparse tails also get bins."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
