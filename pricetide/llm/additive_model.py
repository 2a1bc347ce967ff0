"""A generalised additive model with pairwise interactions (Lou et al., KDD 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. Cyclic
boosting updates each table in turn with a shallow tree fitted to the gradient histograms.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

_L2_REGULARISATION = 1.0


class Term(NamedTuple):
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters: boosting rounds, learning rate, bin counts and number of interaction terms."""

    cycles: int = 80
    learning_rate: float = 0.1
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. With no samples, predict 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)

    def init_terms(n_features: int, n_bins: int) -> list[Term]:
        edges = [_bin_edges(column, n_bins) for column in samples.T]
        return [
            Term(
                features,
                tuple(edges[i] for i in features),
                np.zeros([len(edges[i]) + 1 for i in features]),
            )
            for features in combinations(range(samples.shape[1]), n_features)
        ]

    def boost(terms: list[Term]) -> None:
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(params.cycles):
            for term, cells in zip(terms, cells_by_term):
                step = params.learning_rate * _fit_tree(
                    _histograms(term, cells, _gradients(labels, log_odds))
                )
                term.table[...] += step
                log_odds[:] += step.ravel()[cells]

    main_effects = init_terms(1, params.bins)
    boost(main_effects)
    residual_gradients = _gradients(labels, log_odds)

    def score_interaction(term: Term) -> float:
        histograms = _histograms(term, term.cells(samples), residual_gradients)
        return float((histograms[0] * _fit_tree(histograms)).sum())

    interactions = sorted(
        init_terms(2, params.pair_bins), key=score_interaction, reverse=True
    )[: params.pairs]
    boost(interactions)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradients(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each sample's log-likelihood."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    quantiles = np.quantile(
        values,
        np.linspace(0, 1, n_bins - len(widest_gaps), endpoint=False),
        method="lower",
    )
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _histograms(
    term: Term, cells: np.ndarray, gradients: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in gradients
        ]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARISATION)


def _split_gains(histograms: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin of the last axis. Splitting after the last bin gives one leaf."""
    left_sums = histograms.cumsum(axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _grow_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Grow a greedy tree over one feature's bins and return the Newton step for each bin."""
    if depth == 0 or histograms.shape[1] < 2:
        return np.full(
            histograms.shape[1],
            histograms[0].sum() / (histograms[1].sum() + _L2_REGULARISATION),
        )
    children = np.split(histograms, [_split_gains(histograms).argmax() + 1], axis=1)
    return np.concatenate([_grow_tree(child, depth - 1) for child in children])


def _grow_pair_tree(histograms: np.ndarray) -> np.ndarray:
    """Grow the best tree that splits on the first feature at the root and on the second in each child."""
    left_sums = histograms.cumsum(axis=1)
    right_sums = left_sums[:, -1:] - left_sums
    best_split = (
        _split_gains(left_sums).max(axis=1) + _split_gains(right_sums).max(axis=1)
    ).argmax()
    is_left = np.arange(histograms.shape[1])[:, None] <= best_split
    return np.where(
        is_left,
        _grow_tree(left_sums[:, best_split], 1),
        _grow_tree(right_sums[:, best_split], 1),
    )


def _fit_tree(histograms: np.ndarray) -> np.ndarray:
    """Fit a tree of depth two and return its value for every cell."""
    if histograms.ndim == 2:
        return _grow_tree(histograms, 2)
    trees = (
        _grow_pair_tree(histograms),
        _grow_pair_tree(histograms.transpose(0, 2, 1)).T,
    )
    return max(trees, key=lambda tree: (histograms[0] * tree).sum())
