"""A generalized additive model with pairwise interactions, trained by cyclic boosting.

A row's log-odds are a sum of table lookups: one table per feature, and one per selected pair of
features (Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions"). Each table can be interpreted as its features' contribution to a document's score.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from feedworks.llm.training import prior_logit, sigmoid

# L2 regularization added to a leaf's Hessian sum, which shrinks updates for leaves with few rows.
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: bin counts, number of interactions, boosting cycles and learning rate."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 80
    pair_cycles: int = 60
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A log-odds lookup ``table`` over one or two binned ``features``, with one axis for each."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, X[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of the feature matrix ``X``."""
        logits = np.full(len(X), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(X))
        return sigmoid(logits)


def fit_additive_model(
    X: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = prior_logit(labels)
    if not len(X):
        return AdditiveModel(intercept, [])
    logits = np.full(len(X), intercept)

    def init_terms(degree: int, num_bins: int) -> list[Term]:
        bin_edges = [_compute_bin_edges(values, num_bins) for values in X.T]
        candidates = (
            zip(*combo) for combo in combinations(enumerate(bin_edges), degree)
        )
        return [
            Term(features, edges, np.zeros([len(e) + 1 for e in edges]))
            for features, edges in candidates
        ]

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the log loss for each table cell."""
        probs = sigmoid(logits)
        derivatives = (labels - probs, probs * (1 - probs))
        sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(
        terms: list[Term], cycles: int, fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        """Update terms round-robin in small steps, so no term absorbs signal shared with others."""
        term_cells = [(term, term.cells(X)) for term in terms]
        for term, cells in term_cells * cycles:
            update = config.learning_rate * fit_tree(build_histogram(term, cells))
            term.table[...] += update
            logits[...] += update.take(cells)

    def score_interaction(pair: Term) -> float:
        sums = build_histogram(pair, pair.cells(X))
        return (sums[0] * _fit_quadrant_tree(sums)).sum()

    main_effects = init_terms(1, config.bins)
    boost(main_effects, config.cycles, _fit_three_leaf_tree)
    interactions = sorted(
        init_terms(2, config.pair_bins), key=score_interaction, reverse=True
    )[: config.pairs]
    boost(interactions, config.pair_cycles, _fit_quadrant_tree)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, each midway between two observed values."""
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(
        np.minimum(np.searchsorted(unique_values, quantiles), len(unique_values) - 2)
    )
    return (unique_values[lower_idx] + unique_values[lower_idx + 1]) / 2


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)


def _leaf_value(sums: np.ndarray) -> float:
    return sums[0].sum() / (sums[1].sum() + _LEAF_L2_PENALTY)


def _fit_three_leaf_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with two splits on one feature and return its update per bin."""
    cum_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    low, high = np.triu_indices(cum_sums.shape[1])
    leaf_sums = (
        cum_sums[:, low],
        cum_sums[:, high] - cum_sums[:, low],
        cum_sums[:, -1:] - cum_sums[:, high],
    )
    best_idx = sum(map(_gain, leaf_sums)).argmax()
    update = np.empty(sums.shape[1])
    for start, end in pairwise((0, low[best_idx], high[best_idx], len(update))):
        update[start:end] = _leaf_value(sums[:, start:end])
    return update


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its update per cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    gains = sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )
    row_split, col_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    update = np.empty(gains.shape)
    for row_slice in (slice(row_split), slice(row_split, None)):
        for col_slice in (slice(col_split), slice(col_split, None)):
            update[row_slice, col_slice] = _leaf_value(sums[:, row_slice, col_slice])
    return update
