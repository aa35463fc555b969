"""A generalised additive model with pairwise interactions, for binary classification.

The log odds of a row are a sum of table lookups: one table per feature, and one per selected
feature pair. The tables are learned by cyclic gradient boosting of shallow trees, each fitted to
a single term (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with
pairwise interactions", 2013).
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16

_MAX_LEAVES = 3
# L2 regularisation added to each leaf's Hessian, which shrinks updates for leaves with little data.
_L2_PENALTY = 5.0


@dataclass
class Term:
    """A lookup table over one or two binned ``features``, with bin edges in ``cuts``."""

    features: list[int]
    cuts: list[np.ndarray]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """A binary classifier whose log odds are ``intercept`` plus one table entry per term."""

    intercept: float
    terms: list[Term]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        terms = [vars(term) for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        payload = json.loads(text)
        terms = [
            Term(
                term["features"],
                list(map(np.array, term["cuts"])),
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 8,
    num_rounds: int = 60,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit a model to the feature matrix ``samples`` and ``labels`` of 0 or 1.

    Main effects are boosted first, followed by up to ``max_interactions`` feature pairs that best
    explain the residuals. With no samples, the model always predicts 0.5.
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    )
    if not len(labels):
        return model
    log_odds = np.full(len(labels), model.intercept)

    def boost(terms: Sequence[Term], fit_tree: Callable) -> None:
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cells_by_term):
                tree = fit_tree(
                    *_build_gradient_histograms(term, cells, labels, _sigmoid(log_odds))
                )
                term.table += learning_rate * tree
                log_odds[:] += learning_rate * tree.ravel()[cells]
        model.terms += terms

    features = [f for f, values in enumerate(samples.T) if values.min() < values.max()]
    boost(
        [
            _init_term({f: _compute_bin_edges(samples[:, f], FEATURE_BINS)})
            for f in features
        ],
        _fit_feature_tree,
    )

    pair_bin_edges = {f: _compute_bin_edges(samples[:, f], PAIR_BINS) for f in features}
    candidates = [
        _init_term(dict(pair)) for pair in combinations(pair_bin_edges.items(), 2)
    ]
    probs = _sigmoid(log_odds)

    def score_interaction(term: Term) -> float:
        return _quadrant_gains(
            *_build_gradient_histograms(term, term.cells(samples), labels, probs)
        ).max()

    boost(
        sorted(candidates, key=score_interaction, reverse=True)[:max_interactions],
        _fit_pair_tree,
    )
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges for a non-constant feature, midway between adjacent values."""
    distinct = np.unique(values).astype(np.float64)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(edges: dict[int, np.ndarray]) -> Term:
    return Term(
        list(edges),
        list(edges.values()),
        np.zeros([len(e) + 1 for e in edges.values()]),
    )


def _build_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> list[np.ndarray]:
    """Sum the log likelihood's gradient (slope) and negative Hessian (curvature) per cell."""
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _gain(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope**2 / (curvature + _L2_PENALTY)


def _compute_leaf_values(
    slope: np.ndarray, curvature: np.ndarray, leaves: Sequence
) -> np.ndarray:
    """Return a table with each cell set to the Newton step of its leaf."""
    table = np.empty_like(slope)
    for leaf in leaves:
        table[leaf] = slope[leaf].sum() / (curvature[leaf].sum() + _L2_PENALTY)
    return table


def _fit_feature_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit a shallow tree by greedily splitting one feature's bins into contiguous ranges."""

    def find_best_split(leaf: slice) -> tuple[float, int, slice]:
        g = np.cumsum(slope[leaf])
        h = np.cumsum(curvature[leaf])
        gains = (_gain(g, h) + _gain(g[-1] - g, h[-1] - h) - _gain(g[-1], h[-1]))[:-1]
        return gains.max(), leaf.start + 1 + int(gains.argmax()), leaf

    leaves = [slice(0, len(slope))]
    for _ in range(min(_MAX_LEAVES, len(slope)) - 1):
        _, split, leaf = max(
            find_best_split(leaf) for leaf in leaves if leaf.stop - leaf.start > 1
        )
        leaves.remove(leaf)
        leaves += [slice(leaf.start, split), slice(split, leaf.stop)]
    return _compute_leaf_values(slope, curvature, leaves)


def _quadrant_gains(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return the gain of every split of a feature pair into four quadrants."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        sums = histogram.cumsum(axis=0).cumsum(axis=1)
        corner = sums[:-1, :-1]
        top = sums[:-1, -1:]
        left = sums[-1:, :-1]
        return np.stack(
            [corner, top - corner, left - corner, sums[-1, -1] - top - left + corner]
        )

    return _gain(sum_quadrants(slope), sum_quadrants(curvature)).sum(axis=0)


def _fit_pair_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit a four-leaf tree to a feature pair using the highest-gain quadrant split."""
    gains = _quadrant_gains(slope, curvature)
    row_split, column_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    leaves = [
        (rows, columns)
        for rows in (slice(row_split), slice(row_split, None))
        for columns in (slice(column_split), slice(column_split, None))
    ]
    return _compute_leaf_values(slope, curvature, leaves)
