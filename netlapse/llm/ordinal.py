"""Cumulative-link ordinal regression on sparse features.

This is the proportional-odds model of McCullagh, "Regression Models for Ordinal Data" (1980):

    P(grade > k | x) = sigmoid(x . weights - thresholds[k])

All grades share the weights, and the thresholds increase, so the probabilities never cross.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from netlapse.llm.adam import Adam


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and each threshold index k."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, l1_penalty: float, steps: int = 600
) -> OrdinalModel:
    """Fit the model to zero-based grades by maximising the L1-regularised log-likelihood.

    Weights are constrained to be non-negative, and `l1_penalty` drives most of them to zero.
    """
    weights = np.zeros(features.shape[1])
    # Parameterise the thresholds as the first value followed by log gaps, to keep them ordered.
    spacing = np.zeros(grades.max(initial=0))
    features_t = features.transposed()
    optimiser = Adam([weights, spacing], rate=0.2, steps=steps)
    for _ in range(steps):
        scores = features.times(weights)
        score_grad, threshold_grad = loss_gradients(
            scores, _thresholds_from_spacing(spacing), grades
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1]
        spacing_grad[1:] *= np.exp(spacing[1:])
        optimiser.step([features_t.times(score_grad) + l1_penalty, spacing_grad])
        np.maximum(weights, 0, out=weights)
    return OrdinalModel(weights, _thresholds_from_spacing(spacing))


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    bound_grad = np.zeros(len(bounds))
    np.add.at(bound_grad, grades, prob_below + gap_term)
    np.add.at(bound_grad, grades + 1, -prob_above - gap_term)
    return prob_above - prob_below, bound_grad[1:-1]


def _thresholds_from_spacing(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
