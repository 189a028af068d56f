"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

``P(grade > k) = sigmoid(score - threshold[k])``, where the score is the sum of an example's feature
weights. All grades share this score and differ only in their ordered thresholds.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from keelgap.llm.training import Adam, Weights, sigmoid

_STEPS = 600
_LEARNING_RATE = 0.3
# L1 and L2 regularisation strengths, on the scale of a single example's log-likelihood.
_L1_PENALTY = 0.1
_L2_PENALTY = 0.02


class SparseFeatureMatrix(NamedTuple):
    """A sparse binary matrix of ``n`` examples, stored as COO (``row``, ``feature``) pairs."""

    row: np.ndarray
    feature: np.ndarray
    n: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product: the sum of each example's feature weights."""
        return np.bincount(self.row, weights[self.feature], self.n)


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted feature weights and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, examples: SparseFeatureMatrix) -> np.ndarray:
        """Return ``P(grade > k)`` for each example and threshold ``k``."""
        return sigmoid(examples.times(self.weights)[:, None] - self.thresholds)


def fit(
    examples: SparseFeatureMatrix,
    grades: np.ndarray,
    counts: np.ndarray,
    n_features: int,
) -> OrdinalModel:
    """Fit sparse, non-negative weights to zero-based ``grades``, with ``counts`` as sample weights.

    Because weights are non-negative, adding features to an example never lowers its grade.
    """
    params = {"weights": np.zeros(n_features), "steps": np.zeros(grades.max(initial=0))}
    optimiser = Adam(params)
    for step in range(_STEPS if len(params["steps"]) else 0):
        grads = gradients(params, examples, grades, counts)
        grads["weights"] = (
            grads["weights"] + _L1_PENALTY + 2 * _L2_PENALTY * params["weights"]
        )
        optimiser.step(grads, _LEARNING_RATE * (1 - step / _STEPS))
        np.maximum(params["weights"], 0, out=params["weights"])
    return OrdinalModel(params["weights"], steps_to_thresholds(params["steps"]))


def steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Build ascending thresholds: start at the first step and add each later step's softplus."""
    return np.cumsum(np.concatenate([steps[:1], np.logaddexp(0, steps[1:])]))


def gradients(
    params: Weights,
    examples: SparseFeatureMatrix,
    grades: np.ndarray,
    counts: np.ndarray,
) -> Weights:
    """Return the negative log-likelihood gradients with respect to ``weights`` and ``steps``."""
    cutpoints = np.concatenate(
        [[-np.inf], steps_to_thresholds(params["steps"]), [np.inf]]
    )
    scores = examples.times(params["weights"])
    p_at_least = sigmoid(scores - cutpoints[grades])
    p_above = sigmoid(scores - cutpoints[grades + 1])
    # P(grade) = p_at_least * (1 - p_above) * (1 - exp(-gap)), whose log has a stable gradient.
    grad_gap = 1 / np.expm1(np.diff(cutpoints).clip(1e-9, 500))[grades]
    grad_lower = counts * (1 - p_at_least + grad_gap)
    grad_upper = counts * (-p_above - grad_gap)
    grad_cutpoints = np.bincount(
        np.append(grades, grades + 1), np.append(grad_lower, grad_upper), len(cutpoints)
    )
    grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1]
    grad_steps[1:] *= sigmoid(params["steps"][1:])
    grad_scores = -(grad_lower + grad_upper)
    grad_weights = np.bincount(
        examples.feature, grad_scores[examples.row], len(params["weights"])
    )
    return {"weights": grad_weights, "steps": grad_steps}
