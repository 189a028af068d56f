"""Finite-difference gradient checks."""

from collections.abc import Callable

import numpy as np
import pytest

from keelgap.llm.training import Weights


def assert_gradients(
    loss_fn: Callable[[], float], weights: Weights, gradients: Weights
) -> None:
    """Check each gradient against a central difference of ``loss_fn`` along a random direction."""
    rng, eps = np.random.default_rng(0), 1e-6
    assert gradients.keys() == weights.keys()
    for name, grad in gradients.items():
        direction = rng.normal(size=grad.shape) * (grad != 0)
        weights[name] += eps * direction
        loss_plus = loss_fn()
        weights[name] -= 2 * eps * direction
        loss_minus = loss_fn()
        weights[name] += eps * direction
        assert direction.any(), name
        assert (loss_plus - loss_minus) / (2 * eps) == pytest.approx(
            (grad * direction).sum(), rel=1e-4
        )
