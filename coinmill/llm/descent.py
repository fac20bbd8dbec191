"""Adam optimiser for the small linear models."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    steps: int = 400,
    rate: float = 0.1,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping weights to at least ``lower_bound``."""
    weights = initial_weights
    m = np.zeros_like(initial_weights)
    v = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        m += 0.1 * (grad - m)
        v += 0.01 * (grad**2 - v)
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
        weights = np.maximum(
            weights - rate * (1 - step / steps) * direction, lower_bound
        )
    return weights
