"""Adam optimiser (Kingma and Ba, 2015) for the small neural models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


def minimise(
    weights: Weights,
    grad_fn: Callable[[], Weights],
    steps: int,
    lr: float,
    max_norm: float,
) -> None:
    """Update ``weights`` in place with Adam, using gradient clipping and cosine learning rate decay to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        gradients = grad_fn()
        norm = float(
            np.sqrt(sum(np.square(values).sum() for values in gradients.values()))
        )
        step_size = lr * (1 + np.cos(np.pi * (step - 1) / steps)) / 2
        step_size *= np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
        for name, values in weights.items():
            gradient = gradients[name] * (max_norm / max(norm, max_norm))
            first_moments[name] += (1 - MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - SQUARE_DECAY) * (
                np.square(gradient) - second_moments[name]
            )
            values -= (
                step_size
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + EPSILON)
            )
