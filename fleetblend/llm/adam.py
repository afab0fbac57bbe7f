"""The Adam optimizer (Kingma and Ba, 2015)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.95


class Adam:
    """Adam optimizer that updates its parameter arrays in place."""

    def __init__(self, parameters: Iterable[np.ndarray], learning_rate: float):
        self.rate, self._steps = learning_rate, 0
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Iterable[np.ndarray]) -> None:
        """Apply one update, given one gradient per parameter array."""
        self._steps += 1
        step_size = (
            self.rate
            * (1 - _VARIANCE_DECAY**self._steps) ** 0.5
            / (1 - _MOMENTUM**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _VARIANCE_DECAY) * (
                gradient * gradient - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
