"""The Adam optimiser (Kingma and Ba, 2015) for a small set of NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates ``parameters`` in place, with a learning rate that decays linearly over ``steps`` steps."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient descent step."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                rate
                * first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8)
            )
