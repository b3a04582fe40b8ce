"""The Adam update rule (Kingma and Ba, 2015)."""

from dataclasses import dataclass

import numpy as np

# Defaults from the paper: moment decay rates, and the epsilon that prevents division by zero.
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8


@dataclass
class Adam:
    """Adam optimizer state. Use a column vector of learning rates to update stacked models."""

    learning_rate: float | np.ndarray
    mean: float | np.ndarray = 0.0
    square: float | np.ndarray = 0.0
    steps: int | np.ndarray = 0

    def step(self, parameters: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Apply one update using the mean gradient and return the new parameters."""
        self.steps = self.steps + 1
        self.mean = BETA1 * self.mean + (1 - BETA1) * gradient
        self.square = BETA2 * self.square + (1 - BETA2) * gradient * gradient
        scale = np.sqrt(self.square / (1 - BETA2**self.steps)) + EPSILON
        return (
            parameters
            - self.learning_rate / (1 - BETA1**self.steps) * self.mean / scale
        )

    def step_some(
        self, parameters: np.ndarray, gradient: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Update only the stacked models selected by the boolean column vector ``mask``."""
        if mask.all():
            return self.step(parameters, gradient)
        old_state = parameters, self.mean, self.square, self.steps
        new_state = self.step(parameters, gradient), self.mean, self.square, self.steps
        updated, self.mean, self.square, self.steps = map(
            np.where, [mask] * 4, new_state, old_state
        )
        return updated
