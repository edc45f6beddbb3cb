"""The Adam optimiser (Kingma and Ba, 2015), for the small models that are fitted on samples."""

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
# Adam's epsilon. Gradients well below it are treated as noise and get proportionally small updates.
_DAMPING = 0.01


class Adam:
    """Adam optimiser that updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update, changing each parameter by up to about ``learning_rate``."""
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient**2 - self._square)
        mean = self._mean / (1 - _MEAN_DECAY**self._steps)
        rms = np.sqrt(self._square / (1 - _SQUARE_DECAY**self._steps))
        self._parameters -= learning_rate * mean / (rms + _DAMPING)
