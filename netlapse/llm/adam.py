"""The Adam optimiser of Kingma and Ba (2015), for models trained in NumPy."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates parameters in place. The learning rate decays linearly to zero over `steps` steps."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - _SQUARE_DECAY**self._done) ** 0.5 / (
            1 - _MEAN_DECAY**self._done
        )
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
