"""Follow-the-regularised-leader with an elastic net (FTRL-Proximal; McMahan et al., 2013)."""

from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import numpy as np

_MIN_STEPS = 100


class FtrlOptimizer:
    """Online optimiser that learns a weight array from row-sparse gradients.

    Each weight has its own decaying learning rate. A weight stays exactly zero until the magnitude
    of its accumulated gradient term exceeds ``l1``, and ``l2`` shrinks it towards zero.
    """

    def __init__(
        self, shape: int | tuple[int, int], rate: float, l1: float, l2: float
    ) -> None:
        self._rate, self._l1, self._l2 = rate, l1, l2
        self._evidence = np.zeros(shape, np.float32)
        self._squares = np.zeros(shape, np.float32)

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z = self._evidence[rows]
        soft_thresholded = np.clip(z, -self._l1, self._l1) - z
        return soft_thresholded / (
            (1 + np.sqrt(self._squares[rows])) / self._rate + self._l2
        )

    def update(
        self, rows: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Apply a gradient evaluated at the current ``weights``. ``rows`` must be distinct."""
        old_sum_sq = self._squares[rows]
        new_sum_sq = old_sum_sq + gradient**2
        self._evidence[rows] += (
            gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._rate * weights
        )
        self._squares[rows] = new_sum_sq


def iter_training_batches(batches: Sequence, epochs: int) -> Iterator:
    """Cycle through the batches ``epochs`` times, with at least ``_MIN_STEPS`` steps to converge."""
    return islice(cycle(batches), max(epochs * len(batches), _MIN_STEPS))
