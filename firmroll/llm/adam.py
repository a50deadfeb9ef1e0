"""Adam optimizer (Kingma and Ba, 2015) for weights stored in a single flat array."""

from math import prod

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def split_flat_array(
    shapes: dict[str, tuple[int, ...]], flat: np.ndarray
) -> dict[str, np.ndarray]:
    """Split a flat array into consecutive named views with the given shapes."""
    end_offsets = np.cumsum([prod(shape) for shape in shapes.values()])
    parts = np.split(flat, end_offsets[:-1])
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.steps = weights, 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.mean += (1 - _MEAN_DECAY) * (gradient - self.mean)
        self.square += (1 - _SQUARE_DECAY) * (gradient * gradient - self.square)
        bias_correction = (1 - _SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - _MEAN_DECAY**self.steps
        )
        self.weights -= (
            learning_rate * bias_correction * self.mean / (np.sqrt(self.square) + 1e-8)
        )
