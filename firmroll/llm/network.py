"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace
from math import prod

import numpy as np

from firmroll.llm.adam import Adam, split_flat_array

_HIDDEN_UNITS = 32
_STEPS, _BATCH_ROWS, _RATE = 2000, 128, 0.005

# The L2 penalty is a constant term plus a term inversely proportional to the row count.
_DECAY, _DECAY_PER_ROW = 2e-3, 3.0

_TEMPERATURES = np.geomspace(1 / 4, 4, 161)


@dataclass(frozen=True)
class Network:
    """A classifier with standardized inputs, one ReLU layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy with its temperature fitted on held-out rows (Guo et al., 2017).

        Platt's target smoothing prevents overconfidence when a small sample happens to be
        perfectly separable. The network is returned unchanged unless both classes are present.
        """
        num_pos = labels.sum()
        num_neg = (1 - labels).sum()
        if not num_pos or not num_neg:
            return self
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        logits = self.logits(features)
        losses = [
            np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
            for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train on 0/1 labels by minimizing log loss. With no rows, the network always predicts 0.5."""
    num_rows, num_features = features.shape
    shapes = {
        "into": (num_features, _HIDDEN_UNITS),
        "bias": (_HIDDEN_UNITS,),
        "out": (_HIDDEN_UNITS,),
        "offset": (1,),
    }
    flat_weights, flat_grads = np.zeros((2, sum(map(prod, shapes.values()))))
    weights = split_flat_array(shapes, flat_weights)
    grads = split_flat_array(shapes, flat_grads)
    if not num_rows:
        return Network(np.zeros(num_features), np.ones(num_features), weights)

    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 1e-3
    rng = np.random.default_rng(0)
    weights["into"][:] = rng.normal(0, num_features**-0.5, shapes["into"])
    weights["out"][:] = rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS)
    optimizer = Adam(flat_weights)
    decay = _DECAY + _DECAY_PER_ROW / num_rows
    for step in range(_STEPS):
        batch = rng.integers(num_rows, size=_BATCH_ROWS)
        inputs = (features[batch] - centre) / scale
        hidden, logits = _forward(weights, inputs)
        error = (_sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        hidden_grad = np.outer(error, weights["out"]) * (hidden > 0)
        grads["into"][:] = inputs.T @ hidden_grad + decay * weights["into"]
        grads["out"][:] = error @ hidden + decay * weights["out"]
        grads["bias"][:], grads["offset"][:] = hidden_grad.sum(axis=0), error.sum()
        optimizer.step(flat_grads, _RATE * (1 - step / _STEPS))
    return Network(centre, scale, weights)


def _forward(
    weights: dict[str, np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["into"] + weights["bias"], 0)
    return hidden, hidden @ weights["out"] + weights["offset"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
