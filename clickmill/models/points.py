"""Point classifier: one hidden ReLU layer and a sigmoid output, trained with Huber loss."""

from __future__ import annotations

import numpy as np

from clickmill.models.tensors import Tensors, glorot, relu, sigmoid


def new_tensors(centre: np.ndarray, hidden_units: int, seed: int) -> Tensors:
    """Initialise weights so every unit is active near ``centre``, as a small layer is sensitive to dead ReLUs."""
    rng = np.random.default_rng(seed)
    kernel = glorot(rng, len(centre), hidden_units)
    out_kernel = glorot(rng, hidden_units)
    return {
        "hidden_kernel": kernel,
        "hidden_bias": 1 - centre @ kernel,
        "out_kernel": out_kernel,
        "bias": -out_kernel.sum(keepdims=True),
    }


def _forward(tensors: Tensors, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = relu(points @ tensors["hidden_kernel"] + tensors["hidden_bias"])
    return hidden, sigmoid(hidden @ tensors["out_kernel"] + tensors["bias"])


def probabilities(tensors: Tensors, points: np.ndarray) -> np.ndarray:
    return _forward(tensors, points)[1]


def huber_loss(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compute the Huber loss. Only the quadratic branch applies, since a probability is within 1 of its label."""
    return (scores - labels) ** 2 / 2


def gradients(tensors: Tensors, points: np.ndarray, labels: np.ndarray) -> Tensors:
    """Compute the gradients of the summed loss."""
    hidden, probability = _forward(tensors, points)
    d_logit = (probability - labels) * probability * (1 - probability)
    d_hidden = d_logit[:, None] * tensors["out_kernel"] * (hidden > 0)
    return {
        "hidden_kernel": points.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "out_kernel": d_logit @ hidden,
        "bias": d_logit.sum(keepdims=True),
    }
