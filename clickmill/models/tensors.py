"""Dense model weights: a fixed set of named arrays, small enough to send to every task."""

from __future__ import annotations

import math

import numpy as np

Tensors = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, ...]]


def get_shapes(tensors: Tensors) -> Shapes:
    return {name: tensors[name].shape for name in sorted(tensors)}


def flatten(tensors: Tensors) -> np.ndarray:
    """Concatenate all tensors into one flat vector, ordered by tensor name."""
    return np.concatenate([tensors[name].ravel() for name in sorted(tensors)])


def unflatten(vector: np.ndarray, shapes: Shapes) -> Tensors:
    """Split a flat vector into named tensors. They are views, so they reflect in-place updates to the vector."""
    offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    return {
        name: chunk.reshape(shape)
        for (name, shape), chunk in zip(shapes.items(), np.split(vector, offsets))
    }


def cast(tensors: Tensors, dtype: type) -> Tensors:
    return {name: tensor.astype(dtype) for name, tensor in tensors.items()}


def balanced_slices(n_rows: int, max_size: int) -> list[slice]:
    """Split ``n_rows`` into the fewest near-equal slices of at most ``max_size`` rows."""
    n_slices = math.ceil(n_rows / max_size)
    return [
        slice(n_rows * i // n_slices, n_rows * (i + 1) // n_slices)
        for i in range(n_slices)
    ]


def glorot(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample a Glorot uniform kernel, which keeps activation variance stable. The last axis is the output."""
    limit = math.sqrt(6 / (math.prod(shape[:-1]) + shape[-1]))
    return rng.uniform(-limit, limit, shape)


def relu(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    probs = logits - logits.max(axis=-1, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=-1, keepdims=True)
    return probs
