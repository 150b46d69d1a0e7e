"""Batch normalisation (Ioffe and Szegedy, 2015). The layer's existing bias serves as the shift parameter.

A normalised layer has a trainable ``scale``, plus a running ``mean`` and ``variance`` that replace the
batch statistics at inference time. A sample's score is therefore independent of the rest of its batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from clickmill.models.tensors import Tensors

_VARIANCE_EPSILON = 1e-3
# Approximate number of batches that the running moments average over.
_MOVING_AVERAGE_STEPS = 10


def init_tensors(layer: str, n_units: int) -> Tensors:
    initial_values = {"scale": 1.0, "mean": 0.0, "variance": 1.0}
    return {
        f"{layer}_{suffix}": np.full(n_units, value)
        for suffix, value in initial_values.items()
    }


def normalise(
    inputs: np.ndarray, tensors: Tensors, layer: str, batch_moments: Tensors | None
) -> tuple[np.ndarray, Callable[[np.ndarray, Tensors], np.ndarray]]:
    """Return the normalised inputs and a backward function.

    The backward function takes the output gradient, stores the parameter gradients and returns the input
    gradient. If ``batch_moments`` is given, the batch mean and variance are used and stored in it. A layer
    without a ``scale`` returns its inputs unchanged.
    """
    if (scale := tensors.get(f"{layer}_scale")) is None:
        return inputs, lambda d_output, _: d_output
    mean_key = f"{layer}_mean"
    variance_key = f"{layer}_variance"
    moments = tensors
    if batch_moments is not None:
        moments = batch_moments
        moments[mean_key], moments[variance_key] = inputs.mean(axis=0), inputs.var(
            axis=0
        )
    std = np.sqrt(moments[variance_key] + _VARIANCE_EPSILON)
    normalised = (inputs - moments[mean_key]) / std

    def backward(d_output: np.ndarray, gradients: Tensors) -> np.ndarray:
        d_scale = np.einsum("nu,nu->u", d_output, normalised)
        gradients |= {
            f"{layer}_scale": d_scale,
            mean_key: np.zeros_like(scale),
            variance_key: np.zeros_like(scale),
        }
        if batch_moments is not None:
            d_output = (
                d_output
                - d_output.mean(axis=0)
                - normalised * d_scale / len(normalised)
            )
        return d_output * (scale / std)

    return normalised * scale, backward


def update_running_moments(
    tensors: Tensors, batch_moments: Tensors, step: int, batch_fraction: float
) -> None:
    """Update the running moments in place, weighted by the step's fraction of a full batch. ``step`` is 1-based."""
    for name, observed in batch_moments.items():
        tensors[name] += (
            batch_fraction
            / min(step, _MOVING_AVERAGE_STEPS)
            * (observed - tensors[name])
        )
