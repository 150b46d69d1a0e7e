"""Image classifier: a strided convolution with max pooling, a 64-unit ReLU layer and a softmax output."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickmill.models.tensors import Tensors, glorot, relu, balanced_slices, softmax

_KERNEL_SIZE = 6
_STRIDE = 2
_POOL_SIZE = 3
_FILTERS = 16
_HIDDEN_UNITS = 64
_IMAGES_PER_PASS = 64


@cache
def _window_pixel_indices(n_pixels: int) -> np.ndarray:
    """Return the pixel indices of each convolution window, shaped (pool offset, pooling region, kernel offset)."""
    side = math.isqrt(n_pixels)
    windows = sliding_window_view(
        np.arange(n_pixels).reshape(side, side), (_KERNEL_SIZE, _KERNEL_SIZE)
    )[::_STRIDE, ::_STRIDE]
    pooled_side = len(windows) // _POOL_SIZE
    cropped = windows[: pooled_side * _POOL_SIZE, : pooled_side * _POOL_SIZE].reshape(
        pooled_side, _POOL_SIZE, pooled_side, _POOL_SIZE, -1
    )
    return cropped.transpose(1, 3, 0, 2, 4).reshape(_POOL_SIZE**2, pooled_side**2, -1)


def init_tensors(n_pixels: int, n_classes: int, seed: int) -> Tensors:
    rng = np.random.default_rng(seed)
    n_regions = _window_pixel_indices(n_pixels).shape[1]
    return {
        "conv_kernel": glorot(rng, _KERNEL_SIZE**2, _FILTERS),
        "conv_bias": np.zeros(_FILTERS),
        "hidden_kernel": glorot(rng, n_regions * _FILTERS, _HIDDEN_UNITS),
        "hidden_bias": np.zeros(_HIDDEN_UNITS),
        "out_kernel": glorot(rng, _HIDDEN_UNITS, n_classes),
        "bias": np.zeros(n_classes),
    }


class _ForwardPass:
    """Layer activations for a batch of images. The convolution puts the batch axis last so windows copy quickly."""

    def __init__(self, tensors: Tensors, images: np.ndarray) -> None:
        self.windows = np.ascontiguousarray(images.T).take(
            _window_pixel_indices(images.shape[1]), axis=0
        )
        self.responses = tensors["conv_kernel"].T @ self.windows
        self.strongest = self.responses.max(axis=0)
        self.pooled = (
            relu(self.strongest + tensors["conv_bias"][:, None])
            .reshape(-1, len(images))
            .T
        )
        self.hidden = relu(
            self.pooled @ tensors["hidden_kernel"] + tensors["hidden_bias"]
        )
        self.class_probs = softmax(
            self.hidden @ tensors["out_kernel"] + tensors["bias"]
        )


def class_probabilities(
    tensors: Tensors,
    images: np.ndarray,
    preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Predict class probabilities, applying ``preprocess`` per batch to avoid holding all images as floats."""
    batch_slices = balanced_slices(len(images), _IMAGES_PER_PASS)
    return np.concatenate(
        [
            _ForwardPass(tensors, preprocess(images[batch])).class_probs
            for batch in batch_slices
        ]
    )


def gradients(tensors: Tensors, images: np.ndarray, labels: np.ndarray) -> Tensors:
    """Compute the gradients of the summed cross-entropy loss."""
    activations = _ForwardPass(tensors, images)
    d_logits = activations.class_probs
    d_logits[np.arange(len(labels)), labels] -= 1
    d_hidden = d_logits @ tensors["out_kernel"].T * (activations.hidden > 0)
    d_max_pool = (
        tensors["hidden_kernel"] @ d_hidden.T * (activations.pooled.T > 0)
    ).reshape(activations.strongest.shape)
    d_conv = d_max_pool * (activations.responses == activations.strongest)
    return {
        "conv_kernel": (activations.windows @ d_conv.mT).sum(axis=(0, 1)),
        "conv_bias": d_max_pool.sum(axis=(0, 2)),
        "hidden_kernel": activations.pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "out_kernel": activations.hidden.T @ d_logits,
        "bias": d_logits.sum(axis=0),
    }
