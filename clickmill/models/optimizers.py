"""Optimizer update rules. A *state* is a single array stacking the weights and Adam's two moment estimates."""

from __future__ import annotations

import math

import numpy as np

# Adam's decay rates for the first and second moments, and the epsilon that prevents division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
ADAM_EPSILON = 1e-7


def init_state(weights: np.ndarray) -> np.ndarray:
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def adam_learning_rate(lr: float, step: int) -> float:
    """Return the learning rate for a 1-based ``step``, bias-corrected for the zero-initialised moments."""
    return lr * math.sqrt(1 - BETA_2**step) / (1 - BETA_1**step)


def adam(state: np.ndarray, gradient: np.ndarray, lr: float, step: int) -> None:
    weights, first_moment, second_moment = state
    first_moment += (1 - BETA_1) * (gradient - first_moment)
    second_moment += (1 - BETA_2) * (gradient * gradient - second_moment)
    weights -= (
        adam_learning_rate(lr, step)
        * first_moment
        / (np.sqrt(second_moment) + ADAM_EPSILON)
    )


def sgd(state: np.ndarray, gradient: np.ndarray, lr: float, step: int) -> None:
    state[0] -= lr * gradient


OPTIMIZERS = {"Adam": adam, "SGD": sgd}
