"""Per-row loss functions and other numeric expressions, all computed in double precision."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, greatest, least, lit, ln, when

# Probabilities are clipped to [EPSILON, 1 - EPSILON] to avoid log(0).
EPSILON = 1e-7


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def clip_probability(probability: Column) -> Column:
    return least(greatest(probability.cast("double"), lit(EPSILON)), lit(1 - EPSILON))


def binary_cross_entropy(label: Column, probability: Column) -> Column:
    clipped = clip_probability(probability)
    return -ln(when(label == 1, clipped).otherwise(1 - clipped))


def cross_entropy(label: Column, class_probs: Column) -> Column:
    return -ln(clip_probability(get(class_probs, label)))


def absolute_error(label: Column, score: Column) -> Column:
    return F.abs(score.cast("double") - label)


def huber(label: Column, score: Column, delta: float = 1.0) -> Column:
    """Compute the Huber loss: quadratic for errors up to ``delta`` and linear beyond it."""
    error = absolute_error(label, score)
    return when(error <= delta, error * error / 2).otherwise(
        delta * (error - delta / 2)
    )
