"""The point classifier's forward pass as a column expression."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from clickmill.models.tensors import Tensors


def probability_sql(tensors: Tensors, point_col: str) -> str:
    """Return SQL for the probability of label 1 given the feature array ``point_col``.

    The weights are a single literal with one row per hidden unit, so the expression tree does not
    grow with the layer width.
    """
    unit_weights = np.column_stack(
        [tensors["out_kernel"], tensors["hidden_bias"], tensors["hidden_kernel"].T]
    )
    input_dims = range(len(tensors["hidden_kernel"]))
    dot_product = " + ".join(
        f"double({point_col}[{dim}]) * unit[{dim + 2}]" for dim in input_dims
    )
    return (
        f"aggregate(from_json('{json.dumps(unit_weights.tolist())}', 'array<array<double>>'), "
        f"double('{tensors['bias'].item()}'), "
        f"(logit, unit) -> logit + unit[0] * greatest({dot_product} + unit[1], 0D), "
        "logit -> 1 / (1 + exp(-logit)))"
    )


def probability(tensors: Tensors, point_col: str = "features") -> Column:
    return expr(probability_sql(tensors, point_col))


def probabilities(tensors: Tensors, points_col: str) -> Column:
    """Return the probability of label 1 for each point in an array column."""
    return expr(
        f"transform({points_col}, point -> {probability_sql(tensors, 'point')})"
    )
