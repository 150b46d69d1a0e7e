"""Validate and score prediction requests: JSON objects with a list of points under ``instances`` or ``inputs``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, forall, size, when

from clickmill.functions import json
from clickmill.functions.numeric import is_finite
from clickmill.functions.point_model import probabilities
from clickmill.models.tensors import Tensors
from clickmill.operators.dense_inputs import POINT_WIDTH

# The only supported serving signature.
SIGNATURE = "serving_default"


def validate_requests(requests_df: DataFrame, width: int = POINT_WIDTH) -> DataFrame:
    """Return one row per ``request_id``, with either its parsed ``instances`` or a rejection ``reason``."""
    request = col("_request")
    points = col("instances")
    has_instances = json.is_present(request["instances"])
    has_inputs = json.is_present(request["inputs"])
    signature = request["signature_name"]
    all_points_valid = forall(
        points, lambda point: (size(point) == width) & forall(point, is_finite)
    )
    has_valid_shape = (size(points) > 0) & all_points_valid
    reason = (
        when(request.isNull(), "not_object")
        .when(
            json.is_present(signature)
            & ~json.as_string(signature).eqNullSafe(SIGNATURE),
            "bad_signature",
        )
        .when(~has_instances & ~has_inputs, "no_input")
        .when(has_instances & has_inputs, "both_inputs")
        .when(~has_valid_shape.eqNullSafe(True), "bad_shape")
    )
    input_points = json.as_number_lists(
        when(has_instances, request["instances"]).otherwise(request["inputs"])
    )
    # Use a generator instead of a projection so downstream filters do not re-parse the body for each reference.
    parsed_body = explode(
        array(json.parse_object(col("body"), ["signature_name", "instances", "inputs"]))
    )
    return (
        requests_df.dropDuplicates(["request_id"])
        .withColumn("_request", parsed_body)
        .withColumn("instances", input_points)
        .withColumn("reason", reason)
        .withColumn("instances", when(col("reason").isNull(), points))
        .drop("_request")
    )


def score_requests(requests_df: DataFrame, tensors: Tensors) -> DataFrame:
    """Return one row per ``request_id``, with either its ``predictions`` in input order or a rejection ``reason``."""
    validated_df = validate_requests(requests_df, width=len(tensors["hidden_kernel"]))
    return validated_df.withColumn(
        "predictions", probabilities(tensors, "instances")
    ).drop("instances")
