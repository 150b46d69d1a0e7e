"""Test request validation against a strict JSON parser. Bodies are synthetic, and most are deliberately malformed."""

import json
import math
import random

import pyarrow.parquet as pq

from clickmill.operators.requests import validate_requests
from clickmill.queries import scores, streams
from clickmill.sources.literal import literal_table
from clickmill.sources.tables import SCHEMAS
from tests.support.compare import assert_rows_equal

INVALID_BODIES = [
    *(
        f'{{"instances":[[{point}]]}}'
        for point in ("NaN,2", "1,Infinity", "1,x", "+1,2", "01,2", "1,2,")
    ),
    '{"instances":[[NaN,2]],"inputs":[[1,2]]}',
    '{"inputs":[[1,2]],"other":[NaN]}',
    '{}],"list":[{},{"inputs":[[1,2]]}',
]
VALID_BODIES = [
    '{"instances":[[1,2.5],[-3e2,0]]}',
    '{"signature_name": "serving_default", "inputs": [[1, 2]], "instances": null, "x": {"y": ["\\n", true]}}',
    '{"_seal":[1],"_fault":"x","inputs":[[0,0]]}',
]


def refuse(name):
    raise ValueError(name)


def expected_rejection_reason(body):
    try:
        request = json.loads(body, parse_constant=refuse, parse_int=float)
    except ValueError:
        return "not_object"
    if not isinstance(request, dict):
        return "not_object"
    if request.get("signature_name") not in (None, "serving_default"):
        return "bad_signature"
    inputs = [
        request[key] for key in ("instances", "inputs") if request.get(key) is not None
    ]
    if len(inputs) != 1:
        return "both_inputs" if inputs else "no_input"

    def is_valid_point(point):
        return (
            isinstance(point, list)
            and [isinstance(x, float) and math.isfinite(x) for x in point] == [True] * 2
        )

    return (
        None
        if isinstance(inputs[0], list)
        and inputs[0]
        and all(map(is_valid_point, inputs[0]))
        else "bad_shape"
    )


def mutate_body(rng, body):
    for _ in range(rng.randint(1, 2)):
        offset = rng.randrange(len(body) + 1)
        insertion = rng.choice(
            [
                *"[]{}\",:+-.0e\\ \t'/x",
                "",
                "",
                "NaN",
                "Infinity",
                "null",
                "1e999",
                "[1,2]",
            ]
        )
        body = body[:offset] + insertion + body[offset + rng.choice([0, 1, 1, 3]) :]
    return body


def make_requests_df(spark, bodies):
    return literal_table(
        spark,
        [(i, None, body) for i, body in enumerate(bodies)],
        SCHEMAS["predict_requests"],
    )


def test_validation_of_mutated_bodies_matches_strict_parser(spark):
    rng = random.Random(0)
    bodies = [
        *INVALID_BODIES,
        *VALID_BODIES,
        *(mutate_body(rng, rng.choice(VALID_BODIES)) for _ in range(8000)),
    ]
    validated_df = validate_requests(make_requests_df(spark, bodies))
    assert_rows_equal(
        validated_df.select("body", "reason"),
        [(body, expected_rejection_reason(body)) for body in bodies],
    )


def test_all_request_queries_reject_malformed_bodies(spark, tables, tmp_path):
    pq.write_table(
        pq.read_table(f"{tables}/dense_weights.parquet"),
        tmp_path / "dense_weights.parquet",
    )
    pq.write_table(
        make_requests_df(spark, INVALID_BODIES).toArrow(),
        tmp_path / "predict_requests.parquet",
    )
    expected = [("not_object",)] * len(INVALID_BODIES)
    assert_rows_equal(
        scores.rejected_requests(spark, str(tmp_path)).select("reason"), expected
    )
    assert_rows_equal(
        streams.stream_answer_requests(spark, str(tmp_path)).select("status"), expected
    )
    assert scores.answer_requests(spark, str(tmp_path)).isEmpty()
