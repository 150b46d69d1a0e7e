"""Tests for pooling list feature embeddings of synthetic samples, below and above the broadcast limit."""

import pytest

from clickmill.features import FeatureSpec
from clickmill.operators.embeddings import key_by_id, pool_lists
from clickmill.sources.literal import literal_table
from clickmill.sources.tables import SCHEMAS
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import token
from tests.support.traffic import traffic

SPEC = FeatureSpec.of(single=[1], multi=dict.fromkeys(range(51, 71), 2))


@pytest.fixture(params=["broadcast", "joined"])
def pool(request, spark):
    if request.param == "joined":
        request.getfixturevalue("low_broadcast_limit")
    # Values 10, 20 and 30 map to ids 1, 2 and 3. Id 3 has no weights, and the weights of id 0 must be ignored.
    vocabulary_rows = [(name, str(10 * i), i) for name in SPEC.names for i in range(4)]
    weight_rows = [
        (name, i, weight, [-weight])
        for name in SPEC.names
        for i, weight in enumerate([9.0, 1.0, 4.0])
    ]
    vocabulary = literal_table(spark, vocabulary_rows, SCHEMAS["stored_vocabulary"])
    weights = key_by_id(
        literal_table(spark, weight_rows, SCHEMAS["embedding_weights"]), SPEC, size=1
    )

    def pool_rows(rows):
        return pool_lists(
            literal_table(spark, rows, "line_id bigint, tokens array<bigint>"),
            vocabulary,
            weights,
            SPEC,
        )

    return pool_rows


def expected_pooled_rows(stats_by_line_id: dict) -> list[tuple]:
    rows = (
        (line_id, name, *stats.get(name, (0, 0.0)))
        for line_id, stats in stats_by_line_id.items()
        for name in SPEC.multis.names
    )
    return [(line_id, name, n_ids, mean, -mean) for line_id, name, n_ids, mean in rows]


def test_pooling_emits_all_list_features_for_edge_cases_and_merges_duplicate_line_ids(
    pool,
):
    rows = [
        (
            1,
            [
                token(51, 10),
                token(70, 20),
                token(51, 20),
                token(51, 10),
                token(51, 0),
                token(51, 99),
                token(70, 30),
            ],
        ),
        (2, []),
        (3, [None, -5, token(1, 10), token(200, 10), token(52, 99)]),
        (4, None),
        (5, [token(52, 10)]),
        (5, [token(52, 20), token(53, 10)]),
        (None, [token(60, 20)]),
        (None, [token(60, 20)]),
    ]
    expected = {
        1: {"f51": (3, 2.0), "f70": (2, 2.0)},
        2: {},
        3: {},
        5: {"f52": (2, 2.5), "f53": (1, 1.0)},
    }
    assert_rows_equal(
        pool(rows), expected_pooled_rows(expected | {None: {"f60": (2, 4.0)}})
    )
    assert_rows_equal(pool([]), [])


@pytest.mark.usefixtures("many_partitions")
def test_pooling_handles_skewed_values_without_shuffling_missing_features(spark, pool):
    rows = [
        (line_id, [*[token(52, 10)] * 3, *[token(52, 20)] * (line_id % 50 == 0)])
        for line_id in range(2000)
    ]
    expected = {
        line_id: {"f52": (4, 1.75) if line_id % 50 == 0 else (3, 1.0)}
        for line_id, _ in rows
    }
    with traffic(spark) as io_metrics:
        assert_rows_equal(pool(rows), expected_pooled_rows(expected))
    assert io_metrics["shuffled_rows"] < 2 * len(rows)
