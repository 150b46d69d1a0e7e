"""Tests for nearest-neighbour search against a brute-force reference."""

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from clickmill.llm import neighbours, queries
from clickmill.llm.arrays import mix64
from clickmill.llm.neighbours import exact_neighbours, nearest_neighbours
from clickmill.llm.pstable import HashTables, tune_search_plan
from clickmill.sources.literal import literal_table
from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import as_tuples, assert_rows_equal, read_table_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(query_rows, corpus_rows, k=10):
    for query_id, query in query_rows:
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        )


def make_clustered_vectors(n_rows, n_clusters):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, 16))
    return centroids[rng.integers(n_clusters, size=n_rows)] + rng.normal(
        0, 0.05, (n_rows, 16)
    )


def test_probes_are_ordered_by_descending_probability():
    tables = HashTables.draw(
        tables=2, hashes=4, dimensions=5, width=2.0, distance=1.0, seed=0
    )
    query, probabilities = np.arange(5.0), {}
    for table, perturbation in product(range(2), product((-1, 0, 1), repeat=4)):
        projections = tables.directions[table] @ query + tables.offsets[table]
        slots = np.floor(projections).astype(np.int64) + perturbation
        distributions = [
            NormalDist(projection, tables.spread) for projection in projections
        ]
        bucket = mix64((slots * tables.factors[table]).sum(keepdims=True) + table)[0]
        probabilities[bucket] = math.prod(
            dist.cdf(slot + 1) - dist.cdf(slot)
            for dist, slot in zip(distributions, slots)
        )
    assert (
        list(tables.probes(query[None], 20)[0])
        == sorted(probabilities, key=probabilities.get, reverse=True)[:20]
    )


def test_clustered_data_needs_few_candidates():
    vectors = make_clustered_vectors(4000, 200)
    nearest = np.argsort(np.linalg.norm(vectors[:50, None] - vectors, axis=2))[:, 1:11]
    ground_truth = np.repeat(np.arange(50), 10), vectors[nearest.ravel()]
    plan = tune_search_plan(
        vectors[:50],
        *ground_truth,
        vectors,
        n_rows=4000,
        n_tasks=1,
        n_tables=4,
        recall=0.98,
        seed=0,
    )
    assert plan.recall >= 0.98 and plan.candidates < 200


def test_skips_invalid_vectors_and_finds_neighbours_for_outlier(spark):
    valid_rows = [
        *enumerate(make_clustered_vectors(300, 10).tolist()),
        (900, [1e30] * 16),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0] * 3,
        *([value, *[1.0] * 15] for value in (None, math.nan, -math.inf)),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0] * 16),
        *enumerate(invalid_vectors, 1000),
    ]
    df = with_conflicting_columns(literal_table(spark, rows, EMBEDDING_SCHEMA))
    assert_rows_equal(
        nearest_neighbours(df.where("vec_id >= 900"), df),
        brute_force_knn(valid_rows[-1:], valid_rows),
    )


def test_handles_many_duplicate_vectors_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_VALUES", 16 * 40)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 4)
    rows = [
        (i, [1.0] * 16 if i % 3 == 0 else vector)
        for i, vector in enumerate(make_clustered_vectors(300, 2).tolist())
    ]
    df = literal_table(spark, rows, EMBEDDING_SCHEMA)
    assert_rows_equal(
        exact_neighbours(df.where("vec_id % 10 = 0"), df),
        brute_force_knn(rows[::10], rows),
    )
    assert_rows_equal(
        nearest_neighbours(df.where("vec_id % 9 = 0"), df),
        brute_force_knn(rows[::9], rows),
    )


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_corpus_smaller_than_k_returns_all_other_rows(spark, n_rows):
    rows = list(enumerate(make_clustered_vectors(n_rows, 3).tolist()))
    df = literal_table(spark, rows, EMBEDDING_SCHEMA)
    assert_rows_equal(nearest_neighbours(df, df), brute_force_knn(rows, rows))


def test_query_reaches_90_percent_recall_with_exact_distances(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    expected = list(
        brute_force_knn(
            [row for row in vectors.items() if row[0] % 100 == 0], vectors.items()
        )
    )
    actual = sorted(as_tuples(queries.embedding_neighbours(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        distance == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, distance in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
