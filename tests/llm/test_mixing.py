"""Tests for block allocation and selection in source mixing."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickmill.llm import queries
from clickmill.llm.apportionment import allocate_capped_shares, sainte_lague
from clickmill.llm.mixing import Allocation, Recipe, mix_sources, mixed_documents
from clickmill.sources.literal import literal_table
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support.compare import as_tuples, assert_rows_equal, read_table_rows


def reference_capped_allocation(amount, weights, caps):
    capped = set()
    while True:
        remaining = amount - sum(caps[i] for i in capped)
        uncapped_weight = (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        shares = [
            cap if i in capped else remaining * weights[i] / uncapped_weight
            for i, cap in enumerate(caps)
        ]
        if not (over_cap := {i for i, cap in enumerate(caps) if shares[i] > cap}):
            return shares
        capped |= over_cap


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any),
    st.integers(0, 120),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == expected


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=8),
    st.integers(0, 300),
)
def test_redistributes_excess_over_cap(sources, amount):
    weights = [Fraction(weight) for weight, _ in sources]
    caps = [cap for _, cap in sources]
    assert allocate_capped_shares(
        Fraction(amount), weights, caps
    ) == reference_capped_allocation(Fraction(amount), weights, caps)


def test_trillion_token_allocation_balances_shards_and_preserves_proportions():
    recipe = Recipe({"a": 5, "b": 2, None: 1}, budget=0.5, shards=100)
    allocation = Allocation.of(
        recipe, ["a", "b", "unwanted", None], [10**13, 10**13, 10**6, 7]
    )
    quotas = allocation.quotas
    assert allocation.block_tokens == 2048 and np.ptp(quotas.sum(axis=0)) <= 1
    assert np.abs(quotas - quotas.mean(axis=1, keepdims=True)).max() < 2
    assert quotas[0].sum() / quotas[1].sum() == pytest.approx(2.5) and list(
        quotas[2:].sum(axis=1)
    ) == [0, 1]


def test_mix_fills_blocks_and_meets_shard_quotas(spark, request):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "elt(int(id % 3) + 1, 'a', 'b', NULL) AS source", "id % 41 AS n"
    )
    recipe = Recipe(
        {"a": 8, "b": 3, None: 1},
        budget=1.3,
        max_epochs=2,
        shards=5,
        block_tokens=16,
        min_blocks=1,
    )
    mixed_df = mix_sources(docs, recipe, size_column="n")
    rows = mixed_df.collect()
    sources = ["a", "b", None]
    allocation = Allocation.of(
        recipe,
        sources,
        [sum(row.n for row in rows if row.source == name) for name in sources],
    )

    for source, quotas, target in zip(sources, allocation.quotas, allocation.targets):
        source_rows, tokens_by_block = [
            row for row in rows if row.source == source and row.n
        ], Counter()
        for row in source_rows:
            for piece in row.pieces:
                assert 0 <= piece.start < piece.start + piece.tokens <= row.n
                tokens_by_block[piece.shard, piece.block] += piece.tokens
        assert Counter(shard for shard, _ in tokens_by_block) == dict(enumerate(quotas))
        assert (
            sum(size != 16 for size in tokens_by_block.values()) <= 1
            and abs(tokens_by_block.total() - target) <= 16
        )
        assert (
            sum(row.taken % row.n > 0 for row in source_rows) <= 1
            and np.ptp([row.taken / row.n for row in source_rows]) <= 1
        )

    expected = as_tuples(mixed_df)
    assert (
        as_tuples(mix_sources(docs, replace(recipe, seed=1), size_column="n"))
        != expected
    )
    request.getfixturevalue("many_partitions")
    assert_rows_equal(
        mix_sources(docs.repartition(7), recipe, size_column="n"), expected
    )


def test_upsamples_or_drops_whole_documents(spark):
    rows = [
        (doc_id, "five words in each text", None, "abc"[doc_id % 3])
        for doc_id in range(60)
    ]
    mixed_df = mixed_documents(
        literal_table(spark, rows, DOCUMENT_SCHEMA),
        Recipe({"a": 3, "b": 1}, 2 / 3, max_epochs=2),
    )
    assert set(as_tuples(mixed_df)) <= set(rows) and dict(
        mixed_df.groupBy("source").count().collect()
    ) == {"a": 30, "b": 10}


def test_query_meets_per_source_token_targets(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = read_table_rows(data_dir, "documents")
    docs = [
        (row["doc_id"], len(row["text"].encode().split()), row["source"])
        for row in rows
    ]
    sizes = {
        name: sum(size for _, size, source in docs if source == name)
        for name in sorted({doc[2] for doc in docs})
    }
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    targets = dict(
        zip(
            sizes,
            reference_capped_allocation(
                1.5 * sum(sizes.values()),
                weights,
                [2.0 * size for size in sizes.values()],
            ),
        )
    )

    result = queries.source_mix(spark, data_dir)
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_rows_equal(
        result.select("doc_id", "size", "source_size", "target"), expected
    )
    assert dict(result.groupBy("source").sum("taken").collect()) == pytest.approx(
        targets, rel=0.001
    )
    assert result.where("taken NOT BETWEEN 0 AND 2 * size").isEmpty()
