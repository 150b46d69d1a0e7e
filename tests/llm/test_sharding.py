"""Tests for sharding by consistent hashing with bounded loads."""

import math
import zlib
from bisect import bisect_left
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest

from clickmill.llm import queries
from clickmill.llm.sharding import HashRing, assign_shards, write_shards
from tests.support.compare import as_tuples, assert_rows_equal, read_table_rows


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_shard_assignment_matches_sequential_insertion(spark, slack):
    df = spark.range(503).toDF("doc_id")
    ring = HashRing(5, 4, seed=0)
    hashed_rows = df.selectExpr(
        "doc_id", "xxhash64(0, doc_id) AS point", "xxhash64(point)"
    ).collect()
    insertion_order = sorted(
        (sort_hash % 3, bisect_left(ring.points, point) % 20, sort_hash, doc_id)
        for doc_id, point, sort_hash in hashed_rows
    )
    capacities = [math.ceil(1.1 * 503 / 5)] * 5 if slack else [101, 101, 101, 100, 100]
    loads, expected = [0] * 5, []
    for _, start_node, _, doc_id in insertion_order:
        candidate_shards = (ring.owners[node % 20] for node in count(start_node))
        shard = int(
            next(
                shard for shard in candidate_shards if loads[shard] < capacities[shard]
            )
        )
        expected.append((doc_id, shard, loads[shard], int(ring.owners[start_node])))
        loads[shard] += 1
    assert_rows_equal(
        assign_shards(df, 5, slack=slack, virtual_nodes=4, turns=3), expected
    )


def test_adding_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        sorted(as_tuples(assign_shards(df, n_shards))) for n_shards in (16, 17)
    )
    assert all(new[3] in (old[3], 16) for old, new in zip(before, after))
    assert sum(old[1] != new[1] for old, new in zip(before, after)) < 0.1 * 20_000


def test_shards_stay_balanced_with_skewed_key(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS doc_id", "id % 700 AS other"
    )
    assert_balanced_and_contiguous(
        as_tuples(assign_shards(df, 7, spread_by=["other"]).select("shard", "slot")), 7
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(99).toDF("doc_id"), 3), f"{tmp_path}/shards")
    assert pq.read_table(f"{tmp_path}/shards/shard=2")["slot"].to_pylist() == list(
        range(33)
    )


def test_query_assigns_every_document_to_a_shard(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = queries.ring_shards(spark, data_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_balanced_and_contiguous(as_tuples(result.select("shard", "slot")), 16)
