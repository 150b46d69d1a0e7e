"""Tests for SimHash fingerprints, the Hamming-distance self-join and near-duplicate grouping."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickmill.llm import hamming, queries
from clickmill.llm.components import EDGE_SCHEMA, connected_components
from clickmill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from clickmill.sources.literal import literal_table
from tests.llm.corpora import generate_text, make_texts_df
from tests.support.compare import assert_rows_equal, read_table_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(1, len(words) - 2))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    close_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in smallest_reachable(fingerprints, close_pairs).items()
    ]


def clustered_values(n):
    """Generate distinct, clustered 64-bit values by flipping a few bits of earlier values."""
    rng = random.Random(0)
    values = [0, 2**64 - 1, 0x123456789ABCDEF]
    for _ in range(n):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_search_matches_brute_force_hamming_pairs(budget, monkeypatch):
    monkeypatch.setattr(hamming, "_PAIRS_PER_STEP", 500)
    values = clustered_values(400)
    batches = hamming.find_close_pairs(values, np.array([0, 150, len(values)]), budget)
    same_trie_pairs = [
        *combinations(range(150), 2),
        *combinations(range(150, len(values)), 2),
    ]
    expected = [
        (a, b)
        for a, b in same_trie_pairs
        if int(values[a] ^ values[b]).bit_count() <= budget
    ]
    assert (
        sorted(pair for left, right in batches for pair in zip(left, right)) == expected
    )


def test_splitting_oversized_tries_preserves_connected_components(spark):
    values = clustered_values(500).view(np.int64).tolist()
    df = literal_table(spark, [(value,) for value in values], "fingerprint long")
    members_df, n_members = hamming._partition_into_tries(df, 3, max_trie=40)
    sizes = [
        row["count"] for row in members_df.groupBy("mask", "prefix").count().collect()
    ]
    assert max(sizes) <= 40 and sum(sizes) == n_members > 4 * len(values)

    close_pairs = (
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 3
    )
    roots = smallest_reachable(values, close_pairs)
    result = connected_components(hamming.build_hamming_edges(df, 3, max_trie=40))
    assert_rows_equal(
        result, [(node, root) for node, root in roots.items() if node != root]
    )


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    pairs = [
        *pairwise(range(100)),
        *pairwise(shuffled),
        *((2500, node) for node in range(2000, 2400)),
    ]
    edges_df = literal_table(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )
    roots = smallest_reachable({node for pair in pairs for node in pair}, pairs)
    assert_rows_equal(
        connected_components(edges_df, edges_per_task=100),
        [row for row in roots.items() if row[0] != row[1]],
    )


def test_short_and_edge_case_texts_match_reference_fingerprints(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one\x0btwo",
        "a b c a b c",
        "É\xa0é x\x00y z",
        "w" * 100,
        generate_text(1, 900),
    ]
    rows = list(enumerate([*texts, generate_text(1, 900) + " more"]))
    result = near_duplicate_groups(make_texts_df(spark, rows))
    assert_rows_equal(
        result.selectExpr(
            "doc_id", "lpad(lower(hex(fingerprint)), 16, 0)", "component_id"
        ),
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize("large", [False, True])
def test_keeps_one_row_per_near_duplicate_group(spark, request, large):
    if large:
        request.getfixturevalue("low_broadcast_limit")
    expected = [
        (5, generate_text(1, 2000)),
        (7, generate_text(2)),
        (None, generate_text(3)),
        (7, generate_text(4)),
        (8, None),
    ]
    duplicates = [
        (6, generate_text(1, 2000) + " more"),
        (None, generate_text(1, 2000)),
        expected[1],
        expected[2],
        (9, ""),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_texts_df(spark, duplicates + expected)), expected
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")]
    )
    assert_rows_equal(
        queries.simhash_groups(spark, data_dir).drop("group_size"), expected
    )
