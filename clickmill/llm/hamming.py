"""Self-join 64-bit fingerprints by Hamming distance using binary tries.

Spark partitions the fingerprints into size-bounded tries so that every pair within the distance
threshold shares at least one trie. Each task then self-joins its tries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from clickmill.llm.arrays import changes
from clickmill.llm.components import EDGE_SCHEMA, find_component_roots
from clickmill.llm.frames import broadcast_if_small, choose_group_count, apply_per_group
from clickmill.scratch import materialize

_BITS = 64
_TRIE_KEY = ["mask", "prefix"]
_PAIRS_PER_STEP = 1 << 15


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_trie: int = 100_000
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. Each task
    reduces its pairs to a spanning forest, so even a dense group produces fewer edges than members.
    """
    members, n_members = _partition_into_tries(fingerprints, max_distance, max_trie)
    n_bins = choose_group_count(fingerprints.sparkSession, n_members, max_trie)
    binned = members.select(
        "mask", "fingerprint", pmod(xxhash64(*_TRIE_KEY), lit(n_bins)).alias("bin")
    )
    return apply_per_group(
        binned, "bin", partial(_spanning_forest, max_distance=max_distance), EDGE_SCHEMA
    )


def _partition_into_tries(
    fingerprints: DataFrame, max_distance: int, max_trie: int
) -> tuple[DataFrame, int]:
    """Return the trie membership rows and their count. Values in a trie agree on the bits of its ``mask``.

    By the pigeonhole principle, if the bits are split into ``max_distance + 1`` bands, two values within
    ``max_distance`` agree on an entire band. Each value is therefore assigned to one trie per band. Tries
    with more than ``max_trie`` values are split the same way on their unmasked bits until none is oversized.
    """
    n_bands = max_distance + 1
    # A trie with fewer unmasked bits than bands cannot be split, but holds at most 2**n_bands distinct values.
    max_trie = max(max_trie, 2**n_bands)
    pending, n_pending, masks = (
        fingerprints.withColumn("mask", _signed_long_literal(0)),
        fingerprints.count(),
        {0},
    )
    assigned_dfs, n_assigned = [], 0
    while n_pending or not assigned_dfs:
        refined = {mask: _refine_masks(mask, n_bands) for mask in masks}
        refined_by_mask = map_from_arrays(
            array(*map(_signed_long_literal, refined)),
            array(
                *(
                    array(*map(_signed_long_literal, group))
                    for group in refined.values()
                )
            ),
        )
        members = pending.select(
            "fingerprint", explode(refined_by_mask[col("mask")]).alias("mask")
        )
        members = members.withColumn(
            "prefix", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_tries = materialize(
            members.groupBy(*_TRIE_KEY).count().where(col("count") > max_trie)
        )
        oversized_by_mask = dict(oversized_tries.groupBy("mask").sum("count").collect())
        n_assigned += n_pending * n_bands - sum(oversized_by_mask.values())
        n_pending, masks = sum(oversized_by_mask.values()), {
            mask % 2**_BITS for mask in oversized_by_mask
        }
        if n_pending:
            oversized_tries = broadcast_if_small(oversized_tries)
            pending = materialize(members.join(oversized_tries, _TRIE_KEY, "left_semi"))
            members = members.join(oversized_tries, _TRIE_KEY, "left_anti")
        assigned_dfs.append(members)
    return reduce(DataFrame.unionByName, assigned_dfs), n_assigned


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> (_BITS - 1) << _BITS)).cast("long")


def _refine_masks(mask: int, n_bands: int) -> list[int]:
    unmasked_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    return [mask + sum(unmasked_bits[band::n_bands]) for band in range(n_bands)]


def _spanning_forest(group: pa.Table, max_distance: int) -> pa.Table:
    masks = group["mask"].to_numpy()
    fingerprints = group["fingerprint"].to_numpy()
    order = np.lexsort((fingerprints.view(np.uint64), fingerprints & masks, masks))
    masks = masks[order]
    fingerprints = fingerprints[order]
    trie_bounds = np.append(
        np.flatnonzero(changes(masks, fingerprints & masks)), len(fingerprints)
    )

    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(
        fingerprints.view(np.uint64), trie_bounds, max_distance
    ):
        roots = find_component_roots(
            len(nodes), roots[node_ids[left]], roots[node_ids[right]]
        )[roots]
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def find_close_pairs(
    values: np.ndarray, trie_bounds: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all values in the same trie that differ in at most ``budget`` bits.

    A trie is a segment of sorted, distinct values, and a node is the range of values with a common
    prefix. Node pairs are traversed one bit at a time. Taking different branches adds one to a pair's
    distance, and the pair is pruned once its distance exceeds ``budget``. The traversal is depth-first
    to bound memory usage.
    """
    zeros_before = np.zeros((_BITS, len(values) + 1), np.int32)
    for bit in range(_BITS):
        np.cumsum(
            values >> np.uint64(bit) & np.uint64(1) == 0, out=zeros_before[bit, 1:]
        )

    def split_nodes(bit: int, start: np.ndarray, end: np.ndarray) -> tuple:
        middle = start + zeros_before[bit, end] - zeros_before[bit, start]
        return (start, middle), (middle, end)

    starts, ends = trie_bounds[:-1], trie_bounds[1:]
    stack = [
        (
            _BITS - 1,
            np.stack([starts, ends, starts, ends, np.zeros_like(starts)]).astype(
                np.int32
            ),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        # A pair of leaves cannot branch further, so compute its Hamming distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        if (
            is_close := (left != right)
            & (np.bitwise_count(values[left] ^ values[right]) <= budget)
        ).any():
            yield left[is_close], right[is_close]
        if is_leaf_pair.all():
            continue

        left_start, left_end, right_start, right_end, parent_distance = pairs[
            :, ~is_leaf_pair
        ]
        child_pairs = []
        for left_bit, left in enumerate(split_nodes(bit, left_start, left_end)):
            for right_bit, right in enumerate(split_nodes(bit, right_start, right_end)):
                distance = parent_distance + (left_bit != right_bit)
                is_valid = (
                    (distance <= budget)
                    & (left[0] < left[1])
                    & (right[0] < right[1])
                    & (left[0] <= right[0])
                )
                child_pairs.append(np.stack([*left, *right, distance])[:, is_valid])
        stack.append((bit - 1, np.concatenate(child_pairs, axis=1)))
