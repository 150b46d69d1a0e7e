"""Distributed connected components for graphs too large for a single task's memory.

Large-star and small-star steps alternate until convergence (Kiveris et al., SoCC 2014). The
partition-aware variant (Park et al., ICDM 2016) links each node to the smallest known node in its
bin, and only that local minimum to the overall minimum. This avoids the data skew of linking a
huge component to a single node.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, lit, pmod, xxhash64

from clickmill.llm.arrays import changes
from clickmill.llm.frames import choose_group_count, apply_per_group
from clickmill.scratch import ScratchDir, materialize

EDGE_SCHEMA = "node long, parent long"


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node 0 to ``n_nodes - 1`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must match ``EDGE_SCHEMA``, with ``parent < node``.
    """
    spark = edges.sparkSession
    scratch = ScratchDir(spark, "edges")
    edges = scratch.materialize(edges)
    pending = edges.count()
    n_bins = choose_group_count(spark, 2 * pending, edges_per_task)

    def add_bins(df: DataFrame, centre_col: str, neighbour_col: str) -> DataFrame:
        bins = [
            pmod(xxhash64(name), lit(n_bins)) for name in (centre_col, neighbour_col)
        ]
        return df.select(centre_col, neighbour_col, *bins).toDF(
            "centre", "other", "bin", "other_bin"
        )

    while pending:
        symmetric_edges = add_bins(edges, "node", "parent").union(
            add_bins(edges, "parent", "node")
        )
        large_star = apply_per_group(
            symmetric_edges, "bin", partial(_contract_stars, large=True), EDGE_SCHEMA
        )
        small_star = apply_per_group(
            add_bins(large_star, "node", "parent"),
            "bin",
            partial(_contract_stars, large=False),
            EDGE_SCHEMA,
        )
        prev_scratch = scratch
        scratch = ScratchDir(spark, "edges")
        prev_edges = edges
        edges = scratch.materialize(small_star)
        pending = _edges_differ(prev_edges, edges)
        prev_scratch.delete()
    roots = materialize(
        apply_per_group(
            add_bins(edges, "node", "parent"),
            "bin",
            _resolve_roots,
            "node long, root long",
        )
    )
    scratch.delete()
    return roots


def _edges_differ(before: DataFrame, after: DataFrame) -> bool:
    tagged_edges = before.withColumn("side", lit(1)).union(
        after.withColumn("side", lit(2))
    )
    return (
        tagged_edges.groupBy("node", "parent")
        .agg(bit_or("side").alias("sides"))
        .where("sides < 3")
        .count()
        > 0
    )


def _contract_stars(group: pa.Table, large: bool) -> pa.Table:
    """Run a large-star step on one bin if ``large`` is set, otherwise a small-star step.

    Large-star relinks each centre's larger neighbours; small-star relinks the centre and its smaller neighbours.
    """
    centre, neighbour, centre_bin, neighbour_bin = (
        column.to_numpy() for column in group.columns
    )
    centre, node, bins = (
        np.tile(centre, 2),
        np.append(neighbour, centre),
        np.append(neighbour_bin, centre_bin),
    )
    order = np.lexsort((node, bins, centre))
    centre = centre[order]
    node = node[order]
    bins = bins[order]

    is_new_centre = changes(centre)
    is_new_bin = changes(centre, bins)
    star_min = np.minimum.reduceat(node, np.flatnonzero(is_new_centre))[
        np.cumsum(is_new_centre) - 1
    ]
    bin_min = node[is_new_bin][np.cumsum(is_new_bin) - 1]
    parent = np.where(node == bin_min, star_min, bin_min)
    should_relink = node > centre if large else node > parent
    edges = np.unique(np.column_stack([node, parent])[should_relink], axis=0)
    return pa.table({"node": edges[:, 0], "parent": edges[:, 1]})


def _resolve_roots(group: pa.Table) -> pa.Table:
    """Resolve roots within one bin. After convergence, its edges contain the full path from each node to its root."""
    nodes, inverse = np.unique(
        [group["centre"].to_numpy(), group["other"].to_numpy()], return_inverse=True
    )
    roots = find_component_roots(len(nodes), *inverse.reshape(2, -1))
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})
