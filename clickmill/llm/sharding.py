"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

The sequential algorithm assigns each row to the first virtual node clockwise from its key hash
whose shard has capacity. Any insertion order is valid, so we use one that parallelises: rows are
hashed into rounds (``turns``) and ordered by ring arc within each round. The row count of each
(round, arc) cell then determines every assignment, and rows are shuffled only once, to number them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    xxhash64,
)

from clickmill.llm.arrays import lists, mix64
from clickmill.llm.frames import AliasedFrame


class HashRing:
    """Consistent-hash ring of virtual nodes in clockwise order. A shard's nodes are independent of other shards."""

    def __init__(self, shards: int, virtual_nodes: int, seed: int) -> None:
        shard_ids, replicas = np.divmod(
            np.arange(shards * virtual_nodes), virtual_nodes
        )
        points = mix64(
            mix64(shard_ids << 32 | replicas) + np.uint64(seed % 2**64)
        ).view(np.int64)
        order = np.argsort(points)
        self.points = points[order]
        self.owners = shard_ids[order]

    def with_arc(self, df: DataFrame) -> DataFrame:
        """Add an ``arc`` column holding the index of the first node at or after each row's ``point``."""
        sector_bits = len(self.points).bit_length()
        sectors = np.arange(1 << sector_bits) - (1 << sector_bits - 1)
        bounds = np.append(
            np.searchsorted(self.points, sectors << 64 - sector_bits), len(self.points)
        )
        sector_lookup = pa.table(
            {
                "sector": sectors,
                "first_node": bounds[:-1],
                "nodes": lists(bounds, self.points),
            }
        )
        node_offset = size(F.filter("nodes", lambda node: node < col("point")))
        return (
            df.withColumn("sector", shiftright("point", 64 - sector_bits))
            .join(broadcast(df.sparkSession.createDataFrame(sector_lookup)), "sector")
            .select(
                *df.columns,
                ((col("first_node") + node_offset) % len(self.points)).alias("arc"),
            )
        )


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 128,
    turns: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard``, its consecutive ``slot`` in that shard, and the ``home_shard`` its key hashes to.

    With no ``slack``, shard row counts differ by at most one. Otherwise a shard holds up to
    ``1 + slack`` times the mean, rounded up, and fewer rows overflow their home shard. Adding a
    shard remaps ``home_shard`` only to the new shard and moves few other rows.

    The assignment plan has about ``shards * virtual_nodes * turns`` rows regardless of input size.
    Each cell is numbered by a single task; increase ``turns`` to make the cells smaller.

    Null keys are treated like any other key. Rows with the same key share a home shard and overflow
    as usual; the ``spread_by`` columns act as a salt that distributes them across rounds. Duplicate
    rows each get their own slot. Empty input produces empty output. The input is read twice, so it
    must be deterministic. Text length does not affect balancing. Other columns are preserved unless
    an output column has the same name.
    """
    if min(shards, virtual_nodes, turns) < 1 or slack < 0:
        raise ValueError(
            "shards, virtual nodes and turns must be positive, and the slack not negative"
        )
    aliased = AliasedFrame(df)
    ring = HashRing(shards, virtual_nodes, seed)
    key_hash = xxhash64(lit(seed), aliased[key])
    salted_hash = xxhash64(key_hash, *(aliased[name] for name in spread_by))
    bucketed_df = ring.with_arc(
        aliased.rows.withColumns({"point": key_hash, "draw": salted_hash})
    )
    bucketed_df = bucketed_df.withColumn(
        "cell", pmod("draw", lit(turns)) * len(ring.points) + col("arc")
    )

    cell_counts = (
        bucketed_df.groupBy("cell").count().toArrow().sort_by("cell").to_pydict()
    )
    plan_df = _build_shard_plan(
        df.sparkSession,
        ring,
        cell_counts,
        _shard_capacities(sum(cell_counts["count"]), shards, slack),
    )

    cell_window = Window.partitionBy("cell").orderBy(
        "draw", aliased.tie_break(key, *spread_by)
    )
    numbered_df = bucketed_df.withColumn("place", row_number().over(cell_window) - 1)
    assigned_df = numbered_df.join(broadcast(plan_df), "cell").where(
        "place >= start and place < end"
    )
    assigned_df = assigned_df.withColumn(
        "slot", col("first_slot") + col("place") - col("start")
    )
    return aliased.restore(assigned_df, "shard", "slot", "home_shard")


def write_shards(sharded_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``assign_shards`` output as Parquet partitioned by ``shard``, with files and rows ordered by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.mode(mode).partitionBy("shard").parquet(path)


def _shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def _build_shard_plan(
    spark: SparkSession,
    ring: HashRing,
    cell_counts: dict[str, list[int]],
    capacities: list[int],
) -> DataFrame:
    """Map each cell's row ranges ``[start, end)`` to a shard and starting slot."""
    node_shards = ring.owners.tolist()
    loads = [0] * len(capacities)
    assignments = []
    # A full shard never regains capacity, so each arc resumes probing from its last node.
    probe_nodes = list(range(len(node_shards)))
    for cell, count in zip(cell_counts["cell"], cell_counts["count"]):
        arc, start = cell % len(node_shards), 0
        while start < count:
            shard = node_shards[probe_nodes[arc]]
            if n_assigned := min(count - start, capacities[shard] - loads[shard]):
                assignments.append(
                    (
                        cell,
                        start,
                        start + n_assigned,
                        loads[shard],
                        shard,
                        node_shards[arc],
                    )
                )
                loads[shard] += n_assigned
                start += n_assigned
            else:
                probe_nodes[arc] = (probe_nodes[arc] + 1) % len(node_shards)
    columns = ["cell", "start", "end", "first_slot", "shard", "home_shard"]
    plan_df = spark.createDataFrame(
        pa.table(
            list(np.array(assignments, np.int64).reshape(-1, len(columns)).T), columns
        )
    )
    return plan_df.withColumns(
        {name: col(name).cast("int") for name in ("shard", "home_shard")}
    )
