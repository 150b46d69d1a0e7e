"""Aggregate the workers' partial results: named scalars and arrays that are summed over all blocks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Totals = dict[str, np.ndarray | float]

SCHEMA = "totals binary"

# Approximate limit on the number of partial results that any task or the driver receives.
_FAN_IN = 12


def merge(partials: Iterable[Totals]) -> Totals:
    totals: Totals = {}
    for partial in partials:
        totals |= {
            name: totals[name] + value if name in totals else value
            for name, value in partial.items()
        }
    return totals


def serialize_totals(totals: Totals) -> pa.Array:
    return pa.array([pickle.dumps(totals)])


def add_up(partials_df: DataFrame, n_partials: int) -> Totals:
    """Sum the partial results in the ``totals`` column, using tree aggregation when there are many."""
    partials_df = partials_df.select("totals")
    if n_partials <= _FAN_IN:
        return merge(
            pickle.loads(payload.as_buffer())
            for payload in partials_df.toArrow()["totals"]
        )
    partition_totals = partials_df.rdd.mapPartitions(
        lambda rows: [merge(pickle.loads(row.totals) for row in rows)]
    )
    return partition_totals.treeAggregate(
        {}, _merge_pair, _merge_pair, depth=math.ceil(math.log(n_partials, _FAN_IN))
    )


def _merge_pair(left: Totals, right: Totals) -> Totals:
    return merge([left, right])
