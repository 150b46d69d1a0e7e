"""Skew-aware left join against a lookup table of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct

from clickmill.runtime import max_broadcast_rows
from clickmill.scratch import materialize

# Fraction of rows sampled to detect hot keys. Sampling affects only a row's join strategy, not the result.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    width: int | None = None,
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is counted and broadcast if it is within the session's limit. Otherwise only its
    hot-key entries are broadcast. Rows with hot keys, usually the majority, avoid the shuffle, and
    the long tail is shuffled without the skewed keys that could overload a task. This takes three
    scans of ``df``, so it is materialized first.

    ``expand`` derives the rows to join from a more compact input, for example by exploding samples into tokens.
    Only the compact input is materialized. ``width`` is the lookup table's cell count per row, if it holds arrays.

    ``partition_by`` names the columns of ``df`` by which the caller will group the result. For broadcast
    joins, rows are repartitioned before they are expanded and joined, which keeps the shuffle small.
    """

    def maybe_repartition(input_df: DataFrame) -> DataFrame:
        return input_df.repartition(*partition_by) if partition_by else input_df

    join_keys = list(join_keys)
    limit = max_broadcast_rows(lookup_df, width)
    if lookup_df.count() <= limit:
        return expand(maybe_repartition(df)).join(
            broadcast(lookup_df), join_keys, "left"
        )

    df = materialize(df)
    key_counts_df = (
        expand(df)
        .select(*join_keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .count()
    )
    hot_keys_df = materialize(
        key_counts_df.orderBy(desc("count"))
        .limit(min(limit, _MAX_HOT_KEYS))
        .drop("count")
    )
    hot_lookup_df = lookup_df.join(broadcast(hot_keys_df), join_keys, "left_semi")
    filter_df = broadcast(hot_keys_df.select(struct(*join_keys).alias("_hot")))
    is_hot = [col(key).eqNullSafe(col("_hot")[key]) for key in join_keys]
    hot_df = (
        expand(maybe_repartition(df))
        .join(filter_df, is_hot, "left_semi")
        .join(broadcast(hot_lookup_df), join_keys, "left")
    )
    cold_df = (
        expand(df)
        .join(filter_df, is_hot, "left_anti")
        .join(lookup_df, join_keys, "left")
    )
    return hot_df.unionByName(maybe_repartition(cold_df))
