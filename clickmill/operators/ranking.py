"""Consecutive row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from clickmill.scratch import materialize


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    few_groups: bool = False,
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the ``group_size``.

    A window over ``by`` would sort a whole group in one task. Instead, rows are range-partitioned,
    so a large group spans many partitions. Rows are numbered within each partition, then offset by
    a running total of the counts (one row per partition and group). The partitioned data is
    materialized first, because the range boundaries are sampled and must be the same for both reads.
    Sampling scans ``df`` an extra time, so cache it if it is expensive to compute.

    Set ``few_groups`` if the number of groups does not grow with the row count. The offsets are
    then broadcast, which avoids shuffling the data again.
    """
    sort_keys = [*by, *order_cols]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*by)
    counts_df = partitioned_df.groupBy("_slice", *by).agg(
        F.min("_row").alias("_first"), count("*").alias("_n")
    )
    offsets_df = counts_df.select(
        struct("_slice", *by).alias("_part"),
        (
            F.sum("_n").over(group_window.orderBy("_slice")) - col("_n") - col("_first")
        ).alias("_shift"),
        F.sum("_n").over(group_window).alias("group_size"),
    )
    join_condition = [
        col(name).eqNullSafe(col("_part")[name]) for name in ("_slice", *by)
    ]
    position = (col("_row") + col("_shift")).alias("position")
    joined_df = partitioned_df.join(
        broadcast(offsets_df) if few_groups else offsets_df, join_condition, "left"
    )
    return joined_df.select(*df.columns, position, "group_size")


def top_n_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``key``, with a 0-based ``row_no``.

    Each task keeps only its local top ``n`` rows.
    """
    other_cols = [name for name in df.columns if name != key]
    top_df = (
        df.orderBy(key)
        .limit(n)
        .agg(sort_array(collect_list(struct(key, *other_cols))).alias("_rows"))
    )
    return top_df.select(posexplode("_rows").alias("row_no", "_row")).select(
        "row_no", "_row.*"
    )
