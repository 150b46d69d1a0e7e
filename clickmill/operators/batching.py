"""Batching, worker sharding and epoch scheduling, represented as columns rather than iterator state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from clickmill.features import TRAIN, FeatureSpec
from clickmill.functions.arrays import pad_array_sql
from clickmill.operators.columns import other_columns_sql
from clickmill.operators.ranking import with_position
from clickmill.runtime import cached

FILE_KEY = ("split", "source_file")
FILE_BATCH_KEY = (*FILE_KEY, "batch_no")


def _div(dividend: Column, divisor: int) -> Column:
    """Integer division that stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))


def with_batches(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], size: int
) -> DataFrame:
    """Batch each group, adding ``position``, ``batch_no`` and ``batch_size``. The final partial batch is kept."""
    batch_no = _div(col("position"), size)
    batch_size = least(lit(size), col("group_size") - batch_no * size).cast("int")
    with cached(df):
        numbered = with_position(df, group_by, order_by)
    return numbered.withColumns({"batch_no": batch_no, "batch_size": batch_size}).drop(
        "group_size"
    )


def with_file_batches(samples: DataFrame, size: int = 2048) -> DataFrame:
    """Split each log file's samples into batches, ordered by ``line_id``."""
    return with_batches(samples, FILE_KEY, ["line_id"], size)


def with_global_batches(
    df: DataFrame, order_by: Sequence[str], per_worker: int, workers: int
) -> DataFrame:
    """Divide each ``split`` into batches of ``per_worker * workers`` rows and assign each row a ``worker``."""
    batched = with_batches(df, ["split"], order_by, per_worker * workers)
    return batched.withColumn(
        "worker", (_div(col("position"), per_worker) % workers).cast("int")
    )


def aggregate_batches(
    batched: DataFrame, batch_key: Sequence[str], aliases: dict[str, str]
) -> DataFrame:
    """Return one row per batch, with ``n_samples`` and an ordered array per column in ``aliases`` (name to alias)."""
    sorted_rows = sort_array(collect_list(struct("position", *aliases)))
    arrays = [col("_members")[name].alias(alias) for name, alias in aliases.items()]
    aggregated = batched.groupBy(*batch_key).agg(sorted_rows.alias("_members"))
    return aggregated.select(*batch_key, F.size("_members").alias("n_samples"), *arrays)


def pad_to_batch(
    wide_df: DataFrame, spec: FeatureSpec, batch_key: Sequence[str]
) -> DataFrame:
    """Zero-pad each multi-valued feature to its maximum length in the batch, or to ``maxlen`` if that is greater."""
    multis = spec.multis
    batch_window = Window.partitionBy(*batch_key)
    max_lengths = [
        expr(f"max(size({name}))").over(batch_window).alias(f"_{name}")
        for name in multis.names
    ]
    padded = [
        f"{pad_array_sql(f.name, f'greatest(_{f.name}, {f.maxlen})')} AS {f.name}"
        for f in multis
    ]
    passthrough_cols = other_columns_sql(wide_df, *multis.names)
    return wide_df.select("*", *max_lengths).selectExpr(*passthrough_cols, *padded)


def assign_batches_to_workers(batched: DataFrame, workers: int) -> DataFrame:
    """Number the file batches of each split and assign them to workers round-robin.

    Returns one row per batch, with its ``batch_index``, ``worker`` and ``n_samples``.
    """
    batches = batched.select(
        *FILE_BATCH_KEY, col("batch_size").alias("n_samples")
    ).distinct()
    index = col("position")
    return with_position(batches, ["split"], ["source_file", "batch_no"]).select(
        *batches.columns,
        index.alias("batch_index"),
        (index % workers).cast("int").alias("worker"),
    )


def epoch_schedule(
    assignments: DataFrame,
    workers: int,
    epochs: int,
    batch_size: int = 2048,
    steps: int | None = None,
) -> DataFrame:
    """Return the batch that each worker reads at each ``step`` of each ``epoch``.

    Workers cycle through their assigned batches. Training resumes where the previous epoch ended, while
    validation restarts. If ``steps`` is omitted, the epoch length is derived from the split's size.
    Steps are generated per batch, so no single task has to enumerate a whole epoch.
    """
    split_totals = assignments.groupBy("split").agg(
        F.sum("n_samples").alias("_samples"), count("*").alias("_batches")
    )
    default_steps = _div(
        greatest(_div(col("_samples"), batch_size) + 1, lit(workers)), workers
    )
    n_steps = default_steps if steps is None else lit(steps).cast("bigint")
    cycle_length = _div(col("_batches") - col("worker") + workers - 1, workers)
    epoch_offset = when(col("split") == TRAIN, col("epoch") * n_steps).otherwise(0)
    first_step = pmod(_div(col("batch_index"), workers) - epoch_offset, cycle_length)
    return (
        assignments.join(broadcast(split_totals), "split")
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn(
            "step",
            explode(
                when(
                    first_step < n_steps,
                    sequence(first_step, n_steps - 1, cycle_length),
                )
            ),
        )
        .select("split", "epoch", "worker", "step", "batch_index", "n_samples")
    )
