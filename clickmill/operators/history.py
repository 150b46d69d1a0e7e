"""Queries over the training history, which has one entry per run, epoch and metric.

A restarted run logs its epochs again, so entries are deduplicated to the latest one per key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    concat,
    count,
    first,
    isnan,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from clickmill.functions import json
from clickmill.functions.times import format_compact_timestamp
from clickmill.operators.columns import other_columns
from clickmill.operators.lookup import lookup_join
from clickmill.scratch import materialize

ENTRY_KEY = ("run_id", "epoch", "metric")

# Epochs replayed per run in each pass. Up to this limit, Spark applies the window group limit before the shuffle.
_EPOCHS_PER_PAGE = 1000


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` consecutive epochs that do not improve on the best value by more than ``min_delta``."""

    min_delta: float = 1e-3
    patience: int = 5

    def improves(
        self, value: float | Column, best_value: float | Column
    ) -> bool | Column:
        return value - self.min_delta > best_value


def latest_entries(history_df: DataFrame) -> DataFrame:
    """Return the latest entry for each run, epoch and metric, breaking ties by the highest ``entry_id``."""
    latest_entry = max_by(
        struct(*other_columns(history_df, *ENTRY_KEY)), struct("logged_at", "entry_id")
    )
    return (
        history_df.groupBy(*ENTRY_KEY)
        .agg(latest_entry.alias("_entry"))
        .select(*ENTRY_KEY, "_entry.*")
    )


def run_name() -> Column:
    """Build the name of a run's log directory, such as ``deepfm_res/20240305-071500``."""
    return concat(
        "model_name", lit("_res/"), format_compact_timestamp(col("started_at"))
    )


def _get_metric_series(history_df: DataFrame, metric: str) -> DataFrame:
    return latest_entries(history_df.where(col("metric") == metric)).where(
        "metric_value IS NOT NULL"
    )


def _replay_page(
    entries_df: DataFrame, early_stopping: EarlyStopping, page_size: int
) -> DataFrame:
    """Update each run's early stopping ``state`` with its first ``page_size`` entries."""

    def update_state(state: Column, entry: Column) -> Column:
        value = entry["metric_value"]
        base = state.withField("n_epochs", state["n_epochs"] + 1)
        improved = (
            base.withField("best_epoch", entry["epoch"])
            .withField("best", value)
            .withField("waited", lit(0))
        )
        not_improved = base.withField("waited", state["waited"] + 1)
        return (
            when(state["stopped_epoch"].isNotNull(), state)
            .when(
                ~isnan(value) & early_stopping.improves(value, state["best"]), improved
            )
            .when(state["waited"] + 1 < early_stopping.patience, not_improved)
            .otherwise(not_improved.withField("stopped_epoch", entry["epoch"]))
        )

    rank = row_number().over(Window.partitionBy("run_id").orderBy("epoch"))
    page = sort_array(collect_list(struct("epoch", "metric_value")))
    pages_df = (
        entries_df.withColumn("_rank", rank)
        .where(col("_rank") <= page_size)
        .groupBy("run_id")
        .agg(first("state").alias("state"), page.alias("page"))
    )
    replayed_df = pages_df.withColumn(
        "state", aggregate("page", col("state"), update_state)
    )
    needs_next_page = (size("page") == page_size) & col("state.stopped_epoch").isNull()
    return replayed_df.select(
        "run_id",
        "state",
        when(needs_next_page, array_max("page.epoch")).alias("resume_after"),
    )


def best_epochs(
    history_df: DataFrame,
    metric: str = "val_auc",
    early_stopping: EarlyStopping = EarlyStopping(),
    page_size: int = _EPOCHS_PER_PAGE,
) -> DataFrame:
    """Replay early stopping to get each run's ``best_epoch``, ``best_value``, ``stopped_epoch`` and ``n_epochs``.

    Early stopping is sequential, so a run's epochs are aggregated in order, one page at a time. Only runs
    that fill a page without stopping need another pass.
    """
    series_df = _get_metric_series(
        history_df.select(*ENTRY_KEY, "entry_id", "logged_at", "metric_value"), metric
    )
    null_epoch = lit(None).cast("int")
    initial_state = struct(
        lit(-math.inf).alias("best"),
        null_epoch.alias("best_epoch"),
        null_epoch.alias("stopped_epoch"),
        lit(0).alias("waited"),
        lit(0).alias("n_epochs"),
    )
    runs_df = states_df = materialize(
        _replay_page(
            series_df.withColumn("state", initial_state), early_stopping, page_size
        )
    )
    while not (pending_df := runs_df.where("resume_after IS NOT NULL")).isEmpty():
        remaining_df = lookup_join(series_df, pending_df, ["run_id"]).where(
            "epoch > resume_after"
        )
        runs_df = materialize(_replay_page(remaining_df, early_stopping, page_size))
        states_df = states_df.unionByName(runs_df)
    final_df = (
        states_df.groupBy("run_id")
        .agg(max_by("state", "state.n_epochs").alias("state"))
        .select("run_id", "state.*")
    )
    best_value = when(col("best_epoch").isNotNull(), col("best"))
    return final_df.select(
        "run_id",
        "best_epoch",
        best_value.alias("best_value"),
        "stopped_epoch",
        "n_epochs",
    )


def best_trials(history_df: DataFrame, metric: str = "val_auc") -> DataFrame:
    """Return each study's trial count and the entry with the highest metric, with its ``lr`` and ``optimizer``.

    Ties are broken by the lowest ``run_id``, then the earliest epoch.
    """
    entries_df = _get_metric_series(history_df, metric).where(
        "study_id IS NOT NULL AND NOT isnan(metric_value)"
    )
    sort_key = struct(
        (-col("metric_value")).alias("rank"),
        "run_id",
        "epoch",
        "metric_value",
        "settings",
    )
    trials_df = entries_df.groupBy("study_id", "run_id").agg(
        F.min(sort_key).alias("best")
    )
    studies_df = trials_df.groupBy("study_id").agg(
        count("*").alias("n_trials"), F.min("best").alias("best")
    )
    return studies_df.withColumn(
        "_settings", json.parse_object(col("best.settings"), ["lr", "optimizer"])
    ).select(
        "study_id",
        "n_trials",
        "best.run_id",
        "best.epoch",
        col("best.metric_value").alias(metric),
        json.as_number(col("_settings.lr")).alias("lr"),
        json.as_string(col("_settings.optimizer")).alias("optimizer"),
    )
