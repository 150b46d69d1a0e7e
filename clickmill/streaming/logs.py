"""Streaming jobs that process log lines (``line_id``, ``split``, ``logged_at``, ``line``)."""

from __future__ import annotations

import json
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickmill.features import SPLITS, FeatureSpec
from clickmill.functions.times import hour_start
from clickmill.operators.encoding import Encoder
from clickmill.operators.log_reports import click_rate
from clickmill.operators.parsing import (
    feature_values,
    parse_lines,
    split_valid_and_malformed,
    with_raw_values,
)
from clickmill.operators.vocabulary import get_max_ids, assign_value_ids
from clickmill.plans.training_set import TrainingSet
from clickmill.runtime import run_concurrently, spread
from clickmill.scratch import materialize, scratch_scope
from clickmill.sources import tfrecord
from clickmill.sources.tables import replace_table
from clickmill.sources.versions import MergedTable, UpsertTable
from clickmill.streaming.job import StreamingJob

_RECORDS_PER_SHARD = 100_000


class LogEncoder(StreamingJob):
    """Encodes lines with a fixed vocabulary, appends them as TFRecord shards and quarantines malformed lines.

    File names are derived from the batch id, and the shard count from the batch size. Replaying a
    micro-batch with the same ``min_shards`` is therefore idempotent: it overwrites exactly its own files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: DataFrame,
        spec: FeatureSpec,
        min_shards: int = 8,
    ) -> None:
        super().__init__(spark, folder)
        self.output = TrainingSet.under(folder)
        self._encoder = Encoder(vocabulary, spec)
        self._spec = spec
        self._least_shards = min_shards

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(lines_df.writeStream.foreachBatch(self.append), interval)

    def append(self, lines_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark, "portion"):
            samples_df, malformed_df = split_valid_and_malformed(spread(lines_df))
            split_dfs = self._encoder.encode_splits(
                samples_df.select("line_id", "split", "label", "tokens")
            )

            def write_split(split: str) -> None:
                n_samples = samples_df.where(col("split") == split).count()
                folder = self.output.shard_folders[split]
                n_shards = max(self._least_shards, n_samples // _RECORDS_PER_SHARD)
                tfrecord.write_samples(
                    split_dfs[split],
                    self._spec,
                    folder,
                    n_shards,
                    "append",
                    f"batch-{batch_id:08d}",
                )

            write_quarantine = partial(
                replace_table,
                malformed_df,
                f"{self.output.quarantine}/batch={batch_id}",
            )
            run_concurrently(
                self.spark,
                write_quarantine,
                *(partial(write_split, split) for split in SPLITS),
            )

    def read(self) -> DataFrame:
        return self.output.records(
            self.spark, {"line_id": "int64"} | self._spec.record_types
        )


class VocabularyUpdater(StreamingJob):
    """Assigns ids to values missing from a base vocabulary and records when each was first logged.

    A micro-batch commits only new entries and existing entries with an earlier timestamp. Values are
    looked up in the stored entries first, so replays are idempotent. Each commit stores the maximum
    ids in its metadata and the next commit continues from them, so no id is assigned twice.
    """

    _ENTRY = ("feature", "raw_value")

    def __init__(
        self, spark: SparkSession, folder: str, base_df: DataFrame, spec: FeatureSpec
    ) -> None:
        super().__init__(spark, folder)
        schema = "feature string, raw_value string, first_logged_at timestamp_ntz, value_id bigint"
        self._additions = MergedTable(
            spark, f"{folder}/additions", schema, self._earliest
        )
        self._base = base_df.select(*self._ENTRY, "value_id")
        self._spec = spec

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(
            lines_df.writeStream.foreachBatch(lambda batch_df, _: self.merge(batch_df)),
            interval,
        )

    def merge(self, lines_df: DataFrame) -> None:
        values_df = feature_values(
            parse_lines(spread(lines_df.select("logged_at", "line"))), self._spec
        )
        first_seen_df = with_raw_values(
            values_df.groupBy("token").agg(F.min("logged_at").alias("first_logged_at"))
        )
        with scratch_scope(self.spark, "portion"):
            unmatched_df = materialize(
                first_seen_df.join(self._base, list(self._ENTRY), "left_anti")
            )
            existing_df = self._additions.current(unmatched_df.select(*self._ENTRY))
            existing_df = existing_df.withColumnRenamed("first_logged_at", "saved_at")
            joined_df = materialize(
                unmatched_df.join(existing_df, list(self._ENTRY), "left")
            )
            updates_df = joined_df.where(
                "value_id IS NOT NULL AND NOT least(first_logged_at, saved_at) <=> saved_at"
            )
            inserts_df = joined_df.where("value_id IS NULL").drop("value_id")
            max_ids = self._largest_ids()
            insert_counts = dict(inserts_df.groupBy("feature").count().collect())
            new_max_ids = {
                name: max_id + insert_counts.get(name, 0)
                for name, max_id in max_ids.items()
            }
            entries_df = (
                assign_value_ids(inserts_df, max_ids)
                .unionByName(updates_df)
                .drop("saved_at")
            )
            self._additions.merge(entries_df, json.dumps(new_max_ids))

    @cached_property
    def _largest_base_ids(self) -> dict[str, int]:
        return get_max_ids(self._base, self._spec)

    def _largest_ids(self) -> dict[str, int]:
        max_ids = (
            json.loads(self._additions.note(version))
            if (version := self._additions.newest())
            else {}
        )
        return max_ids | {
            name: max(base_id, max_ids.get(name, 0))
            for name, base_id in self._largest_base_ids.items()
        }

    def _earliest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._ENTRY).agg(
            *(F.min(name).alias(name) for name in ("first_logged_at", "value_id"))
        )

    def read(self) -> DataFrame:
        """Return the entries added by this job."""
        return self._additions.current()

    def vocabulary(self) -> DataFrame:
        """Return the union of the base vocabulary and the added entries."""
        return self._base.unionByName(self.read().drop("first_logged_at"))


class HourlyClickRate(StreamingJob):
    """Maintains line, sample and click counts per split and hour, with one state row per group."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "split string, hour_start timestamp_ntz, "
            "n_lines bigint, n_samples bigint, n_clicks bigint, click_rate double"
        )
        self._table = UpsertTable(
            spark, f"{folder}/counts", schema, ["split", "hour_start"]
        )

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        counts_df = click_rate(
            lines_df, ["split", hour_start(col("logged_at")).alias("hour_start")]
        )
        return self._start_updates(counts_df, self._table.merge, interval)

    def read(self) -> DataFrame:
        return self._table.current()
