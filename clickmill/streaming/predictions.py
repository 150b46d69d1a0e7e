"""Streaming jobs for model inference and evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from clickmill.models.tensors import Tensors
from clickmill.operators.metrics import (
    filter_binary_predictions,
    bucket_counts,
    metrics_from_buckets,
)
from clickmill.operators.requests import score_requests
from clickmill.operators.scoring import ClickModel
from clickmill.runtime import map_batches, small_batches, spread
from clickmill.scratch import materialize, scratch_scope
from clickmill.sources import tfrecord
from clickmill.sources.versions import UpsertTable, VersionedTable
from clickmill.streaming.job import StreamingJob, state_on_disk


class RecordScorer(StreamingJob):
    """Scores TFRecord files from ``tfrecord.watch_files`` or a stream of ``file_path`` and ``content``.

    Sidecar files are ignored, and a corrupt file is read up to the first corrupt record. Each
    micro-batch's scores form one table version, which is committed at most once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "file_path string, record_no bigint, probability double"
        self._table = VersionedTable(spark, f"{folder}/scores", schema)

    def start(
        self, files_df: DataFrame, model: ClickModel, interval: str | None = None
    ) -> StreamingQuery:
        scorer = model.id_scorer()

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._table.has(batch_id):
                with scratch_scope(self.spark, "portion"):
                    records_df = tfrecord.read_samples(spread(batch_df), model.spec)
                    self._table.commit(scorer.score(records_df), batch_id)

        with small_batches(self.spark):
            return self._start(
                tfrecord.record_files(files_df).writeStream.foreachBatch(score_batch),
                interval,
            )

    def read(self) -> DataFrame:
        return self._table.read_all()


def _deduplicate_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``request_id``. Streaming only deduplicates post-shuffle, so retries cause skew."""
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])


class RequestScorer(StreamingJob):
    """Writes exactly one response per ``request_id``, with its predictions or a rejection reason.

    Duplicates can arrive at any time, so the state retains every id and is stored on disk.
    """

    _SCHEMA = "request_id bigint, received_at timestamp_ntz, status string, predictions array<double>"

    def start(
        self, requests_df: DataFrame, tensors: Tensors, interval: str | None = None
    ) -> StreamingQuery:
        status = coalesce("reason", lit("ok")).alias("status")
        deduped_df = map_batches(requests_df, _deduplicate_locally, requests_df.schema)
        responses_df = score_requests(deduped_df, tensors).select(
            "request_id", "received_at", status, "predictions"
        )
        writer = responses_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/responses"
        )
        with state_on_disk(self.spark):
            return self._start(writer, interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/responses")


class ValidationMetrics(StreamingJob):
    """Maintains each run's log loss and 200-threshold AUC. State is limited to 199 rows of counts per run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        buckets_schema = "run_id bigint, bucket int, n_positive bigint, n_negative bigint, loss_sum double"
        self._buckets = UpsertTable(
            spark, f"{folder}/buckets", buckets_schema, ["run_id", "bucket"]
        )
        metrics_schema = "run_id bigint, n_rows bigint, log_loss double, auc double"
        self._table = UpsertTable(
            spark, f"{folder}/metrics", metrics_schema, ["run_id"]
        )

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start_updates(
            bucket_counts(filter_binary_predictions(df), ["run_id"]),
            self._save,
            interval,
        )

    def _save(self, updates_df: DataFrame) -> None:
        """Upsert the updated bucket counts, then recompute and upsert metrics for the affected runs only."""
        with scratch_scope(self.spark, "portion"):
            updates_df = materialize(updates_df)
            self._buckets.merge(updates_df)
            metrics_df = metrics_from_buckets(
                self._buckets.current(updates_df.select("run_id")), ["run_id"]
            )
            self._table.merge(
                metrics_df.selectExpr("run_id", "n_rows", "loss AS log_loss", "auc")
            )

    def read(self) -> DataFrame:
        return self._table.current()
