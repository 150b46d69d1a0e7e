"""Queries that run a streaming job over all available input and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.columns import other_columns
from clickmill.operators.wide import pack_singles
from clickmill.queries.inputs import load_click_model, point_models
from clickmill.scratch import scratch_path
from clickmill.sources.tables import read_spec, read_table, stream_table
from clickmill.streaming.logs import HourlyClickRate, LogEncoder, VocabularyUpdater
from clickmill.streaming.predictions import (
    RecordScorer,
    RequestScorer,
    ValidationMetrics,
)


def stream_encode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming log lines into TFRecord shards."""
    spec = read_spec(spark, data_dir)
    vocabulary = read_table(spark, data_dir, "stored_vocabulary")
    job = LogEncoder(spark, scratch_path(spark, "stream"), vocabulary, spec)
    job.start(stream_table(spark, data_dir, "sample_logs")).awaitTermination()
    records = pack_singles(job.read(), spec)
    return records.select("line_id", *other_columns(records, "line_id"))


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to out-of-vocabulary values in incoming log lines."""
    spec = read_spec(spark, data_dir)
    vocabulary = read_table(spark, data_dir, "stored_vocabulary")
    job = VocabularyUpdater(spark, scratch_path(spark, "stream"), vocabulary, spec)
    job.start(stream_table(spark, data_dir, "sample_logs")).awaitTermination()
    return job.read()


def stream_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lines, samples and clicks per split and hour."""
    job = HourlyClickRate(spark, scratch_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, "sample_logs")).awaitTermination()
    return job.read()


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming TFRecord files with the saved DeepFM model."""
    job = RecordScorer(spark, scratch_path(spark, "stream"))
    job.start(
        stream_table(spark, data_dir, "export_files"),
        load_click_model(spark, data_dir, "deepfm"),
    ).awaitTermination()
    return job.read()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming prediction requests with the latest point model."""
    models = point_models(spark, data_dir)
    job = RequestScorer(spark, scratch_path(spark, "stream"))
    job.start(
        stream_table(spark, data_dir, "predict_requests"), models[max(models)]
    ).awaitTermination()
    return job.read()


def stream_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each run's loss and AUC from incoming predictions."""
    job = ValidationMetrics(spark, scratch_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, "eval_predictions")).awaitTermination()
    return job.read()
