"""Scaling, splitting, shuffling, batching and sharding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.features import TRAIN
from clickmill.functions.tokens import extract_label
from clickmill.operators import batching, dense_inputs, sampling
from clickmill.operators.batching import FILE_KEY, FILE_BATCH_KEY
from clickmill.operators.encoding import encode
from clickmill.operators.wide import widen_ids
from clickmill.plans.conversions import write_worker_shards
from clickmill.queries.inputs import valid_log_lines, samples
from clickmill.scratch import scratch_path
from clickmill.sources.tables import read_spec, read_table

_EPOCHS = 5
_WORKERS = 5


def scale_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each image's pixel values to [0, 1]."""
    return dense_inputs.scale_images(
        read_table(spark, data_dir, "digit_images").drop("split")
    )


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the valid points by 2 and hold out 33% of them for validation."""
    points = dense_inputs.prepare_valid_points(
        read_table(spark, data_dir, "labelled_points")
    )
    return sampling.hold_out(points, "point_id").rows


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled position of every training sample in each of five epochs."""
    train = (
        valid_log_lines(spark, data_dir).where(col("split") == TRAIN).select("line_id")
    )
    return sampling.shuffle_epochs(train, "line_id", _EPOCHS).select(
        "epoch", "line_id", "position"
    )


def batch_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each log file's samples and labels into batches of 2048."""
    labelled = valid_log_lines(spark, data_dir).select(
        *FILE_KEY, "line_id", extract_label(col("line")).alias("label")
    )
    columns = {"line_id": "line_ids", "label": "labels"}
    return batching.aggregate_batches(
        batching.with_file_batches(labelled), FILE_BATCH_KEY, columns
    )


def global_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid training image to a global batch and worker (six workers, 64 images each per step)."""
    train = read_table(spark, data_dir, "digit_images").where(col("split") == TRAIN)
    images = train.where(dense_inputs.is_valid_image())
    batched = batching.with_global_batches(
        images.select("split", "image_id"), ["image_id"], per_worker=64, workers=6
    )
    return batched.select("image_id", "position", "batch_no", "worker", "batch_size")


def pad_to_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sample's multi-valued features and pad each to its maximum length in the batch."""
    multi_spec = read_spec(spark, data_dir).multis
    vocabulary = read_table(spark, data_dir, "stored_vocabulary")
    encoded = encode(
        samples(spark, data_dir, "line_id", *FILE_KEY).drop("label"),
        vocabulary,
        multi_spec,
    )
    batched = batching.with_file_batches(encoded).select(
        "line_id", *FILE_BATCH_KEY, "tokens"
    )
    return batching.pad_to_batch(
        widen_ids(batched, multi_spec, pad=False), multi_spec, FILE_BATCH_KEY
    ).drop(*FILE_KEY)


def shard_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples partitioned by split and worker, and return their shard assignments."""
    shards = write_worker_shards(
        samples(spark, data_dir, "line_id", *FILE_KEY),
        scratch_path(spark, "shards"),
        _WORKERS,
    )
    return shards.select("line_id", "split", "batch_index", "worker")


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch that each of five workers reads at every step of five epochs."""
    batched = batching.with_file_batches(
        valid_log_lines(spark, data_dir).select(*FILE_KEY, "line_id")
    )
    return batching.epoch_schedule(
        batching.assign_batches_to_workers(batched, _WORKERS), _WORKERS, _EPOCHS
    )
