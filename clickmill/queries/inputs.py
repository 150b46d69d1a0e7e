"""Input loaders shared by the queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.tokens import is_valid_sample
from clickmill.models.click import ClickNetwork
from clickmill.operators.parsing import parse_lines
from clickmill.operators.scoring import ClickModel
from clickmill.plans.serving import POINT_MODEL
from clickmill.runtime import run_concurrently, spread
from clickmill.scratch import scratch_path
from clickmill.sources import tfrecord
from clickmill.sources.model_store import (
    ModelStore,
    SavedModel,
    TensorsByVersion,
    stored_tensors,
)
from clickmill.sources.tables import read_spec, read_table


def log_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns and the text of each log line, partitioned across all cores."""
    return spread(read_table(spark, data_dir, "sample_logs").select(*columns, "line"))


def samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the given columns and the parsed label and tokens of each valid log line."""
    return parse_lines(log_lines(spark, data_dir, *columns))


def valid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid log lines unparsed, for queries that do not need tokens."""
    return read_table(spark, data_dir, "sample_logs").where(
        is_valid_sample(col("line"))
    )


def record_files(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns and the content of each exported TFRecord file, partitioned across all cores."""
    return spread(
        tfrecord.record_files(read_table(spark, data_dir, "export_files")).select(
            *columns, "content"
        )
    )


def load_click_model(
    spark: SparkSession, data_dir: str, name: str, version: int = 1
) -> ClickModel:
    tensors = stored_tensors(
        read_table(spark, data_dir, "dense_weights"), name, version
    )
    return ClickModel(
        ClickNetwork(name, tensors),
        read_spec(spark, data_dir).in_model,
        read_table(spark, data_dir, "embedding_weights"),
        read_table(spark, data_dir, "stored_vocabulary"),
    )


def point_models(spark: SparkSession, data_dir: str) -> TensorsByVersion:
    return TensorsByVersion(read_table(spark, data_dir, "dense_weights"), POINT_MODEL)


def create_point_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Create a model store containing every version of the point model."""
    store = ModelStore(spark, scratch_path(spark, "models"))
    models = point_models(spark, data_dir)

    def save_version(version: int) -> None:
        store.save(SavedModel(POINT_MODEL, models[version], version))

    run_concurrently(spark, *(partial(save_version, version) for version in models))
    return store
