"""Scoring with and inspecting the saved models."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from clickmill.models.click import TERMS
from clickmill.operators import embeddings
from clickmill.operators.dense_inputs import prepare_valid_points
from clickmill.operators.requests import validate_requests
from clickmill.plans import serving
from clickmill.queries.inputs import (
    load_click_model,
    log_lines,
    create_point_model_store,
    point_models,
    samples,
)
from clickmill.runtime import run_concurrently
from clickmill.scratch import scratch_path
from clickmill.sources.literal import literal_table
from clickmill.sources.model_store import ModelStore, SavedModel, TensorsByVersion
from clickmill.sources.tables import read_spec, read_table


def _lookup_inputs(spark: SparkSession, data_dir: str) -> tuple:
    spec = read_spec(spark, data_dir).in_model
    weights = embeddings.key_by_id(
        read_table(spark, data_dir, "embedding_weights"), spec
    )
    vocabulary = read_table(spark, data_dir, "stored_vocabulary")
    return samples(spark, data_dir, "line_id").drop("label"), vocabulary, weights, spec


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the saved weight and embedding for each sample's single-valued features."""
    return embeddings.lookup_singles(*_lookup_inputs(spark, data_dir))


def pool_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the saved weights and embeddings per sample and multi-valued feature."""
    return embeddings.pool_lists(*_lookup_inputs(spark, data_dir))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature's saved weights."""
    return embeddings.weight_quantiles(read_table(spark, data_dir, "embedding_weights"))


def score_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's linear term, pairwise term and FM-only probability from the saved DeepFM model."""
    model = load_click_model(spark, data_dir, "deepfm").without_deep_layers()
    return model.value_scorer().score(
        samples(spark, data_dir, "line_id").drop("label"), terms=["linear", "pair"]
    )


def score_deepfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's click probability with the saved DeepFM model, then write and return the scores."""
    model = load_click_model(spark, data_dir, "deepfm")
    return serving.score_logs(
        log_lines(spark, data_dir, "line_id"), model, scratch_path(spark, "scores")
    )


def score_xdeepfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's click probability with the saved xDeepFM model."""
    return (
        load_click_model(spark, data_dir, "xdeepfm")
        .value_scorer()
        .score(samples(spark, data_dir, "line_id"))
    )


def score_autoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's click probability with the saved AutoInt model."""
    return (
        load_click_model(spark, data_dir, "autoint")
        .value_scorer()
        .score(samples(spark, data_dir, "line_id"))
    )


def evaluate_point_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and AUC of each point model version on all valid points."""
    models = point_models(spark, data_dir)
    hidden_sizes = [
        (version, len(tensors["hidden_bias"])) for version, tensors in models.items()
    ]
    points = prepare_valid_points(
        read_table(spark, data_dir, "labelled_points"), "double"
    )
    metrics = serving.evaluate_point_models(points, models)
    return (
        literal_table(spark, hidden_sizes, "model int, hidden_units int")
        .join(metrics, "model", "left")
        .fillna(0, "n_rows")
        .selectExpr(
            "model AS model_version",
            "hidden_units",
            "n_rows AS n_points",
            "loss AS huber_loss",
            "auc",
        )
    )


def _tensor_summary(spark: SparkSession, model: SavedModel) -> DataFrame:
    rows = [
        (
            name,
            tensor.size,
            float(tensor.min()),
            float(tensor.max()),
            np.square(tensor, dtype=np.float64).sum(),
        )
        for name, tensor in model.tensors.items()
    ]
    schema = "tensor_name string, n_cells bigint, min_cell double, max_cell double, square_sum double"
    summary = literal_table(spark, rows, schema)
    if "embeddings" in model.tables:
        summary = summary.unionByName(
            embeddings.weight_summary(model.tables["embeddings"])
        )
    name = lit(model.name).alias("model_name")
    version = lit(model.version).alias("model_version")
    return summary.select(name, "tensor_name", version, *summary.columns[1:])


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model version to its own directory and summarise the tensors of each model's latest version."""
    dense_df = read_table(spark, data_dir, "dense_weights")
    embeddings_df = read_table(spark, data_dir, "embedding_weights")
    store = ModelStore(spark, scratch_path(spark, "models"))

    def save_and_describe(name: str) -> DataFrame:
        for version, tensors in TensorsByVersion(dense_df, name).items():
            store.save(
                SavedModel(
                    name,
                    tensors,
                    version,
                    tables={"embeddings": embeddings_df} if name in TERMS else {},
                )
            )
        return _tensor_summary(spark, store.load(name))

    names = [
        row.model_name for row in dense_df.select("model_name").distinct().collect()
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(save_and_describe, name) for name in names)),
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prediction requests with the latest point model and return each instance's probability."""
    requests = read_table(spark, data_dir, "predict_requests")
    output_dir = scratch_path(spark, "answers")
    model_dir = create_point_model_store(spark, data_dir).root
    responses = serving.answer_requests(
        requests, model_dir, f"{output_dir}/responses", f"{output_dir}/quarantine"
    )
    instances = responses.select(
        "*", posexplode("predictions").alias("instance_no", "probability")
    )
    return instances.select("request_id", "instance_no", "model_version", "probability")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each prediction request that fails validation."""
    validated = validate_requests(read_table(spark, data_dir, "predict_requests"))
    return validated.where("reason IS NOT NULL").select(
        "request_id", "received_at", "reason"
    )
