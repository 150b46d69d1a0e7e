"""Batch inference and evaluation jobs for saved models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickmill.functions.numeric import huber
from clickmill.functions.point_model import probability_sql
from clickmill.models.click import Architecture
from clickmill.models.tensors import Tensors
from clickmill.operators.blocks import separate_into_blocks
from clickmill.operators.metrics import binary_metrics
from clickmill.operators.parsing import parse_lines
from clickmill.operators.requests import score_requests
from clickmill.operators.scoring import ClickModel
from clickmill.runtime import run_concurrently
from clickmill.scratch import materialize, scratch_scope
from clickmill.sources import tfrecord
from clickmill.sources.model_store import ModelStore
from clickmill.sources.storage import Storage
from clickmill.sources.tables import replace_table

POINT_MODEL = "points"


def score_logs(lines: DataFrame, model: ClickModel, target: str) -> DataFrame:
    """Write each sample's ``label`` and click ``probability`` to a table, overwriting existing scores."""
    with scratch_scope(lines.sparkSession, "scoring"):
        return replace_table(model.value_scorer().score(parse_lines(lines)), target)


def score_with_saved_model(
    lines: DataFrame,
    model_folder: str,
    target: str,
    quarantine: str,
    model_name: str = Architecture.name,
) -> DataFrame:
    """Like ``score_logs``, but use the features, vocabulary and weights of the latest saved model version.

    The input is read once. Malformed lines overwrite the ``quarantine`` table, each with its ``reason``.
    """
    spark = lines.sparkSession
    Storage.of(spark).require_separate(
        [target, quarantine], kept=[f"{model_folder}/{model_name}"]
    )
    model = ModelStore(spark, model_folder).load(model_name).as_click_model()
    with scratch_scope(spark, "scoring"):
        scorer, (samples, malformed) = run_concurrently(
            spark, model.value_scorer, partial(separate_into_blocks, lines)
        )
        scores, _ = run_concurrently(
            spark,
            lambda: replace_table(scorer.score(samples), target),
            partial(replace_table, malformed, quarantine),
        )
    return scores


def evaluate_on_records(
    files: DataFrame, model: ClickModel, keys: Sequence[str], target: str
) -> DataFrame:
    """Write ``n_records``, ``log_loss`` and ``auc`` for records with label 0 or 1, grouping files by ``keys``."""
    records = (
        tfrecord.read_samples(files, model.spec)
        .select(*keys, "label", "tokens")
        .where("label IN (0, 1)")
    )
    with scratch_scope(files.sparkSession, "evaluation"):
        scores = (
            model.id_scorer().score(records).withColumnRenamed("probability", "score")
        )
        metrics = binary_metrics(scores, keys).selectExpr(
            *keys, "n_rows AS n_records", "loss AS log_loss", "auc"
        )
        return replace_table(metrics, target)


def evaluate_point_models(
    points: DataFrame, models: Mapping[int, Tensors]
) -> DataFrame:
    """Compute ``n_rows``, Huber ``loss`` and ``auc`` per ``model`` id in a single pass over the valid points."""
    scores = ", ".join(
        f"{model_id}, {probability_sql(tensors, 'features')}"
        for model_id, tensors in models.items()
    )
    predictions = points.selectExpr(
        "label", f"stack({len(models)}, {scores}) AS (model, score)"
    )
    return binary_metrics(predictions, ["model"], huber)


def answer_requests(
    requests: DataFrame, model_folder: str, target: str, quarantine: str
) -> DataFrame:
    """Score requests with the latest point model, overwrite existing output and return the written responses.

    Each accepted request produces one JSON line. Rejected requests go to the quarantine table with their reason.
    """
    spark = requests.sparkSession
    model = ModelStore(spark, model_folder).load(POINT_MODEL)
    with scratch_scope(spark, "answers"):
        scored = materialize(score_requests(requests, model.tensors))
        version = lit(model.version).alias("model_version")
        accepted = scored.where("reason IS NULL").select(
            "request_id", version, "predictions"
        )
        rejected = scored.where("reason IS NOT NULL").drop("predictions")
        run_concurrently(
            spark,
            partial(accepted.write.mode("overwrite").json, target),
            partial(rejected.write.mode("overwrite").parquet, quarantine),
        )
    return spark.read.schema(accepted.schema).json(target)
