"""Image classifier training with learning rate decay and per-epoch checkpoints."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickmill.features import TRAIN
from clickmill.functions.arrays import argmax
from clickmill.functions.numeric import EPSILON
from clickmill.models import images as network
from clickmill.models.tensors import Tensors, cast
from clickmill.operators.dense_inputs import (
    IMAGE_SIDE,
    N_CLASSES,
    PIXEL_RANGE,
    is_valid_image,
)
from clickmill.runtime import run_concurrently, map_batches
from clickmill.sources.literal import literal_table
from clickmill.sources.model_store import (
    ModelStore,
    SavedModel,
    read_tensors,
    write_tensors,
)
from clickmill.sources.run_log import RunLog
from clickmill.sources.tables import replace_table
from clickmill.sources.versions import VersionedFolder
from clickmill.training.dense import BatchingConfig, Learner, feature_matrix, run_epoch
from clickmill.training.totals import Totals, merge
from clickmill.training.waves import WaveLayout, WaveDataset

IMAGE_MODEL = "digits"

_BATCHING = BatchingConfig(batch_size=64, least_steps=70, may_shrink=False)
_BLOCK_ROWS = 1 << 15
_LOG_SCHEMA = (
    "epoch int, attempt int, lr double, n_images bigint, loss double, accuracy double"
)

# Step decay schedule: maps each starting epoch to its learning rate.
LR_SCHEDULE = {0: 1e-3, 3: 1e-4, 7: 1e-5}


def stepped_rate(epoch: int) -> float:
    return LR_SCHEDULE[
        max(start_epoch for start_epoch in LR_SCHEDULE if start_epoch <= epoch)
    ]


def prepare_model_inputs(images: DataFrame) -> DataFrame:
    """Filter to valid images and rename ``pixels`` to ``features``.

    Scaling is deferred to the tasks so that pixels are transferred as small integers.
    """
    return images.where(is_valid_image()).withColumnRenamed("pixels", "features")


def _scale_pixels(pixels: np.ndarray) -> np.ndarray:
    return np.divide(pixels, PIXEL_RANGE, dtype=np.float32)


def _gradients(tensors: Tensors, pixels: np.ndarray, labels: np.ndarray) -> Tensors:
    return network.gradients(tensors, _scale_pixels(pixels), labels)


def classify(inputs: DataFrame, tensors: Tensors) -> DataFrame:
    """Replace ``features`` with ``class_probs`` and the ``predicted`` class."""
    tensors = cast(tensors, np.float64)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pixels = feature_matrix(batch)
            class_probs = network.class_probabilities(
                tensors, pixels, lambda x: _scale_pixels(x).astype(np.float64)
            )
            yield batch.drop_columns("features").append_column(
                "class_probs", pa.array(list(class_probs))
            )

    schema = StructType(
        [
            *inputs.drop("features").schema,
            *StructType.fromDDL("class_probs array<double>"),
        ]
    )
    return map_batches(inputs, predict, schema).withColumn(
        "predicted", argmax(col("class_probs"))
    )


def _evaluate_block(tensors: Tensors, block: pa.Table) -> Totals:
    labels = block["label"].to_numpy()
    class_probs = network.class_probabilities(
        tensors, feature_matrix(block), _scale_pixels
    )
    true_class_probs = class_probs[np.arange(len(block)), labels].astype(np.float64)
    return {
        "n_images": len(block),
        "loss": -np.log(true_class_probs.clip(EPSILON, 1 - EPSILON)).sum(),
        "accuracy": (class_probs.argmax(axis=1) == labels).sum(),
    }


def _evaluate_model(waves: WaveDataset, tensors: Tensors) -> dict[str, float | None]:
    sums = merge(wave.add_up(partial(_evaluate_block, tensors)) for wave in waves)
    means = {
        name: sums[name] / sums["n_images"] if sums else None
        for name in ("loss", "accuracy")
    }
    return {"n_images": sums.get("n_images", 0)} | means


def _next_attempt(checkpoints: VersionedFolder) -> int:
    path = f"{checkpoints.root}/attempts.json"
    attempt = 1 + (
        json.loads(checkpoints.storage.read_text(path))
        if checkpoints.storage.exists(path)
        else 0
    )
    checkpoints.storage.write_text(path, json.dumps(attempt))
    return attempt


def _restore_or_init_learner(
    checkpoints: VersionedFolder, seed: int
) -> tuple[Learner, int]:
    """Return the learner from the latest complete checkpoint (or a new one) and the next epoch to run."""
    tensors = cast(network.init_tensors(IMAGE_SIDE**2, N_CLASSES, seed), np.float32)
    learner = Learner.start(_gradients, tensors, "Adam", stepped_rate(0))
    last_epoch = checkpoints.newest()
    if last_epoch is None:
        return learner, 0
    checkpoint = read_tensors(checkpoints.storage, checkpoints.path(last_epoch))
    return learner.from_vector(checkpoint["learner"]), last_epoch + 1


def train(
    images: DataFrame,
    checkpoint_folder: str,
    model_folder: str,
    epochs: int = 10,
    lr_schedule: Callable[[int], float] = stepped_rate,
    seed: int = 42,
    on_epoch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Fit on the valid images in the training split, save the model and return the run log.

    Reusing a checkpoint folder resumes from its latest complete checkpoint and produces the same
    weights as an uninterrupted run. ``on_epoch`` is called just before an epoch's checkpoint is
    committed; if it raises, that epoch is rerun on resume.
    """
    spark = images.sparkSession
    inputs = prepare_model_inputs(images.where(col("split") == TRAIN))
    invalid_images = images.where(~is_valid_image())
    n_images, n_invalid = run_concurrently(
        spark,
        inputs.count,
        lambda: replace_table(
            invalid_images, f"{model_folder}/unusable_images"
        ).count(),
    )
    checkpoints = VersionedFolder(spark, checkpoint_folder)
    settings = {
        "epochs": epochs,
        "seed": seed,
        "n_images": n_images,
        "n_unusable": n_invalid,
        **asdict(_BATCHING),
    }
    log = RunLog(spark, f"{checkpoint_folder}/log", settings)
    attempt = _next_attempt(checkpoints)
    learner, start_epoch = _restore_or_init_learner(checkpoints, seed)

    with WaveDataset(
        inputs,
        ["image_id"],
        ["label", "features"],
        WaveLayout.plan(spark, n_images, _BLOCK_ROWS),
    ) as waves:
        for epoch in range(start_epoch, epochs):
            (learner,) = run_epoch(
                waves, [replace(learner, lr=lr_schedule(epoch))], _BATCHING, epoch
            )
            with checkpoints.writing(epoch) as path:
                write_tensors(
                    checkpoints.storage, path, {"learner": learner.as_vector()}
                )
                log.record(
                    epoch,
                    {"attempt": attempt, "lr": learner.lr}
                    | _evaluate_model(waves, learner.tensors),
                )
                if on_epoch:
                    on_epoch(epoch)

    store = ModelStore(spark, model_folder)
    lineage = {"checkpoint": checkpoints.path(checkpoints.newest())}
    if not store.versions(IMAGE_MODEL) or store.load(IMAGE_MODEL).settings != lineage:
        store.save(SavedModel(IMAGE_MODEL, learner.tensors, settings=lineage))
    return literal_table(spark, log.entries(), _LOG_SCHEMA)
