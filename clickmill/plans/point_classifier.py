"""Training and hyperparameter tuning for the point classifier."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, astuple, dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.functions.point_model import probability
from clickmill.models import points as network
from clickmill.models.tensors import Tensors, cast
from clickmill.operators.dense_inputs import (
    POINT_WIDTH,
    is_valid_point,
    prepare_valid_points,
)
from clickmill.operators.history import EarlyStopping
from clickmill.operators.sampling import hold_out
from clickmill.plans.serving import POINT_MODEL
from clickmill.runtime import run_concurrently
from clickmill.sources.literal import literal_table
from clickmill.sources.model_store import ModelStore, SavedModel
from clickmill.sources.run_log import RunLog
from clickmill.sources.tables import replace_table
from clickmill.training import quality
from clickmill.training.dense import (
    BatchingConfig,
    Learner,
    descend,
    feature_matrix,
    run_epoch,
)
from clickmill.training.totals import Totals, merge
from clickmill.training.waves import WaveLayout, WaveDataset

BATCH_SIZE = 256

_MIN_STEPS = 66
_BLOCK_ROWS = 1 << 18


@dataclass(frozen=True)
class Trial:
    optimizer: str = "Adam"
    lr: float = 1e-3
    hidden_units: int = 3

    def start(self, centre: np.ndarray, seed: int) -> Learner:
        tensors = network.new_tensors(centre, self.hidden_units, seed)
        return Learner.start(network.gradients, tensors, self.optimizer, self.lr)


@dataclass(frozen=True)
class TrialResult:
    """A trial's weights and validation metrics after an epoch."""

    tensors: Tensors
    val_loss: float | None
    val_auc: float | None

    @property
    def rank(self) -> float:
        return -math.inf if self.val_auc is None else self.val_auc


def _block_median(block: pa.Table) -> Totals:
    return {"median": np.median(feature_matrix(block), axis=0), "n_blocks": 1}


def _evaluate_block(models: Sequence[Tensors], block: pa.Table) -> Totals:
    """Compute each model's partial metric aggregates for a block, stacked along the first axis."""
    inputs = feature_matrix(block)
    labels = block["label"].to_numpy()
    totals = [
        quality.tally(
            labels, network.probabilities(tensors, inputs), network.huber_loss
        )
        for tensors in models
    ]
    return {name: np.stack([sums[name] for sums in totals]) for name in totals[0]}


class Study:
    """Context manager that shares one train/validation split of labelled points across trials.

    Invalid points are quarantined in the model folder.
    """

    def __init__(
        self,
        points: DataFrame,
        model_folder: str,
        valid_fraction: float = 0.33,
        seed: int = 42,
    ) -> None:
        self.spark = points.sparkSession
        self.folder = model_folder
        self.seed = seed
        self.data, self.n_unusable = run_concurrently(
            self.spark,
            partial(
                hold_out,
                prepare_valid_points(points, "double"),
                "point_id",
                valid_fraction,
                seed,
            ),
            lambda: replace_table(
                points.where(~is_valid_point()), f"{model_folder}/unusable_points"
            ).count(),
        )
        self._resources = ExitStack()
        self._train = self._lay_out(
            self.data.train, WaveLayout.plan(self.spark, self.data.n_train, _BLOCK_ROWS)
        )
        valid_layout = WaveLayout.plan(
            self.spark, self.data.n_valid, _BLOCK_ROWS
        ).as_one_wave()
        (self._valid,) = self._lay_out(self.data.valid, valid_layout)

    def _lay_out(self, points: DataFrame, layout: WaveLayout) -> WaveDataset:
        return self._resources.enter_context(
            WaveDataset(points, ["point_id"], ["label", "features"], layout)
        )

    def __enter__(self) -> Study:
        return self

    def __exit__(self, *_: object) -> None:
        self._resources.close()

    def validate(self, models: Sequence[Tensors]) -> list[TrialResult]:
        stacked = self._valid.add_up(partial(_evaluate_block, models))
        totals = (
            {name: values[index] for name, values in stacked.items()}
            for index in range(len(models))
        )
        return [
            TrialResult(tensors, quality.mean_loss(sums), quality.auc(sums))
            for tensors, sums in zip(models, totals)
        ]

    def run(
        self, trials: Sequence[Trial], epochs: int, batch_size: int = BATCH_SIZE
    ) -> Iterator[list[TrialResult]]:
        """Train all trials together, logging and yielding their results after each epoch."""
        counts = {
            "n_train": self.data.n_train,
            "n_valid": self.data.n_valid,
            "n_unusable": self.n_unusable,
        }
        settings = {"batch_size": batch_size} | counts
        batching = BatchingConfig(batch_size, _MIN_STEPS, may_shrink=True)
        logs = [
            RunLog.start(self.spark, self.folder, POINT_MODEL, asdict(trial) | settings)
            for trial in trials
        ]
        medians = merge(wave.add_up(_block_median) for wave in self._train)
        centre = (
            medians["median"] / medians["n_blocks"]
            if medians
            else np.zeros(POINT_WIDTH)
        )
        learners = [trial.start(centre, self.seed) for trial in trials]
        for epoch in range(epochs):
            learners = run_epoch(self._train, learners, batching, epoch)
            results = self.validate([learner.tensors for learner in learners])
            for log, result in zip(logs, results):
                log.record(
                    epoch, {"val_loss": result.val_loss, "val_auc": result.val_auc}
                )
            yield results

    def keep(self, tensors: Tensors) -> Tensors:
        """Save the weights as the next model version and return the reloaded weights."""
        return (
            ModelStore(self.spark, self.folder)
            .save_and_reload(SavedModel(POINT_MODEL, tensors))
            .tensors
        )


def train(
    points: DataFrame,
    model_folder: str,
    trial: Trial = Trial(),
    epochs: int = 5,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run one trial and save its model. Returns each valid point's ``split`` and positive-class ``probability``."""
    with Study(points, model_folder) as study:
        *_, (result,) = study.run([trial], epochs, batch_size)
    scores = probability(study.keep(result.tensors))
    return study.data.rows.select(
        "point_id", "label", "split", scores.alias("probability")
    )


def build_param_grid(
    optimizers: Sequence[str], lrs: Sequence[float], hidden_units: Sequence[int]
) -> list[Trial]:
    return [Trial(*params) for params in product(optimizers, lrs, hidden_units)]


def run_sweep(
    points: DataFrame,
    model_folder: str,
    trials: Sequence[Trial],
    epochs: int = 5,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train all trials on the same split, save the best model by AUC, and write and return the results table."""
    with Study(points, model_folder) as study:
        *_, results = study.run(trials, epochs, batch_size)
    best_result = max(results, key=lambda result: result.rank)
    study.keep(best_result.tensors)
    counts = study.data.n_train, study.data.n_valid
    rows = [
        (
            trial_no,
            *astuple(trial),
            *counts,
            result.val_auc,
            result.val_loss,
            result is best_result,
        )
        for trial_no, (trial, result) in enumerate(zip(trials, results))
    ]
    schema = (
        "trial_no int, optimizer string, lr double, hidden_units int, n_train bigint, n_valid bigint, "
        "val_auc double, val_loss double, is_best boolean"
    )
    return replace_table(
        literal_table(study.spark, rows, schema).coalesce(1), f"{model_folder}/trials"
    )


def train_with_early_stopping(
    points: DataFrame,
    model_folder: str,
    trial: Trial = Trial(),
    early_stopping: EarlyStopping = EarlyStopping(),
    max_epochs: int = 50,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train until the validation AUC stops improving, and save the weights from the last epoch that improved it.

    Returns one row per completed epoch. ``kept_auc`` is recomputed from the saved model.
    """
    history, best_epoch = [], 0
    with Study(points, model_folder) as study:
        for epoch, (result,) in enumerate(study.run([trial], max_epochs, batch_size)):
            history.append(result)
            if early_stopping.improves(result.rank, history[best_epoch].rank):
                best_epoch = epoch
            if epoch - best_epoch == early_stopping.patience:
                break
        (saved_result,) = study.validate([study.keep(history[best_epoch].tensors)])
    rows = [
        (
            epoch,
            study.data.n_valid,
            result.val_auc,
            epoch == best_epoch,
            saved_result.val_auc,
        )
        for epoch, result in enumerate(history)
    ]
    schema = (
        "epoch int, n_valid bigint, val_auc double, is_best boolean, kept_auc double"
    )
    return literal_table(study.spark, rows, schema)


def continue_training(
    points: DataFrame,
    store: ModelStore,
    version: int,
    steps: int = 50,
    lr: float = 0.01,
) -> SavedModel:
    """Fine-tune a saved version with full-batch gradient descent on all valid points, and save the next version."""
    inputs = prepare_valid_points(points, "double")
    weights = cast(store.load(POINT_MODEL, version).tensors, np.float64)
    layout = WaveLayout.plan(store.spark, inputs.count(), _BLOCK_ROWS).as_one_wave()
    with WaveDataset(inputs, ["point_id"], ["label", "features"], layout) as (
        full_batch,
    ):
        updated_weights = descend(full_batch, network.gradients, weights, steps, lr)
    return store.save_and_reload(
        SavedModel(POINT_MODEL, updated_weights, settings={"continues": version})
    )
