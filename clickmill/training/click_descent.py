"""Fine-tune a click model with synchronous full-batch Adam steps in double precision.

Every step uses the exact gradient over all training samples, so the result does not depend on
partitioning. Weights and moment estimates are checkpointed after each step.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.features import SPLITS, TRAIN, FeatureSpec
from clickmill.models.bags import EmbeddingBags, WeightRows
from clickmill.models.click import ClickNetwork
from clickmill.models.optimizers import adam, init_state
from clickmill.models.tensors import flatten
from clickmill.operators.embeddings import weight_column_names, to_embedding_table
from clickmill.operators.scoring import ClickModel
from clickmill.sources.model_store import read_tensors, write_tensors
from clickmill.sources.run_log import RunLog
from clickmill.sources.versions import VersionedFolder
from clickmill.training import quality
from clickmill.training.click import measure_block
from clickmill.training.totals import Totals
from clickmill.training.waves import WaveLayout, Wave, WaveDataset
from clickmill.training.weight_tables import RowSums, table_for_full_steps

_BLOCK_ROWS = 1 << 15


@dataclass(frozen=True)
class GradientDescentSettings:
    steps: int = 5
    lr: float = 1e-3
    l2: float = 1e-5


def _block_gradient(
    network: ClickNetwork,
    spec: FeatureSpec,
    n_train: int,
    block: pa.Table,
    rows: WeightRows,
) -> Totals:
    """Compute a block's contribution to the gradient of the mean loss over all training samples."""
    fraction = len(block) / n_train
    labels = block["label"].to_numpy()
    grads = network.gradients(
        EmbeddingBags.of(block["tokens"], spec, rows), rows.cells, labels
    )
    sparse_grads = RowSums(rows.tokens[grads.rows], fraction * grads.cells)
    return {"dense": fraction * grads.dense, "changes": sparse_grads} | quality.tally(
        labels, grads.probabilities
    )


def _update_embedding_rows(
    settings: GradientDescentSettings, step: int, rows: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Apply an Adam step to every row, including unused rows, because the L2 penalty also has a gradient."""
    state = np.stack(np.split(rows, 3, axis=1))
    adam(state, gradient + 2 * settings.l2 * state[0], settings.lr, step)
    return np.hstack(state)


class _Checkpoints(VersionedFolder):
    """Version ``t`` stores the dense and embedding weights after step ``t``, with their Adam moment estimates."""

    def __init__(self, model: ClickModel, root: str) -> None:
        super().__init__(model.embeddings.sparkSession, root)
        weight_cols = weight_column_names(model.embedding_size)
        moment_exprs = (
            f"0D AS {moment}_{name}"
            for moment in ("mean", "square")
            for name in weight_cols
        )
        dense_state = init_state(flatten(model.network.tensors).astype(np.float64))
        self._start = dense_state, model.weights.selectExpr("*", *moment_exprs)

    def save(self, step: int, dense_state: np.ndarray, rows: DataFrame) -> None:
        with self.writing(step) as path:
            rows.write.mode("overwrite").parquet(f"{path}/rows")
            write_tensors(self.storage, path, {"state": dense_state})

    def load(self, step: int) -> tuple[np.ndarray, DataFrame]:
        dense_state, embedding_state_df = self._start
        if step == 0:
            return dense_state.copy(), embedding_state_df
        dense_state = read_tensors(self.storage, self.path(step))["state"]
        return dense_state, self.spark.read.schema(embedding_state_df.schema).parquet(
            f"{self.path(step)}/rows"
        )


def descend(
    model: ClickModel,
    encoded_df: DataFrame,
    settings: GradientDescentSettings,
    checkpoint_folder: str,
    log: RunLog,
) -> ClickModel:
    """Resume from the latest checkpoint, run the remaining steps and return the final model.

    ``encoded_df`` has ``line_id``, ``split``, ``label`` and ``tokens``. Ids without an embedding row stay at zero.
    Each split's loss and the L2 penalty are logged before training (entry 0) and after every step.
    """
    checkpoints = _Checkpoints(model, checkpoint_folder)
    counts = dict(encoded_df.groupBy("split").count().collect())
    completed_steps = min(checkpoints.newest() or 0, settings.steps)
    dense_state, embedding_state_df = checkpoints.load(completed_steps)
    with ExitStack() as stack:

        def build_wave(split: str) -> Wave:
            layout = WaveLayout.plan(
                encoded_df.sparkSession, counts.get(split, 0), _BLOCK_ROWS
            ).as_one_wave()
            split_df = encoded_df.where(col("split") == split)
            (wave,) = stack.enter_context(
                WaveDataset(split_df, ["line_id"], ["label", "tokens"], layout)
            )
            return wave

        train, valid = map(build_wave, SPLITS)
        table = table_for_full_steps(
            embedding_state_df, model.spec, 1 + model.embedding_size, [train, valid]
        )
        stack.callback(table.close)
        for step in range(completed_steps, settings.steps + 1):
            network, penalty = (
                model.network.with_vector(dense_state[0].copy()),
                settings.l2 * table.square_sum(),
            )
            eval_fn = partial(measure_block, network, model.spec)
            valid_loss = quality.mean_loss(table.visit(valid, eval_fn))
            if step == settings.steps:
                sums = table.visit(train, eval_fn)
            else:
                update_fn = partial(_update_embedding_rows, settings, step + 1)
                sums = table.step_all(
                    train,
                    partial(_block_gradient, network, model.spec, counts.get(TRAIN)),
                    update_fn,
                )
            log.record(
                step,
                {
                    "train_loss": quality.mean_loss(sums),
                    "valid_loss": valid_loss,
                    "penalty": penalty,
                },
            )
            if step < settings.steps:
                adam(dense_state, sums.get("dense", 0.0), settings.lr, step + 1)
                checkpoints.save(step + 1, dense_state, table.to_frame())

    weights_df = checkpoints.load(settings.steps)[1].select(
        "token", *weight_column_names(model.embedding_size)
    )
    return replace(
        model, network=network, embeddings=to_embedding_table(weights_df, "double")
    )
