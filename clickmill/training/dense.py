"""Train small networks on tables with ``features`` (fixed-length arrays) and an integer ``label``."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.models.optimizers import OPTIMIZERS, init_state
from clickmill.models.tensors import Shapes, Tensors, flatten, get_shapes, unflatten
from clickmill.training.totals import Totals
from clickmill.training.waves import Wave, WaveDataset, epoch_permutation

GradientFunction = Callable[[Tensors, np.ndarray, np.ndarray], Tensors]


@dataclass(frozen=True)
class BatchingConfig:
    """Mini-batch settings that ensure at least ``least_steps`` steps per block by shrinking batches or reusing rows."""

    batch_size: int
    least_steps: int
    may_shrink: bool

    def batches(self, indices: np.ndarray) -> np.ndarray:
        """Return the row indices for each step. The last batch is padded by wrapping around to the start."""
        size = (
            max(1, min(self.batch_size, len(indices) // self.least_steps))
            if self.may_shrink
            else self.batch_size
        )
        return np.resize(
            indices, (max(self.least_steps, math.ceil(len(indices) / size)), size)
        )


@dataclass(frozen=True)
class Learner:
    """A network's weights and optimizer state after ``steps`` training steps."""

    gradients: GradientFunction
    shapes: Shapes
    state: np.ndarray
    optimizer: str
    lr: float
    steps: int = 0

    @classmethod
    def start(
        cls, gradient_fn: GradientFunction, tensors: Tensors, optimizer: str, lr: float
    ) -> Learner:
        if optimizer not in OPTIMIZERS:
            raise ValueError(
                f"the optimizer must be one of {list(OPTIMIZERS)}, not {optimizer!r}"
            )
        return cls(
            gradient_fn,
            get_shapes(tensors),
            init_state(flatten(tensors)),
            optimizer,
            lr,
        )

    @property
    def tensors(self) -> Tensors:
        return unflatten(self.state[0], self.shapes)

    def as_vector(self) -> np.ndarray:
        return np.append(self.state, self.steps).astype(np.float64)

    def from_vector(self, vector: np.ndarray) -> Learner:
        state = vector[:-1].reshape(self.state.shape).astype(self.state.dtype)
        return replace(self, state=state, steps=round(vector[-1]))

    def fit(
        self, features: np.ndarray, labels: np.ndarray, batches: np.ndarray
    ) -> Learner:
        """Return a copy trained with one optimizer step per batch."""
        fitted = replace(self, state=self.state.copy(), steps=self.steps + len(batches))
        tensors = fitted.tensors
        update_fn = OPTIMIZERS[self.optimizer]
        for step, batch in enumerate(batches, self.steps + 1):
            gradient = flatten(
                self.gradients(tensors, features[batch], labels[batch])
            ) / len(batch)
            update_fn(fitted.state, gradient, self.lr, step)
        return fitted


def feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)


def _fit_block(
    learners: Sequence[Learner], batching: BatchingConfig, epoch: int, block: pa.Table
) -> Totals:
    fit_args = (
        feature_matrix(block),
        block["label"].to_numpy(),
        batching.batches(epoch_permutation(block, epoch)),
    )
    vectors = np.concatenate(
        [learner.fit(*fit_args).as_vector() for learner in learners]
    )
    return {"n_rows": len(block), "vectors": len(block) * vectors}


def run_epoch(
    dataset: WaveDataset,
    learners: Sequence[Learner],
    batching: BatchingConfig,
    epoch: int,
) -> Sequence[Learner]:
    """Train all learners for one epoch in a shared pass, so a grid search reads the data only once."""
    # The minimum step count applies per epoch, so a large input keeps its batch size and is read only once.
    batching = replace(
        batching, least_steps=math.ceil(batching.least_steps / dataset.layout.waves)
    )
    offsets = np.cumsum([len(learner.as_vector()) for learner in learners])[:-1]
    for wave in dataset:
        if sums := wave.add_up(partial(_fit_block, learners, batching, epoch)):
            means = np.split(sums["vectors"] / sums["n_rows"], offsets)
            learners = [
                learner.from_vector(mean) for learner, mean in zip(learners, means)
            ]
    return learners


def _block_gradient(
    gradient_fn: GradientFunction, tensors: Tensors, block: pa.Table
) -> Totals:
    return {"n_rows": len(block)} | gradient_fn(
        tensors, feature_matrix(block), block["label"].to_numpy()
    )


def descend(
    full_batch: Wave,
    gradient_fn: GradientFunction,
    tensors: Tensors,
    steps: int,
    lr: float,
) -> Tensors:
    """Run full-batch gradient descent. The result does not depend on how the rows are partitioned."""
    for _ in range(steps):
        if sums := full_batch.add_up(partial(_block_gradient, gradient_fn, tensors)):
            tensors = {
                name: weights - lr * sums[name] / sums["n_rows"]
                for name, weights in tensors.items()
            }
    return tensors
