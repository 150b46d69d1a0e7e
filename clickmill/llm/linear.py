"""Fit a linear model to the sparse features of a bounded sample."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickmill.llm.arrays import counts_to_offsets, lists, segment_sums
from clickmill.models.optimizers import adam, init_state

FEATURES_SCHEMA = "indices array<int>, values array<float>"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix. Row ``i`` has its column ``indices`` and ``values`` at ``bounds[i]:bounds[i + 1]``."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(cls, n_rows: int, rows: np.ndarray, columns: np.ndarray) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(
            packed_keys & 0xFFFFFFFF,
            counts,
            np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32),
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseRows:
        """Build a matrix from an Arrow table with the ``FEATURES_SCHEMA`` columns."""
        indices = table["indices"].combine_chunks()
        values = table["values"].combine_chunks()
        offsets = counts_to_offsets(indices.value_lengths().to_numpy())
        return cls(
            indices.flatten().to_numpy().astype(np.intp),
            values.flatten().to_numpy(),
            offsets,
        )

    def to_columns(self) -> tuple[pa.Array, pa.Array]:
        return lists(self.bounds, self.indices.astype(np.int32)), lists(
            self.bounds, self.values.astype(np.float32)
        )

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.bounds))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.indices] * self.values, self.bounds)


def fit_weights(
    features: SparseRows,
    initial_weights: np.ndarray,
    loss_gradient: Callable[[np.ndarray], np.ndarray],
    l2: float,
    lr: float,
    steps: int,
    least: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Fit weights with full-batch Adam and linear learning rate decay, clipping them to the lower bound ``least``.

    ``loss_gradient`` maps the per-row margins to the gradient of the loss with respect to those margins.
    """
    state = init_state(initial_weights)
    for step in range(steps):
        gradient_terms = (
            features.per_cell(loss_gradient(features.dot(state[0]))) * features.values
        )
        gradient = (
            np.bincount(features.indices, gradient_terms, len(initial_weights))
            + l2 * state[0]
        )
        adam(state, gradient, lr * (1 - step / steps), step + 1)
        np.maximum(state[0], least, out=state[0])
    return state[0]
