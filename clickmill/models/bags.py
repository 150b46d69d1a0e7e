"""Embedding bags: pool each sample's tokens into one weight and vector per feature, and backpropagate gradients."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.features import VALUE_BITS, VALUE_MASK, FeatureSpec

MISSING_ROW = -1


def table_to_matrix(table: pa.Table | pa.RecordBatch, dtype: type) -> np.ndarray:
    return np.stack(
        [column.to_numpy() for column in table.columns], axis=1, dtype=dtype
    )


@dataclass
class WeightRows:
    """The subset of an embedding table needed by one task.

    Each row of ``cells`` holds a token's linear weight followed by its embedding vector. A final
    padding row of zeros is used for all unknown tokens.
    """

    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, weights: np.ndarray) -> WeightRows:
        return cls(tokens, np.pad(weights, ((0, 1), (0, 0))))

    @classmethod
    def from_arrow(cls, table: pa.Table, dtype: type) -> WeightRows:
        """Build from an Arrow table with a ``token`` column and one column per weight component."""
        return cls.of(
            table["token"].to_numpy(),
            table_to_matrix(table.drop_columns("token"), dtype),
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(tokens)


def _scatter_add(
    group_indices: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = [
        np.bincount(group_indices, weights=column, minlength=n_groups)
        for column in values.T
    ]
    return np.stack(sums, axis=-1, dtype=values.dtype)


def sums_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of ``values`` by key and return the distinct keys and their sums."""
    group_indices, unique_keys = pd.factorize(keys)
    return unique_keys, _scatter_add(group_indices, values, len(unique_keys))


@dataclass(frozen=True)
class EmbeddingBags:
    """The embedding row indices used by each sample.

    ``single_rows`` holds a row index per sample and single-valued feature. Multi-valued features are flattened in
    sample order: each element has a ``bag`` (sample and feature), a row index and a mean-pooling weight, ``share``.
    """

    single_rows: np.ndarray
    n_multis: int
    first_element: np.ndarray
    bag: np.ndarray
    element_rows: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        samples: pa.Array,
        spec: FeatureSpec,
        weights: WeightRows,
        unknown_is_missing: bool = False,
    ) -> EmbeddingBags:
        """Index a ``tokens`` column. Unknown tokens map to zeros, or to value 0 (missing) if ``unknown_is_missing``."""
        n_singles = len(spec.singles)
        n_multis = len(spec.multis)
        tokens = pc.list_flatten(samples).fill_null(-1).to_numpy()
        sample_indices = np.repeat(
            np.arange(len(samples)), pc.list_value_length(samples).to_numpy()
        )
        field_indices = np.array([*spec.field_of_slot, -1])[
            np.maximum(tokens >> VALUE_BITS, -1)
        ]
        rows = weights.find(tokens)

        missing_rows = weights.find(np.array(spec.singles.missing_tokens, np.int64))
        single_rows = np.tile(missing_rows, (len(samples), 1))
        is_single = (field_indices >= 0) & (field_indices < n_singles)
        # For repeated indices the last write wins, which is the required behaviour for duplicate slots.
        single_rows[sample_indices[is_single], field_indices[is_single]] = rows[
            is_single
        ]
        is_element = (field_indices >= n_singles) & (tokens & VALUE_MASK != 0)
        if unknown_is_missing:
            single_rows = np.where(
                single_rows == MISSING_ROW, missing_rows, single_rows
            )
            is_element &= rows != MISSING_ROW

        sample_indices = sample_indices[is_element]
        bag_indices = sample_indices * n_multis + field_indices[is_element] - n_singles
        pooling_weights = (1 / np.bincount(bag_indices)[bag_indices]).astype(
            weights.cells.dtype
        )
        element_offsets = np.searchsorted(sample_indices, np.arange(len(samples) + 1))
        return cls(
            single_rows,
            n_multis,
            element_offsets,
            bag_indices,
            rows[is_element],
            pooling_weights,
        )

    def __len__(self) -> int:
        return len(self.single_rows)

    def __getitem__(self, samples: slice) -> EmbeddingBags:
        start, stop, _ = samples.indices(len(self))
        bounds = self.first_element[start : stop + 1]
        element_slice = slice(bounds[0], bounds[-1])
        elements = (
            self.bag[element_slice] - start * self.n_multis,
            self.element_rows[element_slice],
            self.share[element_slice],
        )
        return EmbeddingBags(
            self.single_rows[samples], self.n_multis, bounds - bounds[0], *elements
        )

    def _uses(self) -> np.ndarray:
        return np.concatenate([self.single_rows.ravel(), self.element_rows])

    def rows(self) -> np.ndarray:
        """Return the distinct row indices read by ``pool``."""
        rows = pd.unique(self._uses())
        return rows[rows != MISSING_ROW]

    def pool(self, weights: np.ndarray) -> np.ndarray:
        """Look up embedding rows, mean-pooling multi-valued features. The result has shape (samples, features, row width)."""
        elements = weights.take(self.element_rows, axis=0) * self.share[:, None]
        means = _scatter_add(self.bag, elements, len(self) * self.n_multis).reshape(
            len(self), self.n_multis, weights.shape[1]
        )
        return np.concatenate([weights.take(self.single_rows, axis=0), means], axis=1)

    def unpool(self, d_pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through ``pool``, returning the distinct row indices it read and their gradients."""
        n_singles = self.single_rows.shape[1]
        width = d_pooled.shape[2]
        d_singles = d_pooled[:, :n_singles].reshape(-1, width)
        d_elements = (
            d_pooled[:, n_singles:].reshape(-1, width).take(self.bag, axis=0)
            * self.share[:, None]
        )
        rows, gradients = sums_by_key(
            self._uses(), np.concatenate([d_singles, d_elements])
        )
        return rows[rows != MISSING_ROW], gradients[rows != MISSING_ROW]
