"""Deterministic shuffling and holdout splits.

Rows are ordered by a hash of the seed and their key, so results do not depend on input order,
file layout or task retries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from clickmill.features import TRAIN, VALID
from clickmill.operators.ranking import with_position
from clickmill.runtime import cached

# The holdout cutoff search resolves this many hash bits per pass, until few enough rows remain to sort.
_BITS_PER_PASS = 12
_SORTABLE_ROWS = 100_000


def draw(seed: int, *keys: str | Column) -> Column:
    """Hash the seed and keys to a deterministic pseudo-random 64-bit integer."""
    return xxhash64(lit(seed), *keys)


def shuffle_epochs(rows: DataFrame, key: str, epochs: int, seed: int = 42) -> DataFrame:
    """Return one row per input row and ``epoch``, with its ``position`` in that epoch's global shuffle order."""
    with cached(rows):
        epochs_df = rows.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        epochs_df = epochs_df.withColumn("_draw", draw(seed, "epoch", key))
        return with_position(epochs_df, ["epoch"], ["_draw", key]).drop(
            "_draw", "group_size"
        )


@dataclass(frozen=True)
class HoldoutSplit:
    """A DataFrame with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    n_train: int
    n_valid: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("split") == TRAIN)

    @property
    def valid(self) -> DataFrame:
        return self.rows.where(col("split") == VALID)


def _leading_bits_histogram(
    hashes_df: DataFrame, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash prefixes in ascending order, and the row count of each."""
    counts = (
        hashes_df.groupBy(shiftright("draw", shift).alias("bits"))
        .count()
        .toArrow()
        .sort_by("bits")
    )
    return counts["bits"].to_numpy(), counts["count"].to_numpy()


def hold_out(
    rows: DataFrame, key: str, share: float = 0.33, seed: int = 42
) -> HoldoutSplit:
    """Assign exactly ``ceil(share * n)`` rows, those with the smallest hashes, to the validation split.

    ``key`` must be unique. The cutoff row is found from histograms of the hashes and every row is
    compared against it, so the full table is neither sorted nor shuffled.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the held-out share must lie in [0, 1], not {share}")
    candidates_df = rows.select(draw(seed, key).alias("draw"), col(key).alias("key"))
    shift = 64 - _BITS_PER_PASS
    prefixes, counts = _leading_bits_histogram(candidates_df, shift)
    n_rows = int(counts.sum())
    n_valid = cutoff_rank = math.ceil(Fraction(str(share)) * n_rows)
    if n_valid == 0:
        return HoldoutSplit(rows.withColumn("split", lit(TRAIN)), n_rows, 0)

    while True:
        bucket = int(np.searchsorted(counts.cumsum(), cutoff_rank))
        cutoff_rank -= int(counts[:bucket].sum())
        candidates_df = candidates_df.where(
            shiftright("draw", shift) == int(prefixes[bucket])
        )
        if counts[bucket] <= _SORTABLE_ROWS or shift == 0:
            break
        shift = max(0, shift - _BITS_PER_PASS)
        prefixes, counts = _leading_bits_histogram(candidates_df, shift)

    cutoff = candidates_df.orderBy("draw", "key").offset(cutoff_rank - 1).first()
    row_hash = draw(seed, key)
    is_holdout = (row_hash < cutoff.draw) | (
        (row_hash == cutoff.draw) & (col(key) <= cutoff.key)
    )
    return HoldoutSplit(
        rows.withColumn("split", when(is_holdout, VALID).otherwise(TRAIN)),
        n_rows - n_valid,
        n_valid,
    )
