"""NumPy steps that the corpus operators share inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers in which every bit depends on every other (SplitMix64's finaliser)."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, and where the last one ends."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``count`` integers from each ``start``, end to end."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``; 0 for an empty one."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct value, in the order of the values, and for each position its value's number."""
    order = np.argsort(values)
    is_new = changes(values[order])
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.cumsum(is_new) - 1
    return order[is_new], numbers


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, apart_at: ArrayLike = ()
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open intervals cover, in order. Touching ones join, except ``apart_at``."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] + np.isin(starts[1:], apart_at) > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    return lists(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


class SortedHashes:
    """Sorted, distinct, well-mixed 64-bit hashes. A directory of their leading bits finds one in a step or two."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(len(hashes).bit_length() + 1, 12)
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._directory = np.searchsorted(
            hashes, np.arange(1 << bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted hash, or ``len(self)`` for one that is absent."""
        at = self._directory[(wanted >> self._shift).view(np.int64)].astype(np.int64)
        behind = np.flatnonzero(self._hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self._hashes[at[behind]] < wanted[behind]]
        return np.where(self._hashes[at] == wanted, at, len(self))
