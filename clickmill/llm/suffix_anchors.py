"""Select a sparse set of suffixes sufficient to find every repeated substring of a given length.

The *anchor* of each window of that length is its short substring with the smallest hash
(winnowing: Schleimer et al., SIGMOD 2003). Selection depends only on the window's bytes, so identical
windows select the same anchor at the same offset, while dozens of neighbouring windows share one. A
suffix is extracted at each anchor, with context limited to the windows that selected it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from clickmill.llm.arrays import SortedHashes, changes, mix64
from clickmill.llm.texts import SpanHasher, Texts

# Anchor sizes as fractions of the window. Longer anchors occur in fewer texts but produce more suffixes.
_ANCHOR_FRACTIONS = (0.16, 0.6, 0.9, 1.0)
_POSITION_MASK = np.uint64((1 << 24) - 1)


def anchor_sizes(window_size: int) -> list[int]:
    return sorted({math.ceil(fraction * window_size) for fraction in _ANCHOR_FRACTIONS})


@dataclass(frozen=True)
class Anchors:
    """Anchors in a text block, each with its text index, hash, position and the byte range its windows cover."""

    owners: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    positions: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, window_size: int, hot_anchors: Sequence[SortedHashes]
    ) -> Anchors:
        """Select anchors, falling back to the next size for those listed in ``hot_anchors`` for their size.

        Every text must be at least ``window_size`` bytes long.
        """
        hasher = SpanHasher(texts.units)
        sizes = anchor_sizes(window_size)
        positions, hashes = _select_anchors(hasher, window_size, sizes[0])
        for hot_hashes, size in zip(hot_anchors, sizes[1:]):
            starts = np.flatnonzero(changes(hashes))
            is_hot = hot_hashes.find(mix64(hashes[starts])) < len(hot_hashes)
            if not is_hot.any():
                break
            is_hot = np.repeat(is_hot, np.diff(starts, append=len(hashes)))
            for current, fallback in zip(
                (positions, hashes), _select_anchors(hasher, window_size, size)
            ):
                np.copyto(current, fallback, where=is_hot)

        window_start_limits = texts.bounds[1:] - window_size
        is_boundary = np.append(changes(positions, hashes), True)
        is_boundary[texts.bounds[:-1]] = is_boundary[window_start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_start_limits[text_indices]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] - 1 + window_size
        return cls(
            text_indices[in_bounds],
            mix64(hashes[starts]),
            starts,
            positions[starts],
            ends,
        )


def _select_anchors(
    hasher: SpanHasher, window_size: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's ``size``-byte anchor, breaking ties by leftmost position."""
    hashes = hasher.windows(size)
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_compared = 1
    n_candidates = window_size - size + 1
    while step := min(n_compared, n_candidates - n_compared):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_compared += step
    positions = (min_keys & _POSITION_MASK).view(np.int64)
    return positions, hashes[positions] + np.uint64(size)
