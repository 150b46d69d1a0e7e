"""Downweight large clusters of exact or near duplicates so that they count as a few texts and cannot dominate a fit."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from clickmill.llm.arrays import SortedHashes
from clickmill.llm.frames import map_text_blocks
from clickmill.llm.texts import Texts, span_hashes

_SHINGLE_BYTES = 32
_CLUSTER_SIZE_THRESHOLD = 4


@dataclass(frozen=True)
class NearDuplicateWeights:
    """A sample's frequent sketches and their per-text weights. The last entry of ``shares`` is the default, 1."""

    sketches: SortedHashes
    shares: np.ndarray

    @classmethod
    def among(cls, sample: DataFrame) -> NearDuplicateWeights:
        """Compute the weights from the ``text`` column of a bounded sample."""
        sketched = map_text_blocks(
            sample,
            lambda texts: _compute_sketches(texts).view(np.int64),
            "low long, high long",
            col("text"),
        )
        exploded = sketched.select(
            explode(array_distinct(array("low", "high"))).alias("sketch")
        )
        frequent = (
            exploded.groupBy("sketch")
            .count()
            .where(col("count") > _CLUSTER_SIZE_THRESHOLD)
            .toArrow()
        )
        sketches, order = np.unique(
            frequent["sketch"].to_numpy().view(np.uint64), return_index=True
        )
        # Use powers of two so that floating-point sums of the weights do not depend on order.
        exponents = np.ceil(
            np.log2(frequent["count"].to_numpy()[order] / _CLUSTER_SIZE_THRESHOLD)
        )
        return cls(SortedHashes(sketches), np.append(0.5**exponents, 1))

    def weights(self, texts: Texts) -> np.ndarray:
        return np.minimum(
            *(
                self.shares[self.sketches.find(sketches)]
                for sketches in _compute_sketches(texts)
            )
        )


def _compute_sketches(texts: Texts) -> np.ndarray:
    """Return the minimum and maximum shingle hash of each text. Near duplicates rarely differ in both."""
    is_start = texts.units == ord(" ")
    is_start[texts.bounds[:-1]] = True
    starts = np.flatnonzero(is_start)
    shingles = texts.spans(starts, starts + _SHINGLE_BYTES)
    hashes = span_hashes(
        texts.units,
        starts,
        np.minimum(shingles.ends, texts.bounds[shingles.owners + 1]),
    )
    return np.stack(
        [
            ufunc.reduceat(hashes, shingles.bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        ]
    )
