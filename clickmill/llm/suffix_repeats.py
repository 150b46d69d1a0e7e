"""Find repeated windows in a sorted sequence of anchored suffixes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np

from clickmill.llm.arrays import changes, distinct, merge_intervals
from clickmill.llm.suffix_runs import LOCATION_DTYPE, Run, Suffix, common_prefix_length

SPAN_DTYPE = np.dtype(
    [("id_hash", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_SUFFIXES_PER_BATCH = 1 << 13


def _covering_spans(
    suffixes: Sequence[Suffix], bytes_before: Sequence[int], bytes_after: Sequence[int]
) -> np.ndarray:
    """Merge the suffixes' ``[position - bytes_before, position + bytes_after)`` ranges into a minimal set of spans."""
    locations = np.frombuffer(
        b"".join([suffix[2] for suffix in suffixes]), LOCATION_DTYPE
    )
    order = np.lexsort((locations["id_hash"], locations["text_hash"]))
    is_new_doc = changes(locations["id_hash"][order], locations["text_hash"][order])
    # Pack the document index into the upper bits so that intervals from different documents never merge.
    positions = locations["position"].astype(np.int64)
    positions[order] += np.cumsum(is_new_doc) - 1 << 32
    starts, ends = merge_intervals(
        positions - np.array(bytes_before, np.int64),
        positions + np.array(bytes_after, np.int64),
    )
    documents = locations[order[is_new_doc]][starts >> 32]
    return np.rec.fromarrays(
        [documents["id_hash"], documents["text_hash"], starts % 2**32, ends % 2**32],
        SPAN_DTYPE,
    )


def full_window_spans(suffixes: Sequence[Suffix]) -> np.ndarray:
    """Return the spans covering all windows of each suffix."""
    return _covering_spans(
        suffixes,
        [len(suffix[1]) for suffix in suffixes],
        [len(suffix[0]) for suffix in suffixes],
    )


def split_duplicates(suffixes: Sequence[Suffix]) -> tuple[list[int], list[Suffix]]:
    """Return the first index of each distinct suffix, and every occurrence of the duplicated suffixes.

    Suffixes are duplicates if both their bytes and their left contexts match.
    """
    first_indices, duplicate_indices = {}, set()
    for index, suffix in enumerate(suffixes):
        if (first_index := first_indices.setdefault(suffix[:2], index)) != index:
            duplicate_indices.update((first_index, index))
    return list(first_indices.values()), [
        suffixes[index] for index in sorted(duplicate_indices)
    ]


def find_repeated_spans(
    run: Run, window_size: int, anchor_size: int
) -> Iterator[np.ndarray]:
    """Yield ``SPAN_DTYPE`` arrays covering exactly the windows that occur in more than one suffix of the run."""
    duplicates, candidates = [], []
    for cluster in _cluster_by_anchor(run, anchor_size):
        unique_indices, cluster_duplicates = split_duplicates(
            [suffix for _, suffix in cluster]
        )
        duplicates += cluster_duplicates
        if len(unique_indices) > 1:
            candidates += [cluster[index] for index in unique_indices]
        if len(duplicates) + len(candidates) >= _SUFFIXES_PER_BATCH:
            yield from (
                full_window_spans(duplicates),
                _shared_spans(candidates, window_size, anchor_size),
            )
            duplicates, candidates = [], []
    yield from (
        full_window_spans(duplicates),
        _shared_spans(candidates, window_size, anchor_size),
    )


def _cluster_by_anchor(
    run: Run, anchor_size: int
) -> Iterator[list[tuple[int, Suffix]]]:
    """Yield clusters of two or more consecutive suffixes that start with the same anchor."""
    cluster = []
    for entry in run:
        if entry[0] >= anchor_size:
            cluster.append(entry)
            continue
        if len(cluster) > 1:
            yield cluster
        cluster = [entry]
    if len(cluster) > 1:
        yield cluster


def _shared_spans(
    candidates: list[tuple[int, Suffix]], window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the spans covering windows shared by two or more candidate suffixes.

    Two suffixes share the window starting ``lookback`` bytes before them if they match for that many
    bytes to the left and for the rest of the window to the right. Right matches are adjacent in the run,
    and left matches are adjacent after sorting by reversed left context, which avoids comparing all pairs.
    """
    suffixes = [suffix for _, suffix in candidates]
    right_lcps = np.array([lcp for lcp, _ in candidates], np.int64)
    cluster_ids = np.cumsum(right_lcps < anchor_size).tolist()
    left_contexts = sorted(
        (cluster_id, suffix[1][::-1], index)
        for index, (cluster_id, suffix) in enumerate(zip(cluster_ids, suffixes))
    )
    adjacent_pairs = zip([(None, b"", None), *left_contexts], left_contexts)
    left_lcps = np.array(
        [
            common_prefix_length(a[1], b[1]) if a[0] == b[0] else -1
            for a, b in adjacent_pairs
        ],
        np.int64,
    )
    left_ranks = np.argsort([index for _, _, index in left_contexts])

    def max_adjacent_lcp(lcps: np.ndarray) -> np.ndarray:
        return np.maximum(lcps, np.roll(lcps, -1))

    min_lookback = window_size - max_adjacent_lcp(right_lcps)
    max_lookback = max_adjacent_lcp(left_lcps)[left_ranks]
    bytes_before, bytes_after = np.zeros((2, len(suffixes)), np.int64)
    for lookback in range(max_lookback.max(initial=-1) + 1):
        eligible_indices = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        right_groups = np.cumsum(right_lcps < window_size - lookback)[eligible_indices]
        left_groups = np.cumsum(left_lcps < lookback)[left_ranks[eligible_indices]]
        window_ids = distinct(right_groups << 32 | left_groups)[1]
        repeated_indices = eligible_indices[np.bincount(window_ids)[window_ids] > 1]
        bytes_before[repeated_indices] = lookback
        bytes_after[repeated_indices] = np.maximum(
            bytes_after[repeated_indices], window_size - lookback
        )
    return _covering_spans(
        list(compress(suffixes, bytes_after)),
        bytes_before[bytes_after > 0],
        bytes_after[bytes_after > 0],
    )
