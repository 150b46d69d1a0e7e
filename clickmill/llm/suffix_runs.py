"""Front-code sorted suffix runs and merge them with a loser tree that tracks longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", IPDPS 2020.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

# (suffix bytes, left context, packed ``LOCATION_DTYPE`` record, final merge group)
Suffix = tuple[bytes, bytes, bytes, int]
# (LCP length with the previous suffix, suffix) pairs, sorted by suffix.
Run = Iterable[tuple[int, Suffix]]

LOCATION_DTYPE = np.dtype(
    [("id_hash", "<i8"), ("text_hash", "<i8"), ("position", "<i4")]
)
_EXHAUSTED = (-1, None)


def common_prefix_length(left: bytes, right: bytes, offset: int = 0) -> int:
    """Return the length of the common prefix, assuming the first ``offset`` bytes match."""
    end = min(len(left), len(right))
    while offset < end and left[offset] == right[offset]:
        offset += 1
    return offset


def encode_run(
    suffixes: Sequence[Suffix], compressor: zstandard.ZstdCompressor
) -> dict[str, bytes]:
    """Front-code sorted suffixes by dropping the prefix each shares with its predecessor, then compress the rest."""
    headers, parts, previous = [], [], b""
    for text, left_context, _, group in suffixes:
        lcp = common_prefix_length(previous, text)
        headers += lcp, len(left_context), len(text) - lcp, group
        parts += left_context, text[lcp:]
        previous = text
    return {
        "lengths": compressor.compress(
            np.array(headers, "<i4").reshape(-1, 4).T.tobytes()
        ),
        "places": b"".join([suffix[2] for suffix in suffixes]),
        "data": compressor.compress(b"".join(parts)),
    }


def decode_run(
    lengths: bytes, places: bytes, data: bytes, decompressor: zstandard.ZstdDecompressor
) -> Run:
    columns = (
        np.frombuffer(decompressor.decompress(lengths), "<i4").reshape(4, -1).tolist()
    )
    data = decompressor.decompress(data)
    text = b""
    offset = 0
    for lcp, context_length, tail_length, group, location in zip(
        *columns, np.frombuffer(places, f"V{LOCATION_DTYPE.itemsize}").tolist()
    ):
        tail_start = offset + context_length
        left_context = data[offset:tail_start]
        offset = tail_start + tail_length
        text = text[:lcp] + data[tail_start:offset]
        yield lcp, (text, left_context, location, group)


def merge_runs(runs: Sequence[Run]) -> Iterator[tuple[int, Suffix]]:
    """Perform a k-way merge of sorted runs using an LCP-aware loser tree.

    Each node stores the loser of its comparison, and ``lcps`` holds that loser's LCP length with the
    winner. Every loser on the path from the previous winner to the root lost to that winner, so the
    candidate with the longer LCP sorts first. Bytes are compared only when LCP lengths tie, starting
    after the known prefix.
    """
    n_runs = len(runs)
    iterators = [iter(run) for run in runs]
    first_entries = [next(iterator, _EXHAUSTED) for iterator in iterators]
    lcps = [entry[0] for entry in first_entries]
    heads = [entry[1] for entry in first_entries]

    def break_tie(run_a: int, run_b: int) -> tuple[int, int]:
        if lcps[run_a] < 0:
            return run_a, run_b
        left, right = heads[run_a][0], heads[run_b][0]
        lcp = common_prefix_length(left, right, lcps[run_a])
        if lcp < len(left) and (lcp == len(right) or right[lcp] < left[lcp]):
            run_a, run_b = run_b, run_a
        lcps[run_b] = lcp
        return run_a, run_b

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        run_a, run_b = sorted(
            winners[2 * node : 2 * node + 2], key=lambda run: -lcps[run]
        )
        winners[node], losers[node] = (
            break_tie(run_a, run_b) if lcps[run_a] == lcps[run_b] else (run_a, run_b)
        )

    winner = winners[1] if n_runs else None
    while n_runs and lcps[winner] >= 0:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (winner + n_runs) >> 1
        while node:
            candidate = losers[node]
            if lcps[candidate] > lcps[winner]:
                winner, losers[node] = candidate, winner
            elif lcps[candidate] == lcps[winner]:
                winner, losers[node] = break_tie(winner, candidate)
            node >>= 1
