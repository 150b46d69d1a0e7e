"""Tests for byte-level substring deduplication and the underlying suffix merge sort."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from clickmill.llm import queries, suffix_dedup
from clickmill.llm.suffix_anchors import Anchors
from clickmill.llm.suffix_dedup import SortSizes, remove_repeated_substrings
from clickmill.llm.suffix_runs import LOCATION_DTYPE, decode_run, encode_run, merge_runs
from clickmill.llm.texts import Texts
from clickmill.sources.literal import literal_table
from tests.llm.corpora import generate_text, make_texts_df
from tests.support.compare import assert_rows_equal, read_table_rows

TINY_SORT_SIZES = SortSizes(
    run_suffixes=50,
    group_bytes=1500,
    fan_out=3,
    max_contexts=4,
    sample_one_in=1,
    segment_bytes=97,
)


def brute_force_dedup(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length]
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], kept_bytes


def make_overlapping_texts(seed, length):
    """Generate texts that share substrings of about ``length`` bytes, with and without matching context."""
    rng = random.Random(seed)
    shared_text = generate_text(seed, 300, "south")

    def generate_fragment():
        start = rng.randrange(300)
        size = rng.randrange(length // 2, 2 * length + 1)
        return rng.choice(
            [shared_text[start : start + size], "".join(rng.choices("ab\né", k=size))]
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randrange(6))))
        for doc_id in range(40)
    ]
    periodic_rows = [
        (50, "z" * length),
        (51, "y" * (length + 1)),
        (52, "\0" * 3 * length),
        (53, "qrs" * length),
    ]
    return [
        *rows,
        *periodic_rows,
        (54, None),
        (None, shared_text[-2 * length :]),
        (None, shared_text[-2 * length :]),
        (1, generate_text(9)),
    ]


@pytest.mark.parametrize(
    "length, sizes",
    [
        (200, SortSizes()),
        (200, TINY_SORT_SIZES),
        (20, TINY_SORT_SIZES),
        (1, SortSizes()),
    ],
)
def test_dedup_of_overlapping_texts_matches_brute_force(spark, length, sizes):
    rows = make_overlapping_texts(length, length)
    result = remove_repeated_substrings(make_texts_df(spark, rows), length, sizes=sizes)
    assert_rows_equal(result.drop("text", "kept_text"), brute_force_dedup(rows, length))


def test_split_utf8_character_is_replaced_in_text_but_not_in_bytes(spark):
    result = remove_repeated_substrings(
        make_texts_df(spark, [(1, "abcdé"), (2, "abcdè")]), length=4
    )
    assert_rows_equal(
        result.select("kept", "kept_text"), [(b"\xa9", "�"), (b"\xa8", "�")]
    )


def test_shared_boilerplate_does_not_cause_anchor_skew(spark):
    texts = [
        f"{generate_text(seed, 50)}{generate_text(-1, 25)}{generate_text(1000 + seed, 50)}".encode()
        for seed in range(600)
    ]
    segments_df = literal_table(spark, [(text,) for text in texts], "text binary")
    hot_anchors = suffix_dedup._find_hot_anchors(
        segments_df, 200, SortSizes(max_contexts=50, sample_one_in=1)
    )
    before, after = (
        max(Counter(Anchors.of(Texts.of(texts), 200, hot_keys).hashes).values())
        for hot_keys in ([], hot_anchors)
    )
    assert before > 300 and after <= 50


def round_trip_suffix_run(texts):
    suffixes = [
        (text, text[::-1], bytes(LOCATION_DTYPE.itemsize), len(text))
        for text in sorted(texts)
    ]
    return decode_run(
        **encode_run(suffixes, zstandard.ZstdCompressor()),
        decompressor=zstandard.ZstdDecompressor(),
    )


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_loser_tree_returns_sorted_suffixes_with_lcp_lengths(runs):
    merged = list(merge_runs([round_trip_suffix_run(run) for run in runs]))
    texts = sorted(text for run in runs for text in run)
    assert [(suffix[0], suffix[1], suffix[3]) for _, suffix in merged] == [
        (t, t[::-1], len(t)) for t in texts
    ]
    assert [lcp for lcp, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]


def test_loser_tree_reads_common_prefix_once_per_run():
    class ReadCountingBytes(bytes):
        def __getitem__(self, index):
            read_counts[index] += 1
            return super().__getitem__(index)

    read_counts, rng = Counter(), random.Random(0)
    runs = [
        round_trip_suffix_run(b"p" * 100 + rng.randbytes(4) for _ in range(200))
        for _ in range(8)
    ]
    instrumented_runs = [
        [(lcp, (ReadCountingBytes(suffix[0]),)) for lcp, suffix in run] for run in runs
    ]
    assert len(list(merge_runs(instrumented_runs))) == 1600 and read_counts[50] == 2 * 7


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in brute_force_dedup(rows, 200)
    ]
    assert_rows_equal(queries.substring_dedup(spark, data_dir), expected)
