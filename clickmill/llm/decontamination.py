"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The benchmark is broadcast, so the corpus is read once and never shuffled. The automaton stores each
normalised question and answer once, split into non-overlapping anchors of half a window. Every window
contains a complete anchor, so only the few candidate windows around a match need to be verified. Indexing
all overlapping windows would give the same matches, but multiply the automaton's size by the window length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from clickmill.llm.arrays import merge_intervals, concat_ranges, build_struct_lists
from clickmill.llm.frames import DOCUMENT_KEY, AliasedFrame, map_text_blocks
from clickmill.llm.texts import NormalisedTexts, Texts
from clickmill.scratch import materialize

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: Fraction = Fraction(1, 20),
    fields: Sequence[str] = ("text",),
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words from one of an item's ``fields``, such as its question or its
    answer. A field with at least one but fewer than ``window`` words is treated as a single window.

    Adds ``n_words``, ``n_hit``, ``items`` (the matched item ids, as sorted strings), ``spans`` (the
    maximal runs of matched words, as half-open word and character ranges in the original text) and
    ``contaminated`` (true if the fraction of matched words is non-zero and at least ``min_share``).

    Each worker needs about 70 times the benchmark's text size in memory. A benchmark larger than
    ``automaton_bytes`` is split into chunks of about that size, and the corpus is scanned once per
    chunk. Chunking does not change the result.

    A null or empty text or field has no words. An item with a null id still matches but is omitted
    from ``items``. Duplicate items count once. Each row is evaluated independently on its full text,
    regardless of its id. An empty benchmark matches nothing, and an empty corpus returns an empty
    DataFrame. Input columns are preserved unless an added column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    aliased = AliasedFrame(docs)
    text = aliased.text(text_column)
    *earlier_chunks, last_chunk = _split_benchmark(
        benchmark, item_column, fields, automaton_bytes
    )

    df = aliased.rows
    if earlier_chunks:
        df = df.withColumns(aliased.key(id_column, text_column))
        df = df.join(
            _scan_benchmark_chunks(df, text, earlier_chunks, window),
            DOCUMENT_KEY,
            "left",
        )
    else:
        df = df.withColumns({"known_spans": lit(None), "known_items": lit(None)})
    scanned_df = _scan_benchmark_chunk(df, text, last_chunk, window, col("known_spans"))

    threshold = Fraction(min_share).limit_denominator(10**6)
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    result_df = scanned_df.withColumns(
        {
            "items": sort_array(array_union("items", coalesce("known_items", array()))),
            "contaminated": (col("n_hit") > 0) & meets_threshold,
        }
    )
    return aliased.restore(
        result_df, "n_words", "n_hit", "items", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. ``options`` are passed to ``find_contamination``."""
    aliased = AliasedFrame(docs)
    df = aliased.rows.withColumns(
        {"doc_id": aliased[id_column], "text": aliased[text_column]}
    )
    return aliased.restore(
        find_contamination(df, benchmark, **options).where(~col("contaminated"))
    )


def _split_benchmark(
    benchmark: DataFrame, item_column: str, fields: Sequence[str], max_bytes: int
) -> list[DataFrame]:
    aliased = AliasedFrame(benchmark)
    passages = aliased.rows.select(
        aliased[item_column].cast("string").alias("item"),
        explode(array(*(aliased.text(name).cast("binary") for name in fields))).alias(
            "text"
        ),
    )
    passages = passages.where("length(text) > 0")
    n_bytes = passages.selectExpr(
        "sum(length(text) + coalesce(octet_length(item), 0))"
    ).first()[0]
    n_chunks = math.ceil((n_bytes or 1) / max_bytes)
    if n_chunks == 1:
        return [passages]
    passages = materialize(passages.distinct())
    return [
        passages.where(pmod(xxhash64("item", "text"), lit(n_chunks)) == i)
        for i in range(n_chunks)
    ]


def _scan_benchmark_chunks(
    df: DataFrame, text: Column, chunks: list[DataFrame], window: int
) -> DataFrame:
    """Aggregate matches across chunks for each document that has any. Only one automaton is in use at a time."""
    scans = (
        _scan_benchmark_chunk(df, text, chunk, window, lit(None)) for chunk in chunks
    )
    match_dfs = [
        materialize(scan.where("n_hit > 0").select(*DOCUMENT_KEY, "spans", "items"))
        for scan in scans
    ]
    agg_exprs = [
        flatten(collect_set(name)).alias(f"known_{name}") for name in ("spans", "items")
    ]
    return reduce(DataFrame.union, match_dfs).groupBy(*DOCUMENT_KEY).agg(*agg_exprs)


def _scan_benchmark_chunk(
    df: DataFrame, text: Column, chunk: DataFrame, window: int, known_spans: Column
) -> DataFrame:
    passages = chunk.toArrow().to_pydict()
    matcher = df.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(passages["item"], passages["text"], window)
    )
    known_spans = coalesce(known_spans.cast(_SPANS_TYPE), array())
    return map_text_blocks(
        df,
        lambda texts, spans: matcher.value.scan(texts, spans),
        _MATCH_SCHEMA,
        text,
        known_spans,
    )


class _BenchmarkMatcher:
    """Matches texts against benchmark passages. The automaton is built lazily, once per worker."""

    def __init__(
        self, items: list[str | None], passages: list[bytes], window: int
    ) -> None:
        self._items, self._passages = items, passages
        self._window = window
        self._piece = (window + 1) // 2

    @cached_property
    def _patterns(self) -> tuple[ahocorasick.Automaton, dict[str, list[str | None]]]:
        """The automaton, which stores each pattern's word count, and a mapping from window to item ids."""
        normalised = NormalisedTexts.of(Texts.of(self._passages), _SEPARATORS)
        text = _to_search_string(normalised)
        starts = normalised.starts.tolist()
        bounds = normalised.words.bounds.tolist()

        def iter_ngrams(first: int, end: int, width: int, step: int) -> Iterator[str]:
            return (
                text[starts[word] : starts[word + width] + 1]
                for word in range(first, end - width + 1, step)
            )

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        items_by_window = {}
        for item, first, end in zip(self._items, bounds, bounds[1:]):
            if width := min(self._window, end - first):
                anchor_width = self._piece if width == self._window else width
                for pattern in iter_ngrams(first, end, anchor_width, step=anchor_width):
                    automaton.add_word(pattern, anchor_width)
                for window in iter_ngrams(first, end, width, step=1):
                    items_by_window.setdefault(window, []).append(item)
        automaton.make_automaton()
        return automaton, items_by_window

    def _occurrences(
        self, normalised: NormalisedTexts
    ) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Return the start and exclusive end word index of each window match, and the matched windows per text."""
        automaton, items_by_window = self._patterns
        text = _to_search_string(normalised)
        words = normalised.words
        matches = automaton.iter(text) if items_by_window else ()
        end_offsets, widths = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(normalised.starts, end_offsets)

        # A match may be a complete short passage, or an anchor for the candidate windows that contain it.
        anchors = ends[widths == self._piece]
        candidates = np.unique(
            concat_ranges(
                anchors - self._window,
                np.full(len(anchors), self._window - self._piece + 1),
            )
        )
        candidates = candidates[candidates >= 0]
        starts = np.append(ends - widths, candidates)
        ends = np.append(ends, candidates + self._window)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1

        is_match = np.zeros(len(starts), bool)
        windows_by_text = [set() for _ in words.counts]
        for i in np.flatnonzero(ends <= words.bounds[text_indices + 1]).tolist():
            if (
                window := text[
                    normalised.starts[starts[i]] : normalised.starts[ends[i]] + 1
                ]
            ) in items_by_window:
                is_match[i] = True
                windows_by_text[text_indices[i]].add(window)
        return starts[is_match], ends[is_match], windows_by_text

    def scan(self, texts: Texts, known_spans: pa.Array) -> tuple:
        normalised, (_, items_by_window) = (
            NormalisedTexts.of(texts, _SEPARATORS),
            self._patterns,
        )
        words, (starts, ends, windows_by_text) = normalised.words, self._occurrences(
            normalised
        )
        items = [
            list(set().union(*map(items_by_window.get, windows)) - {None})
            for windows in windows_by_text
        ]

        flat_spans = known_spans.flatten()
        word_offsets = np.repeat(words.bounds[:-1], known_spans.value_lengths())
        starts = np.append(
            starts, flat_spans.field("first_word").to_numpy() + word_offsets
        )
        ends = np.append(ends, flat_spans.field("end_word").to_numpy() + word_offsets)
        starts, ends = merge_intervals(starts, ends, apart_at=words.bounds)
        hits = texts.spans(words.starts[starts], words.ends[ends - 1])
        spans = build_struct_lists(
            hits.bounds,
            first_word=starts - words.bounds[hits.owners],
            end_word=ends - words.bounds[hits.owners],
            start=_count_characters_between(
                texts, texts.bounds[hits.owners], hits.starts
            ),
            end=_count_characters_between(texts, texts.bounds[hits.owners], hits.ends),
        )
        return words.counts, hits.sums(ends - starts), spans, items


def _to_search_string(normalised: NormalisedTexts) -> str:
    """Decode to one character per byte, with spaces around every word so that only whole words match."""
    return " " + normalised.data.tobytes().decode("latin-1")


def _count_characters_between(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    continuations = np.flatnonzero(texts.units & 0xC0 == 0x80)
    return (
        ends
        - starts
        - (
            np.searchsorted(continuations, ends)
            - np.searchsorted(continuations, starts)
        )
    )
