"""Exact deduplication of long byte substrings using a distributed merge sort of suffixes.

1. Each task extracts the suffixes at its texts' anchors (``suffix_anchors``) and sorts them into
   runs. Duplicates within a run are resolved map-side, so only one copy is shuffled.
2. The runs are partitioned by anchor hash, front-coded and shuffled.
3. Each group merges its runs with a loser tree (``suffix_runs``). This produces one partition of a sparse
   suffix array, with the longest common prefix (LCP) lengths used to find repeats (``suffix_repeats``).

Hashes only determine how suffixes are partitioned. Matching always compares the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from clickmill.llm.arrays import SortedHashes, merge_intervals, build_struct_lists
from clickmill.llm.frames import (
    DOCUMENT_KEY,
    AliasedFrame,
    choose_group_count,
    apply_per_group,
    map_text_blocks,
)
from clickmill.llm.suffix_anchors import Anchors, anchor_sizes
from clickmill.llm.suffix_repeats import (
    SPAN_DTYPE,
    find_repeated_spans,
    split_duplicates,
    full_window_spans,
)
from clickmill.llm.suffix_runs import (
    LOCATION_DTYPE,
    Run,
    Suffix,
    decode_run,
    encode_run,
    merge_runs,
)
from clickmill.llm.texts import BLOCK_BYTES, SpanHasher, Texts, blocks
from clickmill.runtime import map_batches
from clickmill.scratch import materialize, shuffles_freed

_RUN_SCHEMA = "group int, lengths binary, places binary, data binary, settled binary"
_RUN_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        **dict.fromkeys(["lengths", "places", "data", "settled"], pa.binary()),
    }
)
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
_SPAN_SCHEMA = "id_hash long, text_hash long, start int, end int"
_MAX_HOT_ANCHORS = 500_000
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class SortSizes:
    """Task sizing parameters for the distributed sort. They do not affect the result.

    A run buffers ``run_suffixes`` suffixes, and a group merges the suffixes of about ``group_bytes`` of
    text. A run is split into at most ``fan_out`` chunks; more groups require multiple shuffles. An anchor
    is hot if it has more than ``max_contexts`` distinct contexts, estimated from one in ``sample_one_in``
    segments. Texts are read in overlapping segments of ``segment_bytes``.
    """

    run_suffixes: int = 80_000
    group_bytes: int = 8 << 20
    fan_out: int = 8192
    max_contexts: int = 16_384
    sample_one_in: int = 32
    segment_bytes: int = BLOCK_BYTES // 2


def remove_repeated_substrings(
    docs_df: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: SortSizes = SortSizes(),
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Matches are
    computed on the original input and never cross document boundaries.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal ``[start, end)`` byte ranges), ``kept``
    (the remaining bytes) and ``kept_text`` (those bytes as text, with U+FFFD for split characters).

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. IDs may be null or
    duplicated; a duplicate row counts as another occurrence of its text. Empty input produces empty
    output. Long texts are read in segments without affecting the result. Other columns are preserved
    unless an output column has the same name.
    """
    if not 1 <= length <= BLOCK_BYTES:
        raise ValueError(f"the length must be from 1 to {BLOCK_BYTES}")
    aliased = AliasedFrame(docs_df)
    text = aliased.text(text_column)
    keyed_df = aliased.rows.withColumns(aliased.key(id_column, text_column))
    spans_df = _find_repeated_spans(
        keyed_df.select(*DOCUMENT_KEY, text.cast("binary").alias("text")), length, sizes
    )
    # The spans are small. Materialize them to free the runs' shuffle files before the texts are shuffled.
    with shuffles_freed(docs_df.sparkSession):
        spans_df = materialize(spans_df)
    doc_spans_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("covered")
    )
    deduped_df = map_text_blocks(
        keyed_df.join(doc_spans_df, DOCUMENT_KEY, "left"),
        _remove_spans,
        _REMOVAL_SCHEMA,
        text,
        coalesce("covered", array()),
    )
    deduped_df = deduped_df.withColumn(
        "kept_text", make_valid_utf8(col("kept").cast("string"))
    )
    return aliased.restore(
        deduped_df, "n_bytes", "n_removed", "removed", "kept", "kept_text"
    )


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes suffixes to ``fan_out ** levels`` groups. Each shuffle resolves one base-``fan_out`` digit of the group ID."""

    fan_out: int
    levels: int

    @classmethod
    def reaching(cls, min_groups: int, max_fan_out: int) -> _ShuffleRouter:
        levels = max(1, math.ceil(math.log(min_groups, max_fan_out)))
        return cls(math.ceil(min_groups ** (1 / levels)), levels)

    @property
    def groups(self) -> int:
        return self.fan_out**self.levels

    def dealt(self, chunks_df: DataFrame) -> DataFrame:
        """Repartition to one task per group, or spread groups evenly if Spark could not schedule that many tasks."""
        return chunks_df.repartitionById(min(self.groups, _MAX_TASKS), "group")

    def pieces(
        self, run: list[Suffix], level: int, salt: int, resolved_spans: list[bytes]
    ) -> pa.Table:
        """Partition a sorted run for shuffle ``level`` (1-based). ``salt`` fills the unresolved group ID digits."""
        modulus = self.fan_out**level
        group_offset = salt % self.fan_out ** (self.levels - level) * modulus
        unique_indices, duplicates = split_duplicates(run)
        suffixes_by_group = {}
        for index in unique_indices:
            suffixes_by_group.setdefault(
                run[index][3] % modulus + group_offset, []
            ).append(run[index])
        compressor = zstandard.ZstdCompressor()
        rows = [
            {"group": group, **encode_run(suffixes, compressor)}
            for group, suffixes in suffixes_by_group.items()
        ]
        for spans in filter(
            None, [*resolved_spans, full_window_spans(duplicates).tobytes()]
        ):
            rows.append({"group": crc32(spans) % self.groups, "settled": spans})
        return pa.Table.from_pylist(rows, _RUN_ARROW_SCHEMA)


def _find_repeated_spans(
    texts_df: DataFrame, length: int, sizes: SortSizes
) -> DataFrame:
    spark = texts_df.sparkSession
    offsets = sequence(lit(0), F.length("text") - length, lit(sizes.segment_bytes))
    segments_df = texts_df.where(F.length("text") >= length).withColumn(
        "offset", explode(offsets)
    )
    segments_df = segments_df.withColumn(
        "text", substring("text", col("offset") + 1, sizes.segment_bytes + length - 1)
    )

    n_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    router = _ShuffleRouter.reaching(
        choose_group_count(spark, n_bytes, sizes.group_bytes), sizes.fan_out
    )
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(segments_df, length, sizes)
    )

    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = _extract_suffixes(batches, length, hot_anchors.value, router.groups)
        for run in _buffer_suffixes(suffixes, sizes.run_suffixes):
            run.sort(key=itemgetter(0))
            yield from router.pieces(run, 1, crc32(run[0][2]), []).to_batches()

    def merge_and_partition(chunks: pa.Table, level: int) -> pa.Table:
        run, resolved_spans = _merge_group_runs(chunks)
        salt = chunks["group"][0].as_py() // router.fan_out ** (level - 1)
        return router.pieces([suffix for _, suffix in run], level, salt, resolved_spans)

    def merge_and_match(chunks: pa.Table) -> pa.Table:
        run, resolved_spans = _merge_group_runs(chunks)
        matched_spans = find_repeated_spans(run, length, anchor_sizes(length)[0])
        spans = np.concatenate(
            [np.frombuffer(b"".join(resolved_spans), SPAN_DTYPE), *matched_spans]
        )
        return pa.table({name: spans[name].copy() for name in SPAN_DTYPE.names})

    # Sorting makes runs deterministic across task retries and colocates duplicate texts in the same run.
    chunks_df = map_batches(
        segments_df.sortWithinPartitions("text_hash", "offset", "id_hash"),
        sort_runs,
        _RUN_SCHEMA,
    )
    for level in range(2, router.levels + 1):
        chunks_df = apply_per_group(
            router.dealt(chunks_df),
            "group",
            partial(merge_and_partition, level=level),
            _RUN_SCHEMA,
        )
    return apply_per_group(
        router.dealt(chunks_df), "group", merge_and_match, _SPAN_SCHEMA
    )


def _find_hot_anchors(
    segments_df: DataFrame, length: int, sizes: SortSizes
) -> list[SortedHashes]:
    """Find anchors of each size with enough distinct suffixes to cause skew. Full-window anchors are never hot."""
    sample_df = segments_df.where(
        pmod(xxhash64("text"), lit(sizes.sample_one_in)) == 0
    ).select("text")
    hot_anchors = []

    def hash_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"]):
                anchors = Anchors.of(block, length, hot_anchors)
                context_hashes = SpanHasher(block.units).spans(
                    anchors.starts, anchors.ends
                )
                yield pa.record_batch(
                    {
                        "anchor": anchors.hashes.view(np.int64),
                        "context": context_hashes.view(np.int64),
                    }
                )

    for _ in anchor_sizes(length)[:-1]:
        counts_df = (
            map_batches(sample_df, hash_contexts, "anchor long, context long")
            .distinct()
            .groupBy("anchor")
            .count()
        )
        hot_df = counts_df.where(
            col("count") * sizes.sample_one_in > sizes.max_contexts
        )
        hot_hashes = (
            hot_df.orderBy(desc("count"), "anchor")
            .limit(_MAX_HOT_ANCHORS)
            .toArrow()["anchor"]
            .to_numpy()
        )
        if not len(hot_hashes):
            break
        hot_anchors.append(SortedHashes(np.sort(hot_hashes.view(np.uint64))))
    return hot_anchors


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch],
    length: int,
    hot_anchors: list[SortedHashes],
    n_groups: int,
) -> Iterator[list[Suffix]]:
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in (*DOCUMENT_KEY, "offset")}
        for rows, block in blocks(batch["text"]):
            anchors, data = (
                Anchors.of(block, length, hot_anchors),
                block.units.tobytes(),
            )
            locations = np.empty(len(anchors.owners), LOCATION_DTYPE)
            for name in DOCUMENT_KEY:
                locations[name] = columns[name][rows][anchors.owners]
            locations["position"] = (columns["offset"][rows] - block.bounds[:-1])[
                anchors.owners
            ] + anchors.positions
            fields = (
                anchors.starts,
                anchors.positions,
                anchors.ends,
                locations.view(f"V{LOCATION_DTYPE.itemsize}"),
            )
            yield [
                (data[position:end], data[start:position], location, group)
                for start, position, end, location, group in zip(
                    *(field.tolist() for field in fields),
                    (anchors.hashes % n_groups).tolist(),
                )
            ]


def _buffer_suffixes(
    batches: Iterable[list[Suffix]], size: int
) -> Iterator[list[Suffix]]:
    """Buffer suffixes, flushing once ``size`` is reached. The yielded list is reused to keep only one run in memory."""
    run = []
    for batch in batches:
        run += batch
        if len(run) >= size:
            yield run
            run.clear()
    if run:
        yield run


def _merge_group_runs(chunks: pa.Table) -> tuple[Run, list[bytes]]:
    """Return a group's merged run and the spans resolved in earlier stages."""
    decompressor = zstandard.ZstdDecompressor()
    # Shuffle order is nondeterministic, so sort the runs to make a retried task keep the same duplicate.
    encoded_runs = (
        chunks.select(["lengths", "places", "data"])
        .drop_null()
        .sort_by("places")
        .to_pylist()
    )
    runs = [
        decode_run(**encoded_run, decompressor=decompressor)
        for encoded_run in encoded_runs
    ]
    return merge_runs(runs), chunks["settled"].drop_null().to_pylist()


def _remove_spans(texts: Texts, covered: pa.Array) -> tuple:
    spans = covered.flatten()
    offsets = np.repeat(texts.bounds[:-1], covered.value_lengths())
    starts, ends = (spans.field(name).to_numpy() + offsets for name in ("start", "end"))
    removed = texts.spans(*merge_intervals(starts, ends))
    data = texts.units.tobytes()
    bounds = (removed.bounds + np.arange(len(texts) + 1)).tolist()
    starts, ends = np.append(texts.bounds[:-1], removed.ends), np.append(
        removed.starts, texts.bounds[1:] - 1
    )
    retained_parts = [
        data[start:end]
        for start, end in zip(np.sort(starts).tolist(), np.sort(ends).tolist())
    ]
    text_starts = texts.bounds[removed.owners]
    return (
        np.diff(texts.bounds) - 1,
        removed.sums(removed.ends - removed.starts),
        build_struct_lists(
            removed.bounds,
            start=removed.starts - text_starts,
            end=removed.ends - text_starts,
        ),
        [b"".join(retained_parts[start:end]) for start, end in zip(bounds, bounds[1:])],
    )
