"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct
from xxhash import xxh64_intdigest

from clickmill.llm.arrays import concat_ranges
from clickmill.llm.components import connected_components
from clickmill.llm.frames import (
    DOCUMENT_KEY,
    AliasedFrame,
    broadcast_if_small,
    map_text_blocks,
)
from clickmill.llm.hamming import build_hamming_edges
from clickmill.llm.texts import WHITE_SPACE, NormalisedTexts, Texts
from clickmill.operators.lookup import lookup_join
from clickmill.scratch import materialize

_HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``group_size`` of each input row.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. Every sequence of ``shingle`` words is
    hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
    Shorter texts form a single shingle. Fingerprints within Hamming distance ``max_distance`` are
    linked, and ``component_id`` is the smallest ID in the connected component. Fingerprints are
    shuffled instead of text and are deduplicated before the search.

    Null, empty or blank text has fingerprint 0, which is matched like any other. Rows with duplicate
    IDs are fingerprinted independently. ``component_id`` is null only if every ID in the group is null.
    Other columns are ignored, and empty input produces empty output. Long texts are not truncated,
    and a bit that is set in exactly half of the hashes is 0.
    """
    groups_df = _assign_duplicate_groups(
        AliasedFrame(docs_df), shingle, max_distance, id_column, text_column
    )
    return groups_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest ID, unchanged, from each group found by ``near_duplicate_groups``.

    Ties on ID are broken by a hash of the other columns.
    """
    aliased = AliasedFrame(docs_df)
    groups_df = _assign_duplicate_groups(
        aliased, shingle, max_distance, id_column, text_column
    )
    is_canonical = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_hash") == col("first.text_hash")
    )
    duplicate_keys_df = materialize(
        groups_df.where("group_size > 1")
        .groupBy(*DOCUMENT_KEY, is_canonical.alias("is_first"))
        .count()
        .where("not is_first or count > 1")
        .drop("count")
    )
    keyed_df = aliased.rows.withColumns(aliased.key(id_column, text_column))
    unique_df = aliased.restore(
        keyed_df.join(broadcast_if_small(duplicate_keys_df), DOCUMENT_KEY, "left_anti")
    )
    tied_keys_df = duplicate_keys_df.where("is_first")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_df = keyed_df.join(broadcast_if_small(tied_keys_df), DOCUMENT_KEY, "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(aliased.tie_break(id_column))
    )
    return unique_df.union(
        aliased.restore(tied_df.withColumn("turn", row_number).where("turn = 1"))
    )


def _assign_duplicate_groups(
    aliased: AliasedFrame,
    shingle: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's size and canonical member (``first``)."""
    if shingle < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "a shingle needs at least one word, and the distance must be from 0 to 15"
        )
    keyed_df = aliased.rows.withColumns(
        {"doc_id": aliased[id_column], **aliased.key(id_column, text_column)}
    )
    hashed_df = map_text_blocks(
        keyed_df,
        partial(_compute_fingerprints, shingle=shingle),
        "fingerprint long",
        aliased.text(text_column),
    )
    fingerprints_df = materialize(
        hashed_df.select("doc_id", *DOCUMENT_KEY, "fingerprint")
    )

    edges_df = build_hamming_edges(
        materialize(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = lookup_join(
        fingerprints_df, components_df, ["fingerprint"]
    ).withColumn("root", coalesce("root", "fingerprint"))

    member = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    group_stats_df = members_df.groupBy("root").agg(
        F.min(member).alias("first"), count("*").alias("group_size")
    )
    return lookup_join(
        members_df,
        materialize(group_stats_df.where("group_size > 1")),
        ["root"],
        width=5,
    ).withColumns(
        {
            "first": coalesce("first", member),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _compute_fingerprints(texts: Texts, shingle: int) -> tuple[np.ndarray]:
    normalised = NormalisedTexts.of(texts, WHITE_SPACE)
    words = normalised.words
    data = normalised.data.tobytes()
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0
    )
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = normalised.starts[first_words]
    ends = (
        normalised.starts[
            np.minimum(first_words + shingle, words.bounds[text_indices + 1])
        ]
        - 1
    )
    digests = (
        xxh64_intdigest(data[start:end], _HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(first_words)).view(np.uint8).reshape(-1, 8)
    )

    # Per-byte histograms take 8 passes over the hashes, whereas counting each bit would take 64.
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel(),
    )
