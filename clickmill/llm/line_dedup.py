"""Line-level deduplication: remove repeated line sequences such as footers, licences and copied pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    rank,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickmill.llm.frames import DOCUMENT_KEY, AliasedFrame, shuffle_partitions
from clickmill.llm.texts import WHITE_SPACE


def remove_repeated_lines(
    docs: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every ``window`` of consecutive lines that duplicates an earlier one.

    Occurrences are ordered by document id, then by position in the document. Lines are split on line
    feeds and compared with leading and trailing whitespace trimmed. Blank lines do not count towards a
    window, but are dropped when they fall inside a removed one. Duplicates are detected on the original
    input only.

    Adds ``n_lines``, ``n_removed``, ``removed`` (the merged line spans, ``start`` inclusive and ``end``
    exclusive) and ``kept_text``.

    Null and empty texts have no lines and are left unchanged, as are texts shorter than one window.
    Null ids sort last, and different texts with the same id are ordered by text hash. Rows with the
    same id and text are treated as one document and all get its result. The cost per text is linear in
    its length. Empty input returns an empty DataFrame. Other columns are preserved unless an output
    column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    aliased = AliasedFrame(docs)
    text = aliased.text(text_column)
    lines = when(text == "", array()).otherwise(split(text, "\n"))
    keyed = aliased.rows.withColumns(aliased.key(id_column, text_column))

    windows = _hash_line_windows(
        keyed.select(aliased[id_column].alias("id"), "text_hash", lines.alias("lines")),
        window,
    )
    duplicate_spans = (
        _find_duplicate_windows(windows)
        .groupBy(xxhash64("id").alias("id_hash"), "text_hash")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("covered"))
        .select(*DOCUMENT_KEY, _merge_windows(col("covered")).alias("removed"))
    )
    joined = keyed.join(duplicate_spans, DOCUMENT_KEY, "left").withColumns(
        {"lines": lines, "removed": coalesce("removed", array())}
    )
    result = joined.withColumns(
        {
            "n_lines": size("lines").cast("long"),
            "n_removed": aggregate(
                "removed",
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "kept_text": when(
                aliased[text_column].isNotNull(),
                _remove_line_spans(col("lines"), col("removed")),
            ),
        }
    )
    return aliased.restore(result, "n_lines", "n_removed", "removed", "kept_text")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per sliding window, with its position and a 128-bit hash of its line hashes."""
    hashed_lines = transform(
        "lines",
        lambda line, i: struct(
            i.alias("at"),
            xxhash64(btrim(line, lit(WHITE_SPACE.decode()))).alias("hash"),
        ),
    )
    non_blank = docs.withColumn(
        "lines", F.filter(hashed_lines, lambda line: line["hash"] != xxhash64(lit("")))
    )
    n_windows = greatest(size("lines") - (window - 1), lit(0))
    line_columns = [f"line{offset}" for offset in range(window)]
    shifted = [
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(line_columns)
    ]
    hashes = [col(name)["hash"] for name in line_columns]
    return non_blank.select("id", "text_hash", inline(arrays_zip(*shifted))).select(
        "id",
        "text_hash",
        col(line_columns[0])["at"].alias("start"),
        (col(line_columns[-1])["at"] + 1).alias("end"),
        xxhash64(*hashes).alias("high"),
        xxhash64(lit(1), *reversed(hashes)).alias("low"),
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window.

    Ranks in two stages so that very frequent windows do not cause skew. Occurrences are salted into as
    many buckets as there are shuffle partitions, and only the first in each bucket is ranked globally.
    """
    sort_keys = [col("id").asc_nulls_last(), "text_hash", "start"]
    is_duplicate = (
        rank().over(Window.partitionBy("high", "low", "heat").orderBy(*sort_keys)) > 1
    )
    salt = pmod(
        F.hash("id", "text_hash", "start"),
        lit(shuffle_partitions(windows.sparkSession)),
    )
    salted = windows.withColumn("heat", salt).withColumn("lost_heat", is_duplicate)
    regrouped = salted.withColumn(
        "heat", when(col("lost_heat"), col("heat")).otherwise(-1)
    )
    return regrouped.withColumn("lost_final", is_duplicate).where(
        col("lost_heat") | col("lost_final")
    )


def _merge_windows(spans: Column) -> Column:
    """Merge overlapping or adjacent window spans. The spans must be sorted, and none may contain another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (span["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(size(lines)))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
