"""Tests for sliding-window line deduplication."""

import random
from itertools import groupby

import pytest

from clickmill.llm import queries, queries_sql
from clickmill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import make_texts_df
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
)


def reference_line_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - window + 1):
            window_key = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + window]
            )
            if window_key in seen:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + window - 1] + 1,
                    )
                )
            seen.add(window_key)
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(lines)), removed_indices.__contains__
            )
            if is_removed
        ]
        kept_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text, len(lines), len(removed_indices), [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], kept_text


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("window", [1, 3])
def test_random_lines_match_sequential_reference(spark, window):
    rng = random.Random(0)
    lines = [*"abcdefghijk", " a\r", "", "\t", "é"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    assert_rows_equal(
        remove_repeated_lines(make_texts_df(spark, rows), window),
        reference_line_dedup(rows, window),
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, None),
        (9, ""),
        (10, "a\nb"),
    ]
    result = remove_repeated_lines(make_texts_df(spark, rows)).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(result, [(None, "d"), *rows[1:]])


def test_handles_long_document_with_many_duplicate_windows(spark):
    text = "\n".join(f"own {i}\na\nb\nc" for i in range(40_000))
    result = remove_repeated_lines(make_texts_df(spark, [(1, text)])).first()
    assert (
        result.n_removed == 3 * len(result.removed) == 3 * 39_999
        and result.kept_text.count("\n") == 40_002
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_root):
    result = queries.line_dedup(spark, f"{data_root}/sf0.01")
    assert_matches_sql(
        result,
        f"{data_root}/sf0.01",
        queries_sql.DOCUMENTS_WITHOUT_REPEATED_LINES,
        ["documents"],
    )
    assert "Python" not in get_executed_plan(result)
