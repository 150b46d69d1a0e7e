"""Compare parsing with a pure Python reference on exhaustively generated short lines."""

import random
import re
from itertools import product

import pytest
from clickmill.operators.encoding import assemble_sparse_vector, decode, encode
from clickmill.operators.parsing import (
    get_malformed_lines,
    parse_lines,
    split_valid_and_malformed,
)
from clickmill.operators.vocabulary import build_vocabulary, get_max_ids
from clickmill.sources.literal import literal_table
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import line


def make_lines_df(spark, lines):
    return literal_table(spark, enumerate(lines), "line_id bigint, line string")


def expected_parse_error(text: str) -> tuple[str, str | None] | None:
    label_field, *fields = text.split("|")
    if not text.strip():
        return "blank", None
    if not fields:
        return "no_pipe", None
    if not label_field.strip()[-1:].isdigit():
        return "bad_label", None
    return next(
        (
            ("bad_token", token)
            for token in fields[0].split()
            if not re.fullmatch(r"[+-]?\d+", token)
        ),
        None,
    )


def test_every_short_line_is_either_parsed_or_rejected(spark):
    suffixes = [
        "".join(chars)
        for length in range(6)
        for chars in product("7| \t-x", repeat=length)
    ]
    lines = suffixes + [f"10|{suffix}" for suffix in suffixes]
    expected_valid, expected_malformed = [], []
    for line_id, text in enumerate(lines):
        if error := expected_parse_error(text):
            expected_malformed.append((line_id, text, *error))
        else:
            label_field, tokens, *_ = text.split("|")
            expected_valid.append(
                (
                    line_id,
                    int(label_field.strip()[-1]),
                    [int(token) for token in tokens.split()],
                )
            )

    df = make_lines_df(spark, lines)
    for valid_df, malformed_df in [
        (parse_lines(df), get_malformed_lines(df)),
        split_valid_and_malformed(df),
    ]:
        assert_rows_equal(valid_df, expected_valid)
        assert_rows_equal(malformed_df, expected_malformed)
