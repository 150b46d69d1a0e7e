"""Column expressions for parsing click-log lines and their packed tokens.

Lines have the format ``head|tokens``; additional fields are ignored. A line is a valid *sample* if its
head ends in a digit (the label) and all of its whitespace-separated tokens are integers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    greatest,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_substr,
    right,
    shiftleft,
    shiftright,
    split_part,
    substr,
    substring_index,
    when,
)

from clickmill.features import VALUE_BITS, VALUE_MASK
from clickmill.functions.text import WHITE_SPACE, is_blank, strip

LABELS = range(10)

# The token field allows digits and whitespace in any order, and signs only at the start of a token, before a digit.
# Most fields contain only digits and spaces; any other field is captured with its leading pipe to flag the slow path.
# Enumerating characters lets the regex engine use a lookup table, and no quantifier here backtracks or recurses.
_HEAD_PATTERN = r"\A[^|]*[0-9]\s*+(?=\|)"
_PLAIN_FIELD_PATTERN = r"(?<=\|)[0123456789 ]*+"
_ANY_FIELD_PATTERN = rf"\|(?:[0123456789{WHITE_SPACE}]++|(?<=[\s|])[+-](?=[0-9]))*+"
_SAMPLE_PATTERN = (
    rf"{_HEAD_PATTERN}\|?({_PLAIN_FIELD_PATTERN}|{_ANY_FIELD_PATTERN})(?:\||\z)"
)
_INVALID_TOKEN_PATTERN = r"(?<!\S)(?![+-]?[0-9]++(?!\S))\S++"


def is_valid_sample(line: Column) -> Column:
    return line.isNotNull() & line.rlike(_SAMPLE_PATTERN)


def get_parse_error(line: Column) -> Column:
    """Return the error code for a malformed line, or null for a valid sample."""
    return (
        when(is_valid_sample(line), lit(None))
        .when(is_blank(line), "blank")
        .when(~line.contains("|"), "no_pipe")
        .when(~line.rlike(_HEAD_PATTERN), "bad_label")
        .otherwise("bad_token")
    )


def first_invalid_token(line: Column) -> Column:
    return regexp_substr(
        split_part(line, lit("|"), lit(2)), lit(_INVALID_TOKEN_PATTERN)
    )


def extract_label(sample: Column) -> Column:
    """Parse the label from the last character of a sample's head, so ``-1`` gives 1 and ``10`` gives 0."""
    return right(strip(substring_index(sample, "|", 1)), lit(1)).try_cast("bigint")


def extract_token_texts(line: Column) -> Column:
    """Return an array containing the raw token field, or an empty array for a malformed line.

    A single regex match handles both validation and extraction.
    """
    return regexp_extract_all(line, lit(_SAMPLE_PATTERN), 1)


def split_tokens(text_col: str) -> Column:
    """Split a token field from ``extract_token_texts`` into integers. Tokens that overflow 64 bits become null."""
    fast_path = f"array_remove(split({text_col}, ' '), '')"
    tokens_sql = f"if(startswith({text_col}, '|'), regexp_extract_all({text_col}, '[0-9+-]+', 0), {fast_path})"
    return expr(f"try_cast({tokens_sql} AS array<bigint>)")


def slot_of(token: Column) -> Column:
    """Return the token's slot in 0..511, or -1 for negative and oversized tokens."""
    return greatest(shiftright(token, VALUE_BITS), lit(-1)).cast("int")


def unpack_value(token: Column) -> Column:
    return token.bitwiseAND(VALUE_MASK)


def missing_token(slot: Column) -> Column:
    return shiftleft(slot.cast("bigint"), VALUE_BITS)


def pack_token(slot: Column, value: Column) -> Column:
    """Pack a slot and a raw value into a token. Return null if the value does not fit in 54 bits."""
    return when(value.between(0, VALUE_MASK), missing_token(slot) + value)


def pack_id(slot: Column, value_id: Column) -> Column:
    """Pack a slot and a vocabulary id into a token. An out-of-range id fails the job to prevent id collisions."""
    message = format_string(
        f"id %s of slot %s is outside 0..{VALUE_MASK - 1}", value_id, slot
    )
    return when(
        value_id.between(0, VALUE_MASK - 1), missing_token(slot) + value_id
    ).otherwise(raise_error(message))


def slot_to_feature(slot: Column) -> Column:
    return concat(lit("f"), slot.cast("string"))


def feature_to_slot(feature: Column) -> Column:
    return substr(feature, lit(2)).try_cast("int")


def slot_in(slots: Iterable[int]) -> Column:
    """Return whether the ``slot`` column is in ``slots``."""
    slots_sql = ", ".join(map(str, slots))
    return expr(f"slot IN ({slots_sql})") if slots_sql else lit(False)
