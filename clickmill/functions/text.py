"""Column expressions for strings. Only ASCII whitespace and digits are recognised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

WHITE_SPACE = " \t\n\x0b\f\r"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return text.isNull() | (strip(text) == "")


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
