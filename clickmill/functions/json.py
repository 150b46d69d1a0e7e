"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect trailing content,
the input is parsed inside an array, between two sentinel objects containing its MD5 hash.
Both sentinels end up in the expected positions only if the whole input was parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    md5,
    reverse,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}


def _seal(text: Column) -> Column:
    return concat(lit('{"_seal":"'), md5(text), lit('"}'))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(value), func)[0]


def _parse_list_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse comma-separated JSON objects, or return null for other input. ``element_type`` must allow ``_seal``.

    The parser continues after a syntax error inside a field and only reports it when the top-level
    value is an object, so the array is wrapped in one.
    """

    def validate_and_unwrap(parsed: Column) -> Column:
        values = parsed["list"]
        leading, trailing = (
            try_element_at(values, lit(pos))["_seal"].try_cast("string")
            for pos in (1, -1)
        )
        is_valid = (
            (leading == md5(text))
            & (trailing == leading)
            & (size(values) > 2)
            & parsed["_fault"].isNull()
        )
        return when(is_valid, F.slice(values, 2, size(values) - 2))

    document = concat(
        lit('{"list":['), _seal(text), lit(","), text, lit(","), _seal(text), lit("]}")
    )
    return _evaluate_once(
        from_json(
            document, f"list array<{element_type}>, _fault string", _STRICT_JSON_OPTIONS
        ),
        validate_and_unwrap,
    )


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys into a struct of variants. Return null unless ``text`` is exactly one JSON object."""
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    objects = _parse_list_with_sentinel(text, f"struct<{fields_ddl}, _seal: string>")
    return _evaluate_once(objects, lambda parsed: when(size(parsed) == 1, parsed[0]))


def parse_maps(text: Column) -> Column:
    """Parse comma-separated JSON objects into maps of variants, or return null for other input.

    Duplicate keys keep their last value.
    """

    def deduplicate_keys(map_col: Column) -> Column:
        keys = reverse(map_keys(map_col))
        entries = reverse(map_entries(map_col))
        return map_from_entries(
            F.filter(
                entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
            )
        )

    return transform(
        _parse_list_with_sentinel(text, "map<string, variant>"), deduplicate_keys
    )


def is_present(value: Column) -> Column:
    """Return whether a field exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_string(value: Column) -> Column:
    """Extract a JSON string, or return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits, or return null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double, or return null for any other type."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_number_lists(value: Column) -> Column:
    """Extract nested arrays of finite JSON numbers as ``array<array<double>>``.

    For any other input, either the whole result or the invalid elements are null.
    """
    is_numeric = to_json(value).rlike(r"\A[\[\],0-9eE.+-]++\z")
    return when(is_numeric, try_variant_get(value, "$", "array<array<double>>"))
