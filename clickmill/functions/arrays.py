"""Expressions on arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, expr, transform


def long_array_sql(values: Iterable[int]) -> str:
    """SQL text of a constant ``array<bigint>``. It is one literal, so it parses fast at any length."""
    return f"from_json('{list(values)}', 'array<bigint>')"


def longs(values: Iterable[int]) -> Column:
    return expr(long_array_sql(values))


def compiled_array_sql(elements: Iterable[str]) -> str:
    """SQL text of an array whose dozens of elements each take a loop to compute.

    Whole-stage code generation would put them all into one method, too long for the JVM to compile
    and so a hundred times slower. It leaves out a projection that holds a lambda, even an idle one,
    and that projection is then generated as many small methods.
    """
    return f"concat(array({', '.join(elements)}), filter(array(), nothing -> true))"


def pad_array_sql(values: str, length: str | int) -> str:
    """SQL text of the list ``values`` with zeros added up to ``length``. A longer list is not cut."""
    return f"concat({values}, array_repeat(0L, {length} - size({values})))"


def scale_array(
    values: Column, times: float = 1.0, over: float = 1.0, to: str = "float"
) -> Column:
    """Every element multiplied by ``times`` and divided by ``over``, as the type ``to``."""
    return transform(
        values, lambda value: (value.cast("double") * times / over).cast(to)
    )


def argmax(values: Column) -> Column:
    """The 0-based position of the largest element, the first one on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")
