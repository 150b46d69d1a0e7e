"""Helpers for selecting an operator's passthrough columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def other_columns_sql(df: DataFrame, *excluded: str) -> list[str]:
    """Return ``other_columns``, quoted for ``selectExpr``."""
    return [f"`{name}`" for name in other_columns(df, *excluded)]
