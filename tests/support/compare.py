"""Helpers for comparing tables as multisets of rows, with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from clickmill.sources.tables import SCHEMAS


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _contains_floats(value: object) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_floats, value[:2]))
    )


def _order(row: Sequence) -> tuple[str, str]:
    return repr([value for value in row if not _contains_floats(value)]), repr(row)


def _values_match(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_rows = sorted(as_tuples(actual), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS
) -> None:
    expected = run_sql(data_dir, sql, tables)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        actual.schema.simpleString() == expected_schema
    ), f"found {actual.schema.simpleString()}\nwanted {expected_schema}"
    assert_rows_equal(actual, as_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
