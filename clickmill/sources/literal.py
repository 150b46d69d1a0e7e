"""Create DataFrames from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. ``schema`` is a DDL string, or column names with inferred types.

    Rows are converted through Arrow, so Spark knows the table's size and needs no Python task to read it.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else None
    columns = spark_schema.names if spark_schema else schema
    row_values = (
        [row[name] for name in columns] if isinstance(row, Mapping) else row
        for row in rows
    )
    records = [dict(zip(columns, row, strict=True)) for row in row_values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, spark_schema and to_arrow_schema(spark_schema)),
        spark_schema,
    )
