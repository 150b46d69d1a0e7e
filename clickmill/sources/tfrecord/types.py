"""The ten column types supported in TFRecord files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Protobuf field numbers for the three list kinds a feature can hold.
BYTES_LIST, FLOAT_LIST, INT64_LIST = 1, 2, 3


@dataclass(frozen=True)
class ColumnType:
    """Maps a Spark type to its storage type. Numbers are stored as int64 or float32, so doubles lose precision."""

    stored_as: int
    element: DataType
    is_list: bool = False

    @property
    def arrow_element(self) -> pa.DataType:
        return to_arrow_type(self.element)

    @property
    def spark_type(self) -> DataType:
        return ArrayType(self.element) if self.is_list else self.element


TYPES = {
    "string": ColumnType(BYTES_LIST, StringType()),
    "stringv": ColumnType(BYTES_LIST, StringType(), is_list=True),
    "int32": ColumnType(INT64_LIST, IntegerType()),
    "int32List": ColumnType(INT64_LIST, IntegerType(), is_list=True),
    "int64": ColumnType(INT64_LIST, LongType()),
    "int64List": ColumnType(INT64_LIST, LongType(), is_list=True),
    "float32": ColumnType(FLOAT_LIST, FloatType()),
    "float32List": ColumnType(FLOAT_LIST, FloatType(), is_list=True),
    "float64": ColumnType(FLOAT_LIST, DoubleType()),
    "float64List": ColumnType(FLOAT_LIST, DoubleType(), is_list=True),
}


def resolve_column_types(declared_types: Mapping[str, str]) -> dict[str, ColumnType]:
    unknown = sorted(set(declared_types.values()) - set(TYPES))
    if unknown:
        raise TypeError(f"unknown column types {unknown}; choose from {list(TYPES)}")
    return {column: TYPES[type_name] for column, type_name in declared_types.items()}


def type_names(schema: StructType) -> dict[str, str]:
    """Map each column to its type name. Raises ``TypeError`` for unsupported types or duplicate column names."""
    by_spark_type = {
        column_type.spark_type.simpleString(): name
        for name, column_type in TYPES.items()
    }
    unsupported = [
        field.simpleString()
        for field in schema
        if field.dataType.simpleString() not in by_spark_type
    ]
    if unsupported:
        raise TypeError(f"a record cannot hold the columns {unsupported}")
    if len(set(schema.names)) != len(schema):
        raise TypeError(f"a record cannot hold two columns of one name: {schema.names}")
    return {
        field.name: by_spark_type[field.dataType.simpleString()] for field in schema
    }
