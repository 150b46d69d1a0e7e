"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickmill.llm.texts import BLOCK_BYTES, blocks
from clickmill.runtime import max_broadcast_rows, ship_package

DOCUMENT_KEY = ["id_hash", "text_hash"]
# The sample size grows by a factor of 2 ** (1 / 16) per level, so it comes within about 4% of its limit.
_LEVELS_PER_HALVING = 16


class AliasedFrame:
    """An input DataFrame with its columns aliased by position to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = df.columns
        self.rows = df.toDF(*(f"_{position}" for position in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise ValueError(f"there is no column {name!r} among {self._names}")
        return col(f"_{self._names.index(name)}")

    def text(self, name: str) -> Column:
        """Return the column cast to string, with nulls replaced by empty strings."""
        return coalesce(self[name].cast("string"), lit(""))

    def key(self, id_column: str, text_column: str) -> dict[str, Column]:
        """Return the ``DOCUMENT_KEY`` columns: a non-null join key shared only by rows with the same id and text."""
        return dict(
            zip(
                DOCUMENT_KEY,
                (xxhash64(self[id_column]), xxhash64(self.text(text_column))),
            )
        )

    def tie_break(self, *sort_columns: str) -> Column:
        """Return a tie-breaker for rows with equal ``sort_columns`` by hashing the other columns, of any type."""
        other_columns = [
            f"_{position}"
            for position, name in enumerate(self._names)
            if name not in sort_columns
        ]
        return xxhash64(struct(*other_columns).cast("string"))

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the original column names and append ``added_columns``, which replace any of the same name."""
        replaced = {name.lower() for name in added_columns}
        retained = [
            (position, name)
            for position, name in enumerate(self._names)
            if name.lower() not in replaced
        ]
        return df.select(
            *(col(f"_{position}").alias(name) for position, name in retained),
            *added_columns,
        )


def map_text_blocks(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    text: Column,
    *extra_columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of ``Texts`` and append its results as the columns in ``schema``.

    Only ``text`` and ``extra_columns`` leave the JVM. ``func`` receives the extra columns as Arrow arrays.
    """
    ship_package(df.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice, block in blocks(texts, block_bytes):
            results = func(block, *(column[row_slice] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_type, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    result = arrow_udf(process_batch, spark_type)(text.cast("binary"), *extra_columns)
    # Wrap the UDF in a generator so that filtering on an output field cannot make Spark evaluate it twice.
    return df.select("*", inline(array(result)))


def apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package to the executors and run ``func`` via ``applyInArrow``. The caller must bound group sizes."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def choose_group_count(
    spark: SparkSession, total_size: int, target_group_size: int
) -> int:
    """Return a group count high enough to keep groups small and use every core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / target_group_size)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it is within the session's limit."""
    return broadcast(df) if df.count() <= max_broadcast_rows(df) else df


def bounded_sample(
    values: DataFrame, size: Column, max_rows: int, max_size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of at most ``max_rows`` distinct rows with a total ``size`` of at most ``max_size``.

    Each row is hashed to a level, with higher levels exponentially less likely. Rows are counted per
    level, and the highest levels that fit within the limits form the sample. The result is therefore
    independent of row order and partitioning, and duplicates count once. Rows larger than a quarter
    of ``max_size`` are excluded so that no single row dominates the sample.
    """
    row_hash = xxhash64(lit(seed), *values.columns)
    level = floor(
        -_LEVELS_PER_HALVING * log2((shiftrightunsigned(row_hash, 11) + 1) / 2.0**53)
    )
    values = values.where(size <= max_size // 4)
    hashed_df = values.select(
        row_hash, level.alias("level"), size.alias("size")
    ).distinct()
    level_stats = hashed_df.groupBy("level").agg(count("*"), F.sum("size")).collect()
    for current_level, n_rows, level_size in sorted(level_stats, reverse=True):
        max_rows = max_rows - n_rows
        max_size = max_size - level_size
        if max_rows < 0 or max_size < 0:
            return values.where(level > current_level).distinct()
    return values.distinct()
