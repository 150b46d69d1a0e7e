"""I/O for plain text, click logs and headerless CSV."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    when,
)

from clickmill.functions.text import is_blank, to_integer
from clickmill.sources.storage import ObjectStoreConfig

# Match a comma followed by a field: either a quoted string or everything up to the next comma.
_QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"(?=,|\z)'
_CSV_FIELD = rf"(?s),({_QUOTED_FIELD}|[^,]*+)"
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read text files from a directory or glob pattern as one (``source_file``, ``line``) row per line."""
    return spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS source_file", "value AS line"
    )


def read_logs(
    spark: SparkSession, split_dirs: Mapping[str, str], has_line_ids: bool = False
) -> DataFrame:
    """Read each split's log directory as ``line_id``, ``split``, ``source_file`` and ``line``.

    With ``has_line_ids``, each line starts with its ID and a tab; lines without that prefix are kept
    intact with a null ID. Otherwise IDs are generated. Generated IDs are not stable across reads,
    so materialize the result before reusing it.
    """
    split_dfs = (
        read_lines(spark, path).withColumn("split", lit(split))
        for split, path in split_dirs.items()
    )
    line_id = monotonically_increasing_id()
    line = col("line")
    if has_line_ids:
        tab_pos = instr(line, "\t")
        line_id = to_integer(left(line, tab_pos - 1))
        line = when(line_id.isNull(), line).otherwise(substr(line, tab_pos + 1))
    lines_df = reduce(DataFrame.unionByName, split_dfs)
    return lines_df.select(
        line_id.alias("line_id"), "split", "source_file", line.alias("line")
    )


def _store_options(store_config: ObjectStoreConfig | None) -> dict[str, str]:
    # Disable the file system cache, or Hadoop would reuse a client created for the same bucket with other settings.
    return (
        store_config.hadoop_options() | {"fs.s3a.impl.disable.cache": "true"}
        if store_config
        else {}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    n_columns: int | None = None,
    store_config: ObjectStoreConfig | None = None,
) -> DataFrame:
    """Read headerless CSV as the string columns ``_c0``, ``_c1``, ... Missing and empty fields are null.

    Every non-blank line produces a row. Lines are parsed here because Spark's CSV reader also skips
    lines of only control characters and strips a leading U+FEFF. Inside double quotes, a backslash
    escapes a quote or a backslash. If ``n_columns`` is omitted, the column count is inferred from
    the first line.
    """
    lines_df = (
        spark.read.options(**_store_options(store_config))
        .text(path)
        .where(~is_blank(col("value")))
    )
    fields = regexp_extract_all(concat(lit(","), "value"), lit(_CSV_FIELD), 1)
    if n_columns is None:
        first_row = lines_df.select(size(fields)).first()
        n_columns = first_row[0] if first_row else 1
    fields_df = lines_df.select(fields.alias("fields"))
    return fields_df.select(
        [
            _unquote(get("fields", index)).alias(f"_c{index}")
            for index in range(n_columns)
        ]
    )


def _unquote(field: Column) -> Column:
    unescaped = regexp_replace(
        substr(field, lit(2), length(field) - 2), r'\\(["\\])', "$1"
    )
    return nullif(
        when(field.rlike(rf"(?s)\A{_QUOTED_FIELD}"), unescaped).otherwise(field),
        lit(""),
    )


def write_csv(
    df: DataFrame,
    path: str,
    n_files: int,
    store_config: ObjectStoreConfig | None = None,
) -> None:
    """Write round-trippable headerless CSV, split evenly across ``n_files`` files. Fails if ``path`` exists."""
    options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Using the BOM as the comment character forces a leading BOM to be quoted, so it survives at the file start.
        "comment": _BYTE_ORDER_MARK,
        # Without quotes, a single-column row could be written as a blank line.
        "quoteAll": len(df.columns) == 1,
    }
    df.repartition(n_files).write.mode("error").options(
        **options, **_store_options(store_config)
    ).csv(path)
