"""Read TFRecord files in parallel.

The readers take a DataFrame with one row per file. File bytes come from the ``content`` column if
present. Otherwise tasks stream each ``file_path`` from storage, and files with a large ``length`` are
split across tasks. All other columns are passed through to the file's records. Each file is read up to
the first frame that is truncated or fails a checksum.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from clickmill.runtime import map_batches, small_batches
from clickmill.scratch import materialize
from clickmill.sources.literal import literal_table
from clickmill.sources.storage import Storage, expand_glob
from clickmill.sources.tables import stream_options
from clickmill.sources.tfrecord.example import decode_examples
from clickmill.sources.tfrecord.framing import (
    BLOCK_BYTES,
    BLOCK_FRAMES,
    SUFFIX,
    FrameScanner,
)
from clickmill.sources.tfrecord.splitting import DEFAULT_SPLIT_BYTES, split_large_files
from clickmill.sources.tfrecord.types import resolve_column_types

FAULT_MODES = ("skip", "fail", "keep")

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_OPTIONS = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": "true"}
_CONTENT_COLUMNS = ("content", "length", "piece")
_STATUS_COLUMNS = "status string, n_frames bigint, good_bytes bigint, file_bytes bigint"
_FRAME_COLUMNS = "record_no bigint, payload binary, reason string"
_VALIDATION_COLUMNS = f"{_FRAME_COLUMNS}, column_name string"


class RecordError(ValueError):
    """Raised when a strict read encounters a corrupt file or a record that does not match the declared types."""


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list the ``file_path`` and ``length`` of non-empty TFRecord files in paths matching ``pattern``."""
    listing = spark.read.format("binaryFile").options(**_LISTING_OPTIONS).load(pattern)
    return listing.select(col("path").alias("file_path"), "length")


def list_every_file(spark: SparkSession, pattern: str) -> DataFrame:
    """Like ``list_files``, but include files Spark ignores: empty files and names starting with ``_`` or ``.``."""
    storage = Storage.of(spark)
    matched_files = (
        file for match in expand_glob(spark, pattern) for file in storage.files(match)
    )
    files = sorted(
        {(path, length) for path, length in matched_files if path.endswith(SUFFIX)}
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(length for _, length in files) // DEFAULT_SPLIT_BYTES,
    )
    return literal_table(spark, files, "file_path string, length bigint").repartition(
        n_partitions
    )


def watch_files(
    spark: SparkSession, pattern: str, files_per_portion: int = 1024
) -> DataFrame:
    """Return a streaming version of ``list_files`` that emits each new file once."""
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    listing = reader.options(
        **stream_options(files_per_portion), **_LISTING_OPTIONS
    ).load(pattern)
    return listing.select(col("path").alias("file_path"), "length")


def record_files(files: DataFrame) -> DataFrame:
    """Filter out manifests, markers and other sidecar files."""
    return files.where(col("file_path").endswith(SUFFIX))


def _output_schema(
    files: DataFrame, added_ddl: str, extra_fields: Iterable[StructField] = ()
) -> StructType:
    passthrough_fields = [
        field for field in files.schema if field.name not in _CONTENT_COLUMNS
    ]
    return StructType(
        [*passthrough_fields, *StructType.fromDDL(added_ddl), *extra_fields]
    )


def _select_passthrough_columns(files: pa.RecordBatch) -> pa.RecordBatch:
    return files.select(
        [name for name in files.schema.names if name not in _CONTENT_COLUMNS]
    )


def _with_columns(
    batch: pa.RecordBatch, columns: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | dict(columns))


def _iter_scanners(files: pa.RecordBatch, storage: Storage) -> Iterator[FrameScanner]:
    if "content" in files.schema.names:
        streams = (pa.BufferReader(content.as_buffer()) for content in files["content"])
    else:
        streams = map(storage.open, files["file_path"].to_pylist())
    splits = (
        files["piece"].to_pylist() if "piece" in files.schema.names else repeat(None)
    )
    for file, split in zip(streams, splits):
        with io.BufferedReader(file, min(BLOCK_BYTES, file.size() + 1)) as buffered:
            yield FrameScanner(buffered, file.size(), **(split or {}))


def _iter_frame_batches(
    files: pa.RecordBatch, storage: Storage
) -> Iterator[pa.RecordBatch]:
    """Yield frames in batches of about one block, combining small files to amortize per-batch overhead."""
    rows, n_bytes = [], 0

    def build_batch() -> pa.RecordBatch:
        file_indices, record_nos, payloads, reasons = zip(*rows)
        frame_columns = {
            "record_no": pa.array(record_nos, pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
            "reason": pa.array(reasons, pa.string()),
        }
        return _with_columns(
            _select_passthrough_columns(files).take(np.array(file_indices)),
            frame_columns,
        )

    for file_idx, scanner in enumerate(_iter_scanners(files, storage)):
        for payloads in scanner:
            rows += [
                (file_idx, i, payload, None)
                for i, payload in enumerate(payloads, scanner.n_frames - len(payloads))
            ]
            n_bytes += sum(map(len, payloads)) + len(payloads)
            if n_bytes >= BLOCK_BYTES // 2 or len(rows) >= BLOCK_FRAMES // 2:
                yield build_batch()
                rows, n_bytes = [], 0
        if scanner.is_damaged:
            rows.append((file_idx, scanner.n_frames, None, scanner.status))
    if rows:
        yield build_batch()


def map_frames(
    files: DataFrame,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``convert`` to each batch of ``read_payloads`` rows, within the task that reads it."""
    storage = Storage.of(files.sparkSession)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(convert, _iter_frame_batches(batch, storage))

    return map_batches(split_large_files(files), read_partition, schema)


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file, adding ``status``, ``file_bytes``, and ``n_frames`` and ``good_bytes`` up to any corruption.

    Non-streaming inputs with a ``content`` column are validated eagerly, in small batches.
    """
    storage = Storage.of(files.sparkSession)
    status_names = StructType.fromDDL(_STATUS_COLUMNS).names

    def check_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanners = [scanner.finish() for scanner in _iter_scanners(batch, storage)]
            status_columns = {
                name: pa.array([getattr(scanner, name) for scanner in scanners])
                for name in status_names
            }
            yield _with_columns(_select_passthrough_columns(batch), status_columns)

    # Splitting already verified the earlier splits, so scan only each file's last split, resuming from their counts.
    splits = split_large_files(files)
    last_splits = (
        splits.where("piece.stop IS NULL") if "piece" in splits.columns else splits
    )
    status_df = map_batches(
        last_splits, check_partition, _output_schema(files, _STATUS_COLUMNS)
    )
    if files.isStreaming or "content" not in files.columns:
        return status_df
    with small_batches(files.sparkSession):
        return materialize(status_df)


def read_payloads(files: DataFrame) -> DataFrame:
    """Read each frame's ``record_no`` and ``payload``. A corrupt frame has a ``reason`` and a null payload."""
    return map_frames(
        files, lambda frames: frames, _output_schema(files, _FRAME_COLUMNS)
    )


def make_example_decoder(
    files: DataFrame,
    types: Mapping[str, str],
    on_fault: str,
    require_scalars: bool = True,
) -> tuple[Callable[[pa.RecordBatch], pa.RecordBatch], StructType]:
    """Return a function that decodes frames into ``read_examples`` rows, along with its output schema."""
    if on_fault not in FAULT_MODES:
        raise ValueError(f"on_fault must be one of {FAULT_MODES}, not {on_fault!r}")
    column_types = resolve_column_types(types)

    def decode_batch(frames: pa.RecordBatch) -> pa.RecordBatch:
        decoded = decode_examples(frames["payload"], column_types, require_scalars)
        reason = pc.coalesce(frames["reason"], decoded.reason)
        is_valid = reason.is_null()
        validation_columns = {
            "payload": pc.if_else(is_valid, None, frames["payload"]),
            "reason": reason,
            "column_name": pc.if_else(
                frames["reason"].is_null(), decoded.column_name, None
            ),
        }
        if on_fault == "keep":
            return _with_columns(frames, validation_columns | decoded.columns)
        if on_fault == "fail" and reason.null_count < len(reason):
            invalid_rows = (
                _with_columns(frames, validation_columns)
                .drop_columns("payload")
                .filter(reason.is_valid())
            )
            raise RecordError(
                f"unreadable record: {invalid_rows.slice(0, 1).to_pylist()[0]}"
            )
        return _with_columns(
            frames.drop_columns(["payload", "reason"]), decoded.columns
        ).filter(is_valid)

    fields = (
        StructField(name, column_type.spark_type)
        for name, column_type in column_types.items()
    )
    schema = _output_schema(
        files, _VALIDATION_COLUMNS if on_fault == "keep" else "record_no bigint", fields
    )
    if len(set(schema.names)) != len(schema):
        raise ValueError(
            f"a declared column has the name of a column that describes the record: {schema.names}"
        )
    return decode_batch, schema


def read_examples(
    files: DataFrame,
    types: Mapping[str, str],
    on_fault: str = "skip",
    require_scalars: bool = True,
) -> DataFrame:
    """Read one row per record, with its ``record_no`` in the file and the columns declared in ``types``.

    ``on_fault`` controls how invalid records and corrupt frames are handled: ``skip`` drops them, ``fail``
    fails the job, and ``keep`` retains them with their ``reason``, ``column_name`` and ``payload``.
    If ``require_scalars`` is false, a missing scalar is valid and is read as null.
    """
    return map_frames(
        files, *make_example_decoder(files, types, on_fault, require_scalars)
    )


def unfit_records(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return intact frames that ``read_examples`` rejects, with ``payload``, ``reason`` and first failing column."""
    column_types = resolve_column_types(types)

    def select_invalid_records(frames: pa.RecordBatch) -> pa.RecordBatch:
        decoded = decode_examples(frames["payload"], column_types)
        validated = _with_columns(
            frames, {"reason": decoded.reason, "column_name": decoded.column_name}
        )
        return validated.filter(
            pc.and_(frames["reason"].is_null(), decoded.reason.is_valid())
        )

    return map_frames(
        files, select_invalid_records, _output_schema(files, _VALIDATION_COLUMNS)
    )


def read_tfrecords(
    spark: SparkSession,
    pattern: str,
    types: Mapping[str, str],
    strict: bool = False,
    require_scalars: bool = True,
) -> DataFrame:
    """Read TFRecord files matching ``pattern``, returning ``file_path``, ``record_no`` and the declared columns."""
    return read_examples(
        list_files(spark, pattern), types, "fail" if strict else "skip", require_scalars
    )
