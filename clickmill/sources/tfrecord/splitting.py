"""Divide large TFRecord files into input splits that can be read in parallel.

TFRecord files have no index, but each frame header has its own checksum, so each task can find the first
header in its byte range and count the valid frames from there. A split is accepted only if it starts
exactly where the previous one ended. The last accepted split extends to the end of the file, so the
result matches a sequential read even if the file is corrupt or a payload happens to look like a header.
A record cannot be emitted until all earlier splits have been validated, so the data is read twice;
payload checksums are computed only on the first pass.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lag, lead, struct, when

from clickmill.runtime import map_batches
from clickmill.sources.storage import Storage
from clickmill.sources.tfrecord.framing import BLOCK_BYTES, FrameScanner, find_header

SPLIT_BYTES_SETTING = "spark.clickmill.recordPieceBytes"
DEFAULT_SPLIT_BYTES = 128 << 20

_PROBE_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "n_frames": pa.int64()}
)


def _probe(
    storage: Storage, path: str, range_start: int, range_stop: int
) -> tuple[int, int, int] | None:
    """Return ``(start, stop, n_frames)`` for valid frames starting in a byte range, or ``None`` if it has no header."""
    with storage.open(path) as file, io.BufferedReader(file, BLOCK_BYTES) as buffered:
        start = find_header(buffered, range_start, range_stop) if range_start else 0
        if start is None:
            return None
        scanner = FrameScanner(buffered, file.size(), start, range_stop).finish()
        return start, scanner.good_bytes, scanner.n_frames


def split_large_files(files: DataFrame) -> DataFrame:
    """Expand each stored file larger than the split size into one row per split, with its byte range in ``piece``."""
    if files.isStreaming or "length" not in files.columns or "content" in files.columns:
        return files
    spark = files.sparkSession
    split_bytes = int(spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES)))
    storage = Storage.of(spark)
    is_large = col("length") > split_bytes
    ranges = files.where(is_large).withColumn(
        "_range", expr(f"explode(sequence(0L, length - 1, {split_bytes}L))")
    )
    n_ranges = ranges.count()
    if not n_ranges:
        return files

    def probe_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ranges = zip(
                batch["file_path"].to_pylist(), batch["_range"].to_pylist()
            )
            probe_results = [
                _probe(storage, path, start, start + split_bytes)
                for path, start in file_ranges
            ]
            yield batch.append_column("_probe", pa.array(probe_results, _PROBE_TYPE))

    schema = f"{ranges.schema.toDDL()}, _probe struct<start: bigint, stop: bigint, n_frames: bigint>"
    file_window = Window.partitionBy(*files.columns).orderBy("_range")
    start, stop, n_frames = (col(f"_probe.{name}") for name in _PROBE_TYPE.names)
    split_struct = struct(
        start.alias("start"),
        when(lead("_accepted").over(file_window), stop).alias("stop"),
        (F.sum(n_frames).over(file_window) - n_frames).alias("n_frames"),
        stop.alias("verified"),
    )
    splits = (
        map_batches(ranges.repartition(n_ranges), probe_ranges, schema)
        .where("_probe IS NOT NULL")
        .withColumn("_follows", start == lag(stop, default=0).over(file_window))
        .withColumn("_accepted", bool_and("_follows").over(file_window))
        .withColumn("piece", split_struct)
        .where("_accepted")
        .select(*files.columns, "piece")
    )
    return files.where(~is_large).unionByName(
        splits.repartition(n_ranges), allowMissingColumns=True
    )
