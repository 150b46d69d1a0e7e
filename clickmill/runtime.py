"""Spark session setup and runtime utilities shared by all jobs."""

from __future__ import annotations

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.sources.storage import ObjectStoreConfig

BROADCAST_CELLS_SETTING = "spark.clickmill.broadcastCells"
DEFAULT_BROADCAST_CELLS = 6_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 << 20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, and code generated for 83 columns can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None,
    store_config: ObjectStoreConfig | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for this library, with optional object store access. Other sessions also work."""
    options = dict(_SESSION_DEFAULTS)
    if master:
        options["spark.master"] = master
    if store_config:
        options |= {
            f"spark.hadoop.{name}": value
            for name, value in store_config.hadoop_options().items()
        }
    return (
        SparkSession.builder.appName("clickmill")
        .config(map=options | dict(settings or {}))
        .getOrCreate()
    )


def max_broadcast_rows(df: DataFrame, width: int | None = None) -> int:
    """Return the broadcast row limit for ``df``. If it has array columns, pass the values per row as ``width``."""
    max_cells = int(
        df.sparkSession.conf.get(BROADCAST_CELLS_SETTING, str(DEFAULT_BROADCAST_CELLS))
    )
    return max(1, max_cells // (width or len(df.columns)))


def collect_if_small(df: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it is within the broadcast limit; otherwise return ``None``.

    Runs a count first, unless the caller passes a known upper bound as ``max_rows``.
    """
    n_rows = df.count() if max_rows is None else max_rows
    return df.toArrow() if n_rows <= max_broadcast_rows(df) else None


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Large scans and streams are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the bytes per Arrow batch for jobs and streams started in the block, unless the session sets its own limit.

    When each row holds a whole file, Spark's row limit alone allows hundreds of files in one batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, str(_SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks without installing it on the executors."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to:
            return
        # Spark serves the archive from the SparkFiles root directory, including to executors that join later.
        path = Path(
            SparkFiles.getRootDirectory(),
            "packages",
            f"{__package__}-{uuid.uuid4().hex}.zip",
        )
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        sc.addPyFile(path.as_uri())
        _shipped_to.add(sc.applicationId)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_rows`` rows, to limit memory use when intermediate arrays far exceed the input."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)
