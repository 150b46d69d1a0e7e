"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, keeps its row numbers stable and protects it from executor loss.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.storage import hadoop_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_process_dirs: dict[str, _TempDir] = {}
_current_scope: ContextVar[ScratchDir | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmill-"))
    return sc.getCheckpointDir()


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class _TempDir:
    """A uniquely named directory. Deletion uses Hadoop's file system API, so it works wherever Spark can write."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = _unique_path(parent, prefix)
        self._file_system, self._hadoop_path = hadoop_path(spark, self.path)

    def delete(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def _get_process_dir(spark: SparkSession) -> str:
    """Return this process's checkpoint subdirectory, which is deleted on exit."""
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _process_dirs:
            _process_dirs[checkpoint_dir] = _TempDir(spark, checkpoint_dir, "clickmill")
            atexit.register(_process_dirs[checkpoint_dir].delete)
        return _process_dirs[checkpoint_dir].path


class ScratchDir(_TempDir):
    """A temporary directory for intermediate tables, removed by ``delete`` or on process exit."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, _get_process_dir(spark), prefix)

    def new_path(self, prefix: str) -> str:
        return _unique_path(self.path, prefix)

    def materialize(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed only once."""
        path = self.new_path("table")
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the innermost ``scratch_scope`` (or the process, if none) exits."""
    scope = _current_scope.get()
    return scope.new_path(prefix) if scope else ScratchDir(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession, prefix: str) -> Iterator[None]:
    """On exit, delete everything materialized in the ``with`` block, including by the operators it calls."""
    scratch_dir = ScratchDir(spark, prefix)
    token = _current_scope.set(scratch_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scratch_dir.delete()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df``. The copy is deleted when the innermost ``scratch_scope`` (or the process, if none) exits."""
    return (_current_scope.get() or ScratchDir(df.sparkSession, "rows")).materialize(
        df, *partition_by
    )
