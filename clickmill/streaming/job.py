"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for queries started in this block, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


class StreamingJob:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _start(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        configured_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return configured_writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).start()

    def _start_updates(
        self, df: DataFrame, upsert: Callable[[DataFrame], None], interval: str | None
    ) -> StreamingQuery:
        """Upsert the aggregate rows that each micro-batch updates. A replayed batch writes the same rows again."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: upsert(batch_df)
            ),
            interval,
        )
