"""Partition training rows across workers.

Rows are randomly assigned to *blocks* of bounded size. In a *wave*, each worker runs its mini-batch
steps on one block, and the workers' weights are averaged when the wave ends. An epoch consists of
enough waves to cover the data. Spark job overhead is therefore incurred once per wave rather than
once per step, and task memory does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill.operators.sampling import draw
from clickmill.runtime import map_batches
from clickmill.scratch import ScratchDir
from clickmill.sources.storage import Storage
from clickmill.training import totals
from clickmill.training.totals import Totals

WORKERS_SETTING = "spark.clickmill.maxWorkers"

_MIN_BLOCK_ROWS = 512
_MAX_BLOCKS_PER_WORKER = 64
_MAX_FILES_PER_BLOCK = 64


@dataclass(frozen=True)
class WaveLayout:
    workers: int
    waves: int = 1
    blocks_per_worker: int = 1

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        n_rows: int,
        block_rows: int,
        workers: int | None = None,
    ) -> WaveLayout:
        """Plan blocks of up to about ``block_rows`` rows. By default, derive ``workers`` from the session and data."""
        if workers is None:
            max_workers = int(
                spark.conf.get(
                    WORKERS_SETTING, str(spark.sparkContext.defaultParallelism)
                )
            )
            workers = min(max_workers, max(2, n_rows // _MIN_BLOCK_ROWS))
        return cls(workers, max(1, math.ceil(n_rows / (workers * block_rows))))

    def as_one_wave(self) -> WaveLayout:
        """Return a single-wave layout for a pass with fixed weights, where a worker can process many blocks."""
        blocks_per_worker = min(self.waves, _MAX_BLOCKS_PER_WORKER)
        return WaveLayout(
            self.workers * math.ceil(self.waves / blocks_per_worker),
            1,
            blocks_per_worker,
        )

    @property
    def blocks_per_wave(self) -> int:
        return self.workers * self.blocks_per_worker


class WaveDataset:
    """Rows partitioned into waves and blocks for reuse across epochs. Use as a context manager.

    A row's ``draw``, ``wave`` and ``block`` depend only on its ``keys``. A single wave is cached, and
    recomputed if an executor is lost. Multiple waves are written to shared storage, partitioned by block,
    and each worker reads its block from there. Either way, the rows are shuffled at most once. With
    ``avoid_shuffle`` and few input partitions, each partition writes one file per block without a shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str | Column],
        columns: Sequence[str],
        layout: WaveLayout,
        avoid_shuffle: bool = False,
    ) -> None:
        self.layout = layout
        self.is_written = layout.waves > 1
        self.scratch = ScratchDir(rows.sparkSession, "waves")
        self.storage, self.folder = Storage.of(
            rows.sparkSession
        ), self.scratch.new_path("blocks")
        n_blocks = layout.blocks_per_wave
        bucket_expr = f"pmod(draw, {n_blocks * layout.waves})"
        bucketed_df = rows.select(
            *columns, draw(0, lit("deal"), *keys).alias("draw")
        ).selectExpr(
            "*",
            f"int({bucket_expr} % {n_blocks}) AS block",
            f"int({bucket_expr} div {n_blocks}) AS wave",
        )
        if not self.is_written:
            self.rows = bucketed_df.repartitionById(layout.workers, "block").persist()
        else:
            if avoid_shuffle and rows.rdd.getNumPartitions() <= _MAX_FILES_PER_BLOCK:
                # Disable dictionary encoding, since each small file would duplicate most of the dictionary.
                writer = bucketed_df.write.option("parquet.enable.dictionary", "false")
            else:
                writer = bucketed_df.repartition("wave", "block").write
            writer.partitionBy("wave", "block").parquet(self.folder, compression="zstd")
            self.rows = rows.sparkSession.read.schema(bucketed_df.schema).parquet(
                self.folder
            )

    def __iter__(self) -> Iterator[Wave]:
        return (Wave(self, wave_id) for wave_id in range(self.layout.waves))

    def __enter__(self) -> WaveDataset:
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()
        self.scratch.delete()


@dataclass(frozen=True)
class Wave:
    source: WaveDataset
    number: int

    @property
    def workers(self) -> int:
        return self.source.layout.workers

    @property
    def n_blocks(self) -> int:
        return self.source.layout.blocks_per_wave

    def written(self) -> Wave:
        """Return this wave materialized in shared storage, so joins on ``tickets`` do not shuffle its rows."""
        if self.source.is_written:
            return self
        source = copy(self.source)
        source.is_written, source.folder = True, source.scratch.new_path("blocks")
        source.rows.write.partitionBy("wave", "block").parquet(
            source.folder, compression="zstd"
        )
        return Wave(source, self.number)

    @property
    def tickets(self) -> DataFrame:
        """The task inputs, with one partition per worker: the rows if the wave is cached, otherwise block ids."""
        if not self.source.is_written:
            return self.source.rows
        block_ids_df = self.source.rows.sparkSession.range(
            self.n_blocks, numPartitions=self.workers
        )
        return block_ids_df.selectExpr("int(id) AS block", "id AS number")

    @property
    def loader(self) -> Callable[[pa.Table], pa.Table | None]:
        """A function that loads a block from a task's input, or returns ``None`` if the block has no rows."""
        if not self.source.is_written:
            return lambda rows: rows
        return partial(
            _read_block, self.source.storage, f"{self.source.folder}/wave={self.number}"
        )

    def add_up(self, map_fn: Callable[[pa.Table], Totals]) -> Totals:
        """Apply ``map_fn`` to every non-empty block and sum the results."""
        has_multiple_blocks = self.source.layout.blocks_per_worker > 1
        load_block = self.loader

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A worker has multiple blocks only when weights are fixed, so rows can then be grouped arbitrarily.
            groups = (
                ([batch] for batch in batches)
                if has_multiple_blocks
                else [list(batches)]
            )
            blocks = (
                load_block(pa.Table.from_batches(group)) for group in groups if group
            )
            yield pa.record_batch(
                {
                    "totals": totals.serialize_totals(
                        totals.merge(map_fn(block) for block in blocks if block)
                    )
                }
            )

        return totals.add_up(
            map_batches(self.tickets, aggregate_partition, totals.SCHEMA), self.workers
        )


def _read_block(
    storage: Storage, wave_folder: str, block_ids: pa.Table
) -> pa.Table | None:
    paths = list(
        filter(
            storage.exists,
            (f"{wave_folder}/block={block_id}" for block_id in block_ids["number"]),
        )
    )
    return pa.concat_tables(map(storage.read_parquet, paths)) if paths else None


def epoch_permutation(block: pa.Table, epoch: int) -> np.ndarray:
    """Return indices that shuffle a block's rows deterministically per epoch, regardless of input order."""
    row_hashes = block["draw"].to_numpy()
    rng = np.random.default_rng([epoch, int(row_hashes.min()) % 2**64])
    return rng.permutation(np.argsort(row_hashes, kind="stable"))
