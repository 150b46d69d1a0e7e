"""Write TFRecord files in parallel, one per shard.

Each task attempt writes a uniquely named staging file and returns a manifest row for it. The manifest
is saved to the target folder with a regular Spark write, so Spark applies the save mode and its commit
protocol keeps exactly one row per shard regardless of task retries. Staging files listed in the
manifest are then renamed to their final paths, and this write's temporary folder is deleted.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, isnull, lit
from pyspark.sql.types import ArrayType

from clickmill.runtime import map_batches
from clickmill.sources.storage import TempFolder, Storage
from clickmill.sources.tfrecord.example import encode_examples
from clickmill.sources.tfrecord.framing import SUFFIX, frames
from clickmill.sources.tfrecord.types import resolve_column_types, type_names

SAVE_MODES = ("error", "overwrite", "append")

_COMMIT_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_RENAME_THREADS = 32


def is_storable(table: DataFrame) -> Column:
    """Return a predicate that is false for rows with null array elements, which the format cannot store."""
    array_cols = [
        F.col(f"`{field.name}`")
        for field in table.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return reduce(
        operator.and_,
        (col.isNull() | ~exists(col, isnull) for col in array_cols),
        lit(True),
    )


def write_payloads(
    payloads: DataFrame,
    folder: str,
    shards: int | None = None,
    mode: str = "error",
    name: str | None = None,
) -> int:
    """Write the ``payload`` column to files named like ``NAME-00000.tfrecords`` and return the record count.

    Writes exactly ``shards`` evenly sized files or, by default, one file per partition without a shuffle.
    ``mode`` is Spark's save mode for the folder. Appending with a previously used ``name`` overwrites
    that write's files, which makes micro-batch replays idempotent.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    storage = Storage.of(payloads.sparkSession)
    temp_folder = TempFolder(storage, folder, "_write=")
    staging_dir = f"{temp_folder.path}/_drafts"
    name = name or (f"part-{temp_folder.key}" if mode == "append" else "part")

    def write_staging_file(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_id, n_records = uuid.uuid4().hex, 0
        with storage.create(f"{staging_dir}/{file_id}") as file:
            for batch in batches:
                file.write(frames(batch["payload"].to_pylist()))
                n_records += len(batch)
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "draft": [file_id],
                "n_records": [n_records],
            }
        )

    def commit_shard(shard: int, file_id: str | None) -> None:
        target = f"{folder}/{name}-{shard:05d}{SUFFIX}"
        if file_id is None:
            storage.create(target).close()
        else:
            storage.rename(f"{staging_dir}/{file_id}", target)

    sharded_df = (
        payloads.select("payload").repartition(shards)
        if shards
        else payloads.select("payload")
    )
    manifest_df = map_batches(
        sharded_df, write_staging_file, "shard bigint, draft string, n_records bigint"
    )
    writer = (
        manifest_df.withColumn("_write", lit(temp_folder.key))
        .write.partitionBy("_write")
        .mode(mode)
    )
    try:
        writer.options(**_COMMIT_OPTIONS).parquet(folder)
        committed_rows = (
            storage.read_parquet(temp_folder.path).to_pylist()
            if storage.exists(temp_folder.path)
            else []
        )
        file_id_by_shard = dict.fromkeys(range(shards or 0)) | {
            row["shard"]: row["draft"] for row in committed_rows
        }
        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(
                pool.map(
                    commit_shard, file_id_by_shard.keys(), file_id_by_shard.values()
                )
            )
    finally:
        temp_folder.delete()
    return sum(row["n_records"] for row in committed_rows)


def write_tfrecords(
    table: DataFrame,
    folder: str,
    shards: int | None = None,
    mode: str = "error",
    name: str | None = None,
) -> None:
    """Write one ``Example`` per row, with one feature per column. Unsupported types are rejected before writing."""
    types = resolve_column_types(type_names(table.schema))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"payload": encode_examples(batch, types).cast(pa.binary())}
            )

    # Encode before the shuffle so that encoding parallelism is not limited by the shard count.
    write_payloads(
        map_batches(table, encode_partition, "payload binary"),
        folder,
        shards,
        mode,
        name,
    )
