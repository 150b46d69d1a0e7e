"""Join blocks of samples with only the vocabulary or embedding rows that they reference.

Tokens are deduplicated per block before the lookup, so frequent values do not skew the join,
and each task receives only the table rows that its block needs.
Samples are read directly from their files; only token lists and serialised table rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.features import VALUE_BITS, VALUE_MASK, FeatureSpec
from clickmill.functions import tokens as T
from clickmill.functions.arrays import longs
from clickmill.models.bags import MISSING_ROW, WeightRows
from clickmill.operators.parsing import (
    explode_tokens,
    extract_malformed_lines,
    parse_lines_permissive,
)
from clickmill.runtime import (
    collect_if_small,
    coalesce_batches,
    map_batches,
    ship_package,
)
from clickmill.scratch import scratch_path
from clickmill.sources.literal import literal_table
from clickmill.sources.storage import Storage

# A block holds up to 2**16 consecutive samples from one input partition.
_BLOCK_BITS = 16
_SAMPLES_PER_READ = 2048
_ROWS_PER_BUCKET = 1 << 19

Block = pa.Table | pa.RecordBatch
ValueFilters = tuple[tuple[str, Sequence], ...]


def get_required_tokens(
    samples: DataFrame, spec: FeatureSpec, *block: str
) -> DataFrame:
    """Return the distinct tokens per block (or overall), plus each single-valued feature's missing-value token."""
    observed = (
        explode_tokens(samples.select(*block, "tokens"))
        .where(T.slot_in(spec.slots))
        .select(*block, "token")
    )
    blocks = (
        samples.select(*block).distinct()
        if block
        else samples.sparkSession.range(1, numPartitions=1).select()
    )
    missing = blocks.withColumn("token", explode(longs(spec.singles.missing_tokens)))
    return (
        observed.where(T.unpack_value(col("token")) != 0)
        .distinct()
        .unionByName(missing)
    )


def hash_to_bucket(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    return (pd.util.hash_array(tokens) % n_buckets).astype(np.int32)


def _indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(keys).groupby(keys).indices


def group_tokens_by_bucket(
    samples: pa.ChunkedArray, spec: FeatureSpec, n_buckets: int, **block: int
) -> pa.RecordBatch:
    """Like ``get_required_tokens`` for one block, with a row per bucket: the block keys, ``bucket`` and ``tokens``."""
    observed = pc.unique(pc.list_flatten(samples)).drop_null().to_numpy()
    is_required = np.isin(observed >> VALUE_BITS, spec.slots) & (
        observed & VALUE_MASK != 0
    )
    tokens = np.union1d(
        observed[is_required], np.array(spec.singles.missing_tokens, np.int64)
    )
    groups = _indices_by_key(hash_to_bucket(tokens, n_buckets))
    key_cols = {
        name: np.full(len(groups), value, np.int32) for name, value in block.items()
    }
    token_lists = pa.array(
        [tokens[indices] for indices in groups.values()], pa.list_(pa.int64())
    )
    return pa.record_batch(
        key_cols | {"bucket": np.array(list(groups), np.int32), "tokens": token_lists}
    )


def parcels(
    key: str, targets: np.ndarray, tokens: np.ndarray, cells: np.ndarray
) -> pa.RecordBatch:
    """Serialise table rows into one binary ``parcel`` per target, byte-transposed for better shuffle compression."""
    rows = np.hstack([tokens[:, None].view(np.uint8), cells.copy().view(np.uint8)])
    groups = _indices_by_key(targets)
    payloads = pa.array(
        [rows[indices].T.tobytes() for indices in groups.values()], pa.binary()
    )
    return pa.record_batch({key: np.array(list(groups), np.int32), "parcel": payloads})


def rows_in(payloads: pa.Table, dtype: type, width: int) -> WeightRows:
    """Deserialise the output of ``parcels`` into rows of ``width`` values each."""
    row_dtype = np.dtype([("token", np.int64), ("cells", dtype, (width,))])
    chunks = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(row_dtype.itemsize, -1).T
        for payload in payloads["parcel"]
    ]
    rows = np.frombuffer(b"".join(chunk.tobytes() for chunk in chunks), row_dtype)
    return WeightRows.of(rows["token"].copy(), rows["cells"])


def apply_to_blocks(
    samples: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    n_tasks: int | None = None,
    key: str = "block",
) -> DataFrame:
    """Cogroup ``samples`` and lookup ``rows`` by ``key`` and apply ``func`` to each block, without the key column.

    With ``n_tasks``, blocks numbered from 0 are partitioned round-robin; otherwise Spark hash-partitions them.
    """
    ship_package(samples.sparkSession)
    rows = rows.withColumnRenamed(key, "for_block")
    if n_tasks:
        samples = samples.repartitionById(n_tasks, key)
        rows = rows.repartitionById(n_tasks, "for_block")

    def apply(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return func(block.drop_columns(key), lookup_rows.drop_columns("for_block"))

    return (
        samples.groupBy(key)
        .cogroup(rows.groupBy("for_block"))
        .applyInArrow(apply, schema)
    )


def _read_block(
    storage: Storage, allowed: ValueFilters, schema: pa.Schema, path: str
) -> pa.Table:
    def filter_and_project(batch: pa.RecordBatch) -> pa.RecordBatch:
        for name, values in allowed:
            batch = batch.filter(
                pc.is_in(batch[name], pa.array(values, batch[name].type))
            )
        return batch.select(schema.names).cast(schema)

    with storage.open(path) as file:
        parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
        batches = parquet_file.iter_batches(
            _SAMPLES_PER_READ,
            columns=[*{*schema.names, *dict(allowed)}],
            use_threads=False,
        )
        return pa.Table.from_batches(
            filter(len, map(filter_and_project, batches)), schema
        )


@dataclass(frozen=True)
class StoredBlocks:
    """Samples materialised in a shared ``folder``, one file per block, reusable across lookups without copying.

    The files are filtered to the ``allowed`` values on read. ``rows`` exposes the same samples as a DataFrame.
    """

    rows: DataFrame
    folder: str
    allowed: ValueFilters = ()

    @classmethod
    def of(cls, samples: DataFrame) -> StoredBlocks:
        folder = scratch_path(samples.sparkSession, "blocks")
        samples.write.option("maxRecordsPerFile", 1 << _BLOCK_BITS).parquet(
            folder, compression="zstd"
        )
        return cls(
            samples.sparkSession.read.schema(samples.schema).parquet(folder), folder
        )

    @property
    def columns(self) -> list[str]:
        return self.rows.columns

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    def select(self, *names: str) -> StoredBlocks:
        return replace(self, rows=self.rows.select(*names))

    def drop(self, *names: str) -> StoredBlocks:
        return replace(self, rows=self.rows.drop(*names))

    def tickets(self) -> tuple[DataFrame, int]:
        """Return a manifest of each ``block`` and its ``path``, along with the block count."""
        spark = self.rows.sparkSession
        paths = [
            f"{self.folder}/{name}"
            for name in Storage.of(spark).names(self.folder)
            if name.endswith(".parquet")
        ]
        return literal_table(
            spark, list(enumerate(paths)), "block int, path string"
        ), len(paths)

    def reader(self, schema: pa.Schema) -> Callable[[str], pa.Table]:
        """Return a function that tasks call with a block's path to read the columns in ``schema``."""
        return partial(
            _read_block, Storage.of(self.rows.sparkSession), self.allowed, schema
        )


Samples = DataFrame | StoredBlocks


def as_dataframe(samples: Samples) -> DataFrame:
    return samples.rows if isinstance(samples, StoredBlocks) else samples


def where_in(samples: Samples, column: str, values: Sequence) -> Samples:
    """Filter to the samples whose ``column`` is in ``values``."""
    filtered = as_dataframe(samples).where(col(column).isin(*values))
    if isinstance(samples, StoredBlocks):
        return replace(
            samples, rows=filtered, allowed=(*samples.allowed, (column, values))
        )
    return filtered


def separate_into_blocks(lines: DataFrame) -> tuple[StoredBlocks, DataFrame]:
    """Like ``split_valid_and_malformed``, but reuse the materialised output as blocks for encoding or scoring."""
    parsed = StoredBlocks.of(parse_lines_permissive(lines))
    return where_in(parsed, "label", T.LABELS).drop("line"), extract_malformed_lines(
        parsed.rows
    )


class TokenLookupTable:
    """A lookup table of any size that maps each ``token`` to numeric values.

    A table within the session's broadcast threshold is broadcast. Otherwise, each block of samples
    is joined with the rows it references. In both cases samples are neither exploded nor shuffled.
    ``most_rows`` is an upper bound on the row count; passing it avoids a ``count()``.
    """

    def __init__(
        self,
        table: DataFrame,
        spec: FeatureSpec,
        dtype: type,
        most_rows: int | None = None,
    ) -> None:
        self._most_rows = table.count() if most_rows is None else most_rows
        self.context, collected = table.sparkSession.sparkContext, collect_if_small(
            table, self._most_rows
        )
        self._table = table
        self._spec = spec
        self._dtype = dtype
        self._all_rows = (
            None
            if collected is None
            else self.context.broadcast(WeightRows.from_arrow(collected, dtype))
        )

    @property
    def is_broadcast(self) -> bool:
        return self._all_rows is not None

    @property
    def receiver(self) -> Callable[[pa.Table | None], WeightRows]:
        """A function that loads a task's lookup rows: its deserialised payloads, or the whole table if broadcast."""
        if (broadcast_rows := self._all_rows) is not None:
            return lambda _: broadcast_rows.value
        return partial(rows_in, dtype=self._dtype, width=len(self._table.columns) - 1)

    def parcels_for(self, blocks: StoredBlocks) -> DataFrame:
        """Return the serialised rows that each ``block`` references, joining on hash buckets of bounded size."""
        spec = self._spec
        dtype = self._dtype
        load_rows = self.receiver
        (manifest, n_blocks), read_block = blocks.tickets(), blocks.reader(
            pa.schema({"tokens": pa.list_(pa.int64())})
        )
        n_buckets = max(n_blocks, math.ceil(self._most_rows / _ROWS_PER_BUCKET))

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                yield group_tokens_by_bucket(
                    read_block(entry["path"])["tokens"],
                    spec,
                    n_buckets,
                    block=entry["block"],
                )

        def serialise_by_bucket(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, _ROWS_PER_BUCKET):
                rows = WeightRows.from_arrow(
                    chunk.filter(chunk["token"].is_valid()).sort_by("token"), dtype
                )
                yield parcels(
                    "bucket",
                    hash_to_bucket(rows.tokens, n_buckets),
                    rows.tokens,
                    rows.cells[:-1],
                )

        def resolve_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket in (
                bucket
                for batch in batches
                for bucket in zip(batch["lists"], batch["parcels"])
            ):
                requests, payloads = (
                    pa.Table.from_struct_array(side.values) for side in bucket
                )
                rows = load_rows(payloads)
                lengths = pc.list_value_length(requests["tokens"]).to_numpy()
                indices = rows.find(pc.list_flatten(requests["tokens"]).to_numpy())
                block_ids = (
                    requests["block"].to_numpy().repeat(lengths)[indices != MISSING_ROW]
                )
                indices = indices[indices != MISSING_ROW]
                yield parcels(
                    "block", block_ids, rows.tokens[indices], rows.cells[indices]
                )

        def group_by_bucket(rows: DataFrame, alias: str) -> DataFrame:
            buckets = rows.repartitionById(n_buckets, "bucket").groupBy("bucket")
            return buckets.agg(collect_list(struct(*rows.columns)).alias(alias))

        manifest = manifest.repartitionById(n_blocks, "block")
        requests = group_by_bucket(
            map_batches(
                manifest, build_requests, "block int, bucket int, tokens array<bigint>"
            ),
            "lists",
        )
        table_buckets = group_by_bucket(
            map_batches(self._table, serialise_by_bucket, "bucket int, parcel binary"),
            "parcels",
        )
        # Force a sort-merge join: Spark would estimate the requests' size from the small manifest and broadcast them.
        return map_batches(
            requests.hint("merge").join(table_buckets, "bucket"),
            resolve_requests,
            "block int, parcel binary",
        )

    def map(
        self,
        samples: Samples,
        func: Callable[[Block, WeightRows], Block],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block of samples, passing at least the lookup rows for that block's tokens."""
        return map_with_tables(samples, [self], func, schema)


def map_with_tables(
    samples: Samples,
    tables: Sequence[TokenLookupTable],
    func: Callable[..., Block],
    schema: StructType | str,
) -> DataFrame:
    """Like ``TokenLookupTable.map`` for several tables in one pass. ``func`` takes a block, then each table's rows."""
    loaders = [table.receiver for table in tables]

    def map_broadcast(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch, *(load_rows(None) for load_rows in loaders))
            for batch in batches
        )

    if all(table.is_broadcast for table in tables):
        return map_batches(as_dataframe(samples), map_broadcast, schema)
    blocks = samples if isinstance(samples, StoredBlocks) else StoredBlocks.of(samples)
    (manifest, n_blocks), read_block = blocks.tickets(), blocks.reader(
        to_arrow_schema(samples.schema)
    )
    output_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def map_joined(entry: pa.Table, payloads: pa.Table) -> pa.Table:
        rows = (
            load_rows(payloads.filter(pc.equal(payloads["table"], i)))
            for i, load_rows in enumerate(loaders)
        )
        return (
            func(block, *rows)
            if (block := read_block(entry["path"][0].as_py()))
            else output_schema.empty_table()
        )

    joined_tables = {
        i: table for i, table in enumerate(tables) if not table.is_broadcast
    }
    payload_dfs = (
        table.parcels_for(blocks).withColumn("table", lit(i))
        for i, table in joined_tables.items()
    )
    return apply_to_blocks(
        manifest,
        reduce(DataFrame.unionByName, payload_dfs),
        map_joined,
        schema,
        n_blocks,
    )
