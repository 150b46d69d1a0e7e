"""Read and write encoded samples as TFRecords, with one ``Example`` feature per feature name.

Features are converted to and from ``tokens`` in the same task that decodes or encodes the record, so
the wide, mostly padded representation is never transferred to the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickmill.features import SINGLE, VALUE_BITS, VALUE_MASK, FeatureSpec
from clickmill.runtime import split_batches, map_batches
from clickmill.sources.tfrecord.example import encode_examples
from clickmill.sources.tfrecord.reader import make_example_decoder, map_frames
from clickmill.sources.tfrecord.types import resolve_column_types, type_names
from clickmill.sources.tfrecord.wire import sizes_to_offsets
from clickmill.sources.tfrecord.writer import write_payloads

_SAMPLES_PER_BATCH = 2048


def _parent_row_indices(lists: pa.Array) -> np.ndarray:
    return np.arange(len(lists)).repeat(np.diff(lists.offsets.to_numpy()))


def _feature_columns(
    samples: pa.Array, spec: FeatureSpec
) -> Iterator[tuple[str, pa.Array]]:
    tokens = samples.flatten().to_numpy()
    rows = _parent_row_indices(samples)
    slots = (tokens >> VALUE_BITS).astype(np.int16)
    slot_order = np.argsort(slots, kind="stable")
    slot_offsets = sizes_to_offsets(np.bincount(slots, minlength=max(spec.slots) + 1))
    for feature in spec:
        indices = slot_order[
            slot_offsets[feature.slot] : slot_offsets[feature.slot + 1]
        ]
        if feature.kind == SINGLE:
            ids = np.zeros(len(samples), np.int64)
            ids[rows[indices]] = tokens[indices] & VALUE_MASK
            yield feature.name, pa.array(ids)
        else:
            lengths = np.bincount(rows[indices], minlength=len(samples))
            offsets = sizes_to_offsets(np.maximum(lengths, feature.maxlen))
            ids = np.zeros(offsets[-1], np.int64)
            ids[
                np.arange(len(indices))
                + (offsets - sizes_to_offsets(lengths))[rows[indices]]
            ] = (tokens[indices] & VALUE_MASK)
            yield feature.name, pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _records_to_tokens(records: pa.RecordBatch, spec: FeatureSpec) -> pa.Array:
    rows, tokens = [], []
    for feature, missing_token in zip(spec, spec.missing_tokens):
        column = records[feature.name]
        ids = (
            column.fill_null(0) if feature.kind == SINGLE else column.flatten()
        ).to_numpy()
        nonzero_indices = np.flatnonzero(ids)
        rows.append(
            nonzero_indices
            if feature.kind == SINGLE
            else _parent_row_indices(column)[nonzero_indices]
        )
        tokens.append(
            missing_token
            + np.minimum(ids[nonzero_indices].view(np.uint64), VALUE_MASK).view(
                np.int64
            )
        )
    row_indices = np.concatenate(rows)
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(records))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(tokens)[np.argsort(row_indices, kind="stable")]
    )


def write_samples(
    encoded_df: DataFrame,
    spec: FeatureSpec,
    folder: str,
    shards: int,
    mode: str = "error",
    name: str | None = None,
) -> int:
    """Write each sample's features and remaining columns. Feature lists are padded to ``maxlen``, never truncated.

    Returns the number of records written.
    """
    feature_types = {name: spec.record_types[name] for name in spec.names}
    types = resolve_column_types(
        type_names(encoded_df.drop("tokens").schema) | feature_types
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SAMPLES_PER_BATCH):
            columns = dict(zip(batch.schema.names, batch.columns)) | dict(
                _feature_columns(batch["tokens"], spec)
            )
            yield pa.record_batch(
                {
                    "payload": encode_examples(pa.record_batch(columns), types).cast(
                        pa.binary()
                    )
                }
            )

    return write_payloads(
        map_batches(encoded_df, encode_partition, "payload binary"),
        folder,
        shards,
        mode,
        name,
    )


def read_samples(
    files: DataFrame,
    spec: FeatureSpec,
    on_fault: str = "skip",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the ``label``, the int64 ``extra_columns``, and nonzero feature ids as ``tokens`` (see ``read_examples``).

    Negative and oversized ids map to a single reserved id that cannot appear in any vocabulary or weight table.
    """
    decode, wide_schema = make_example_decoder(
        files, spec.record_types | dict.fromkeys(extra_columns, "int64"), on_fault
    )

    def decode_samples(frames: pa.RecordBatch) -> pa.RecordBatch:
        records = decode(frames)
        return records.drop_columns(spec.names).append_column(
            "tokens", _records_to_tokens(records, spec)
        )

    other_fields = [field for field in wide_schema if field.name not in spec.names]
    return map_frames(
        files,
        decode_samples,
        StructType([*other_fields, *StructType.fromDDL("tokens array<bigint>")]),
    )
