"""Convert between Arrow columns and serialized ``Example`` protobuf messages.

Message layout by field number: an example is ``{1: features}``, the feature map is ``{1: entry ...}``,
a map entry is ``{1: name, 2: feature}``, a feature is ``{kind: list}`` and a list is ``{1: value ...}``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.sources.tfrecord import wire
from clickmill.sources.tfrecord.types import (
    BYTES_LIST,
    FLOAT_LIST,
    INT64_LIST,
    ColumnType,
)

_REASONS = (None, "not_example", "wrong_type", "missing", "too_many", "overflow")
_FIT, _NOT_EXAMPLE, _WRONG_TYPE, _MISSING, _TOO_MANY, _OVERFLOW = range(len(_REASONS))


def _encode_values(name: str, column: pa.Array, column_type: ColumnType) -> pa.Array:
    """Serialize each row's values to bytes, preserving null rows."""
    if column_type.is_list:
        values = column.flatten()
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    else:
        values = column.drop_null()
        sizes = column.is_valid().to_numpy(zero_copy_only=False)
    if values.null_count:
        raise ValueError(
            f"a list in column {name!r} holds a null, which a record cannot store"
        )

    if column_type.stored_as == BYTES_LIST:
        data, offsets = wire.from_binary(
            wire.encode_length_delimited(1, values.cast(pa.large_binary()))
        )
    elif column_type.stored_as == FLOAT_LIST:
        data = values.cast(pa.float32(), safe=False).to_numpy()
        offsets = 4 * np.arange(len(values) + 1)
    else:
        data, offsets = wire.from_binary(wire.encode_varints(values.to_numpy()))
    encoded = wire.to_binary(data, offsets[wire.sizes_to_offsets(sizes)])
    return (
        pc.if_else(column.is_valid(), encoded, None) if column.null_count else encoded
    )


def _entry_prefix(name: bytes, kind: int, n_value_bytes: int) -> bytes:
    """Build the bytes that precede a map entry's values, innermost field first. Numbers use packed encoding."""
    prefix = b"" if kind == BYTES_LIST else wire.field_start(1, n_value_bytes)
    for field_number, preceding in (
        (kind, b""),
        (2, wire.field_start(1, len(name)) + name),
        (1, b""),
    ):
        prefix = (
            preceding
            + wire.field_start(field_number, len(prefix) + n_value_bytes)
            + prefix
        )
    return prefix


def encode_examples(batch: pa.RecordBatch, types: Mapping[str, ColumnType]) -> pa.Array:
    """Serialize each row as an ``Example`` with features sorted by name. Null values are omitted."""
    parts = []
    for name, column_type in sorted(types.items()):
        values = _encode_values(name, batch[name], column_type)
        parts += [
            wire.build_length_prefixes(
                values, partial(_entry_prefix, name.encode(), column_type.stored_as)
            ),
            values,
        ]
    return wire.encode_length_delimited(1, wire.concat_binary(*parts))


class _MessageColumn:
    """Parses a column of protobuf messages one nesting level at a time, flagging ``malformed`` messages."""

    def __init__(self, messages: pa.Array) -> None:
        self.data, offsets = wire.from_binary(messages)
        self.malformed = np.zeros(len(messages), bool)
        indices = np.arange(len(messages))
        self.fields = self.inside(
            wire.Fields(indices, indices, offsets[:-1], offsets[1:])
        )

    def inside(self, outer: wire.Fields) -> wire.Fields:
        """Parse the fields nested in ``outer``, setting ``parent`` to the index of the top-level message."""
        fields, malformed = wire.parse_message_fields(self.data, outer.start, outer.end)
        self.malformed[outer.parent[malformed]] = True
        return fields._replace(parent=outer.parent[fields.parent])


class _FeatureEntries(_MessageColumn):
    """Parsed feature map entries: ``kind`` holds each entry's list kind and ``lists`` holds the values by kind."""

    def __init__(self, entries: pa.Array) -> None:
        super().__init__(entries)
        lists = self.inside(self.fields.numbered(2))
        lists = self._of_last_kind(
            lists.where(
                (lists.tag & 7 == wire.DELIMITED) & (lists.tag <= wire.tag(INT64_LIST))
            )
        )
        self.kind = np.zeros(len(entries), np.int64)
        self.kind[lists.parent] = lists.tag >> 3
        values = self.inside(lists)
        self.lists = {
            BYTES_LIST: self._bytes_lists(
                self._values(values, BYTES_LIST, wire.DELIMITED)
            ),
            FLOAT_LIST: self._float_lists(
                self._values(values, FLOAT_LIST, wire.FIXED32)
            ),
            INT64_LIST: self._int64_lists(
                self._values(values, INT64_LIST, wire.VARINT)
            ),
        }

    def _of_last_kind(self, lists: wire.Fields) -> wire.Fields:
        """Apply ``oneof`` semantics: a list extends earlier lists of the same kind and replaces any other kind."""
        changes = (
            np.flatnonzero(
                (lists.parent[1:] == lists.parent[:-1])
                & (lists.tag[1:] != lists.tag[:-1])
            )
            + 1
        )
        last_run_start = np.zeros(len(self.malformed), np.int64)
        last_run_start[lists.parent[changes]] = changes
        return lists.where(np.arange(len(lists.parent)) >= last_run_start[lists.parent])

    def _values(
        self, fields: wire.Fields, kind: int, unpacked_wire_type: int
    ) -> wire.Fields:
        """Select the value fields for ``kind``. Packed and unpacked numbers have the same value bytes."""
        is_value = (fields.tag == wire.tag(1)) | (
            fields.tag == wire.tag(1, unpacked_wire_type)
        )
        return fields.where(is_value & (self.kind[fields.parent] == kind))

    def _well_formed(self, fields: wire.Fields, is_valid: np.ndarray) -> wire.Fields:
        self.malformed[fields.parent[~is_valid]] = True
        return fields.where(is_valid)

    def _per_entry(
        self, fields: wire.Fields, offsets: np.ndarray, values: pa.Array | np.ndarray
    ) -> pa.Array:
        """Group values by entry, given each field's start offset in ``values``."""
        entry_offsets = wire.sizes_to_offsets(
            np.bincount(fields.parent, minlength=len(self.kind))
        )
        return pa.ListArray.from_arrays(offsets[entry_offsets].astype(np.int32), values)

    def _bytes_lists(self, fields: wire.Fields) -> pa.Array:
        return self._per_entry(
            fields, np.arange(len(fields.parent) + 1), fields.bodies(self.data)
        )

    def _float_lists(self, fields: wire.Fields) -> pa.Array:
        fields = self._well_formed(fields, (fields.end - fields.start) % 4 == 0)
        data, offsets = wire.from_binary(fields.bodies(self.data))
        return self._per_entry(fields, offsets // 4, data[: offsets[-1]].view("<f4"))

    def _int64_lists(self, fields: wire.Fields) -> pa.Array:
        fields = self._well_formed(fields, self.data[fields.end - 1] <= 0x7F)
        data, offsets = wire.from_binary(fields.bodies(self.data))
        is_last_byte = data[: offsets[-1]] <= 0x7F
        starts = np.append(0, np.flatnonzero(is_last_byte) + 1)[:-1]
        values, ends = wire.read_varints(data, starts)
        overlong_fields = (
            np.searchsorted(offsets, starts[ends > len(data)], side="right") - 1
        )
        self.malformed[fields.parent[overlong_fields]] = True
        return self._per_entry(
            fields, wire.sizes_to_offsets(is_last_byte)[offsets], values
        )

    def positions_in(self, names: list[str]) -> np.ndarray:
        """Return the index of each entry's name in ``names``, or -1 if it is not found."""
        keys = self.fields.numbered(1)
        encoded_names = pa.array([name.encode() for name in names], pa.large_binary())
        positions = np.full(len(self.kind), -1)
        positions[keys.parent] = pc.index_in(
            keys.bodies(self.data), encoded_names
        ).fill_null(-1)
        return positions

    def read_as(
        self, column_type: ColumnType, required: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """Cast the entries to ``column_type`` and return the values with an error code for each entry."""
        lists = self.lists[column_type.stored_as]
        offsets = lists.offsets.to_numpy()
        values = lists.values.cast(column_type.arrow_element, safe=False)
        sizes = np.diff(offsets)
        errors = np.full(len(lists), _FIT)
        if values.type == pa.int32():
            errors[
                np.arange(len(lists)).repeat(sizes)[
                    values.to_numpy() != lists.values.to_numpy()
                ]
            ] = _OVERFLOW
        if column_type.is_list:
            column = pa.ListArray.from_arrays(offsets, values)
        else:
            column = values.take(pa.array(offsets[:-1], mask=sizes != 1))
            errors[sizes > 1] = _TOO_MANY
            errors[required & (sizes == 0)] = _MISSING
        errors[(self.kind != 0) & (self.kind != column_type.stored_as)] = _WRONG_TYPE
        return column, errors


class DecodedExamples(NamedTuple):
    """Decoded columns, plus the failure ``reason`` and first failing column for each invalid record."""

    columns: dict[str, pa.Array]
    reason: pa.Array
    column_name: pa.Array


def decode_examples(
    payloads: pa.Array, types: Mapping[str, ColumnType], require_scalars: bool = True
) -> DecodedExamples:
    """Decode the declared columns from each payload. Missing lists are empty and missing scalars are null.

    Most map entries repeat across records, so they are deduplicated before parsing. An empty entry
    is appended as a placeholder for missing features.
    """
    examples = _MessageColumn(payloads)
    entry_fields = examples.inside(examples.fields.numbered(1)).numbered(1)
    dict_encoded = entry_fields.bodies(examples.data).dictionary_encode()
    entries = _FeatureEntries(
        pa.concat_arrays([dict_encoded.dictionary, pa.array([b""], pa.large_binary())])
    )
    entry_indices = dict_encoded.indices.to_numpy()
    examples.malformed[entry_fields.parent[entries.malformed[entry_indices]]] = True

    # One row per declared column, plus a final row for undeclared features. Duplicate keys keep the last entry.
    entry_lookup = np.full(
        (len(types) + 1, len(payloads)), len(dict_encoded.dictionary)
    )
    entry_lookup[
        entries.positions_in(list(types))[entry_indices], entry_fields.parent
    ] = entry_indices
    by_type = {
        column_type: entries.read_as(column_type, require_scalars)
        for column_type in set(types.values())
    }

    reasons = np.where(examples.malformed, _NOT_EXAMPLE, _FIT)
    error_columns = np.full(len(payloads), len(types))
    columns = {}
    for position, (name, column_type) in enumerate(types.items()):
        column, errors = (
            values.take(entry_lookup[position]) for values in by_type[column_type]
        )
        is_first_error = (reasons == _FIT) & (errors != _FIT)
        columns[name], reasons[is_first_error], error_columns[is_first_error] = (
            column,
            errors[is_first_error],
            position,
        )
    return DecodedExamples(
        columns,
        pa.array(_REASONS).take(reasons),
        pa.array([*types, None], pa.string()).take(error_columns),
    )
