"""Vectorized protobuf wire format encoding and decoding, avoiding per-field Python overhead."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5
MAX_VARINT_BYTES = 10

_VARINT_LIMITS = np.array(
    [1 << (7 * size) for size in range(1, MAX_VARINT_BYTES)], np.uint64
)
_MAX_TAG = (1 << 32) - 1


def tag(number: int, wire_type: int = DELIMITED) -> int:
    return number << 3 | wire_type


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], sizes.cumsum(dtype=np.int64)])


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an Arrow binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data or b"", np.uint8), offsets


def encode_varints(values: np.ndarray) -> pa.Array:
    """Encode each integer as a base-128 varint. Negative values take ten bytes."""
    remaining = values.astype(np.int64).view(np.uint64)
    offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_LIMITS, remaining, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while positions.size:
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_binary(data, offsets)


def field_start(number: int, length: int) -> bytes:
    """Encode the tag and length prefix of a length-delimited field."""
    prefix = bytearray([tag(number)])
    while length > 0x7F:
        prefix.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes(prefix + bytes([length]))


def build_length_prefixes(
    bodies: pa.Array, encode_prefix: Callable[[int], bytes]
) -> pa.Array:
    """Return each body's prefix, or null for a null body. Lengths have low cardinality, so each is encoded once."""
    lengths = pc.binary_length(bodies).dictionary_encode()
    return pa.array(
        map(encode_prefix, lengths.dictionary.to_pylist()), pa.large_binary()
    ).take(lengths.indices)


def concat_binary(*parts: pa.Array) -> pa.Array:
    """Concatenate binary arrays element-wise, skipping nulls."""
    return pc.binary_join_element_wise(
        *parts, pa.scalar(b"", pa.large_binary()), null_handling="replace"
    )


def encode_length_delimited(number: int, bodies: pa.Array) -> pa.Array:
    """Encode each body as a length-delimited field with the given field ``number``."""
    return concat_binary(
        build_length_prefixes(bodies, partial(field_start, number)), bodies
    )


def read_varints(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints at ``starts`` into values and end offsets. Overlong varints get an offset past the buffer."""
    byte = data.take(starts, mode="clip")
    values = (byte & 0x7F).astype(np.int64)
    ends = starts + 1
    pending = np.flatnonzero(byte > 0x7F)
    for size in range(1, MAX_VARINT_BYTES):
        if not pending.size:
            break
        byte = data.take(ends[pending], mode="clip")
        values[pending] |= (byte & 0x7F).astype(np.int64) << (7 * size)
        ends[pending] += 1
        pending = pending[byte > 0x7F]
    ends[pending] = len(data) + 1
    return values, ends


class Fields(NamedTuple):
    """Parsed fields in wire order. ``parent`` is the index of the message containing each field."""

    parent: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> Fields:
        return self if mask.all() else Fields(*(column[mask] for column in self))

    def numbered(self, number: int) -> Fields:
        return self.where(self.tag == tag(number))

    def bodies(self, data: np.ndarray) -> pa.Array:
        bounds = np.append(np.column_stack([self.start, self.end]), len(data))
        return to_binary(data, bounds).take(np.arange(0, len(bounds) - 1, 2))


def parse_message_fields(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[Fields, np.ndarray]:
    """Parse all messages, returning their fields and the indices of malformed messages.

    Each pass reads the next field from every message that still has unread bytes.
    """
    parents = np.flatnonzero(starts < ends)
    positions, stop = starts[parents], ends[parents]
    passes, malformed = [], []
    while not passes or parents.size:
        tags, tag_end = read_varints(data, positions)
        lengths, start = read_varints(data, tag_end)
        end = start + lengths
        numeric = np.flatnonzero(tags & 7 != DELIMITED)
        if numeric.size:
            type_masks = [
                tags[numeric] & 7 == wire_type
                for wire_type in (VARINT, FIXED64, FIXED32)
            ]
            end[numeric] = np.select(
                type_masks,
                [start[numeric], tag_end[numeric] + 8, tag_end[numeric] + 4],
                -1,
            )
            start[numeric] = tag_end[numeric]
        is_valid = (
            (tags >= tag(1, VARINT))
            & (tags <= _MAX_TAG)
            & (start <= end)
            & (end <= stop)
        )
        passes.append(Fields(parents, tags, start, end).where(is_valid))
        malformed.append(parents[~is_valid])
        has_more = is_valid & (end < stop)
        parents = parents[has_more]
        positions = end[has_more]
        stop = stop[has_more]

    if len(passes) == 1:
        return passes[0], np.concatenate(malformed)
    fields = Fields(*map(np.concatenate, zip(*passes)))
    order = np.argsort(fields.parent, kind="stable")
    return Fields(*(column[order] for column in fields)), np.concatenate(malformed)
