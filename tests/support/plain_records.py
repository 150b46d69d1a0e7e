"""Byte-level reference implementation of the TFRecord and manifest formats, independent of the library's I/O code."""

import json
import struct
from collections.abc import Iterator
from functools import cache

from clickmill.features import SINGLE, FeatureSpec
from tests.support.compare import read_table_rows

BYTES, FLOATS, INTEGERS = 1, 2, 3


@cache
def _crc_of_byte(crc: int) -> int:
    for _ in range(8):
        crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc


def masked_crc32c(data: bytes) -> bytes:
    crc = 0xFFFFFFFF
    for byte in data:
        crc = (crc >> 8) ^ _crc_of_byte((crc ^ byte) & 0xFF)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + masked_crc32c(length) + payload + masked_crc32c(payload)


def read_frames(content: bytes) -> tuple[list[bytes], str]:
    """Return the payloads preceding the first corrupt frame, along with the file status."""
    payloads, offset = [], 0
    while offset < len(content):
        if len(content) - offset < 12:
            return payloads, "truncated"
        if (
            masked_crc32c(content[offset : offset + 8])
            != content[offset + 8 : offset + 12]
        ):
            return payloads, "bad_length_crc"
        end = offset + 12 + int.from_bytes(content[offset : offset + 8], "little")
        if end + 4 > len(content):
            return payloads, "truncated"
        if masked_crc32c(content[offset + 12 : end]) != content[end : end + 4]:
            return payloads, "bad_payload_crc"
        payloads.append(content[offset + 12 : end])
        offset = end + 4
    return payloads, "ok" if content else "empty"


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, body: bytes) -> bytes:
    return encode_varint(field_number << 3 | 2) + encode_varint(len(body)) + body


def feature(values: list, packed: bool = True) -> bytes:
    if values and isinstance(values[0], bytes):
        return field(BYTES, b"".join(field(1, value) for value in values))
    if values and isinstance(values[0], float):
        kind, tag, encoded = (
            FLOATS,
            b"\x0d",
            [struct.pack("<f", value) for value in values],
        )
    else:
        kind, tag, encoded = (
            INTEGERS,
            b"\x08",
            [encode_varint(value) for value in values],
        )
    return field(
        kind,
        (
            field(1, b"".join(encoded))
            if packed
            else b"".join(tag + value for value in encoded)
        ),
    )


def encode_example(features: dict[str, list | bytes], packed: bool = True) -> bytes:
    """Serialize a ``tf.train.Example`` from value lists or pre-encoded features."""
    encoded = {
        name: value if isinstance(value, bytes) else feature(value, packed)
        for name, value in features.items()
    }
    return field(
        1,
        b"".join(
            field(1, field(1, name.encode()) + field(2, value))
            for name, value in encoded.items()
        ),
    )


def _decode_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << (7 * i)
        if byte < 128:
            return value % 2**64, offset + i + 1
    raise ValueError("bad varint")


def _iter_fields(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    offset = 0
    while offset < len(data):
        tag, start = _decode_varint(data, offset)
        if tag & 7 == 0:
            offset = _decode_varint(data, start)[1]
        elif tag & 7 == 2:
            length, start = _decode_varint(data, start)
            offset = start + length
        else:
            offset = start + {1: 8, 5: 4}.get(tag & 7, len(data) + 1)
        if offset > len(data) or not 8 <= tag < 2**32:
            raise ValueError("bad field")
        yield tag >> 3, tag & 7, data[start:offset]


def _get_length_delimited_fields(data: bytes, field_number: int) -> list[bytes]:
    return [
        body
        for number, wire_type, body in _iter_fields(data)
        if (number, wire_type) == (field_number, 2)
    ]


def _decode_list_values(kind: int, data: bytes) -> Iterator:
    for field_number, wire_type, body in _iter_fields(data):
        if field_number != 1 or wire_type not in (
            2,
            {BYTES: 2, FLOATS: 5, INTEGERS: 0}[kind],
        ):
            continue
        if kind == BYTES:
            yield body
        elif kind == FLOATS:
            yield from (value for (value,) in struct.iter_unpack("<f", body))
        else:
            offset = 0
            while offset < len(body):
                value, offset = _decode_varint(body, offset)
                yield value - 2**64 if value >= 2**63 else value


def parse_example(payload: bytes) -> dict[bytes, tuple[int | None, list]] | None:
    """Return each feature's kind and values, or None if the payload is not a valid ``tf.train.Example``."""
    features = {}
    try:
        for entry in (
            entry
            for body in _get_length_delimited_fields(payload, 1)
            for entry in _get_length_delimited_fields(body, 1)
        ):
            kind, values = None, []
            for field_number, wire_type, body in (
                f
                for message in _get_length_delimited_fields(entry, 2)
                for f in _iter_fields(message)
            ):
                if wire_type == 2 and field_number <= INTEGERS:
                    kind, values = field_number, [
                        *(values if field_number == kind else []),
                        *_decode_list_values(field_number, body),
                    ]
            features[[b"", *_get_length_delimited_fields(entry, 1)][-1]] = kind, values
    except (ValueError, struct.error):
        return None
    return features


def validate_record(payload: bytes, spec: FeatureSpec) -> dict:
    """Return the record's columns, or the ``reason`` and ``column_name`` of its first validation error."""
    features = parse_example(payload)
    if features is None:
        return {"reason": "not_example", "column_name": None}
    record = {"reason": None}
    for name, is_scalar in [
        ("label", True),
        *((f.name, f.kind == SINGLE) for f in sorted(spec, key=lambda f: f.slot)),
    ]:
        kind, values = features.get(name.encode(), (None, []))
        if kind in (BYTES, FLOATS):
            return {"reason": "wrong_type", "column_name": name}
        if is_scalar and len(values) != 1:
            return {"reason": "too_many" if values else "missing", "column_name": name}
        record[name] = values[0] if is_scalar else values
    return record


@cache
def scanned_files(data_dir: str) -> list[dict]:
    files = (
        file
        for file in read_table_rows(data_dir, "export_files")
        if file["file_path"].endswith(".tfrecords")
    )
    return [
        file | dict(zip(("payloads", "status"), read_frames(file["content"])))
        for file in files
    ]


@cache
def judged_frames(data_dir: str, spec: FeatureSpec) -> list[dict]:
    return [
        file | {"record_no": record_no} | validate_record(payload, spec)
        for file in scanned_files(data_dir)
        for record_no, payload in enumerate(file["payloads"])
    ]


def read_valid_records(data_dir: str, spec: FeatureSpec) -> list[dict]:
    return [
        record for record in judged_frames(data_dir, spec) if record["reason"] is None
    ]


def id_lists(record: dict, spec: FeatureSpec) -> dict[str, list[int]]:
    return {
        f.name: [record[f.name]] if f.kind == SINGLE else record[f.name] for f in spec
    }


def get_feature_ids(record: dict, spec: FeatureSpec) -> list[list[int]]:
    return [
        [record[name] for name in spec.singles.names],
        *(record[name] for name in spec.multis.names),
    ]


def _integers_in_range(
    single_max_ids: dict, multi_max_ids: dict, lengths: dict, *row_counts: int
) -> bool:
    max_ids = [*single_max_ids.values(), *multi_max_ids.values()]
    values_by_bit_width = {
        32: lengths.values(),
        64: [*max_ids, *(max_id + 1 for max_id in max_ids), *row_counts],
    }
    return all(
        -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        for bits in values_by_bit_width
        for value in values_by_bit_width[bits]
    )


def read_valid_manifests(data_dir: str) -> dict[int, list]:
    manifests = {}
    for file in read_table_rows(data_dir, "export_files"):
        try:
            manifest = json.loads(file["content"].decode())
        except ValueError:
            continue
        matches_schema = isinstance(manifest, list) and list(map(type, manifest)) == [
            dict,
            dict,
            dict,
            int,
            int,
        ]
        if matches_schema and file["file_path"].endswith("/config.json"):
            if all(
                type(value) is int
                for section in manifest[:3]
                for value in section.values()
            ) and _integers_in_range(*manifest):
                manifests[file["export_id"]] = manifest
    return manifests


def declared_max_ids(data_dir: str, spec: FeatureSpec) -> dict[str, int]:
    sections = [
        section
        for manifest in read_valid_manifests(data_dir).values()
        for section in manifest[:2]
    ]
    return {
        name: max([0, *(section.get(name, 0) for section in sections)])
        for name in spec.names
    }
