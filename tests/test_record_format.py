"""Test the TFRecord and Example formats against known bytes and a reference implementation.

All corrupt payloads and files are synthetic.
"""

import io

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.sources.tfrecord import framing
from clickmill.sources.tfrecord.checksum import crc32c
from clickmill.sources.tfrecord.example import decode_examples, encode_examples
from clickmill.sources.tfrecord.types import resolve_column_types
from tests.support import plain_records as plain

LIST_TYPES = resolve_column_types(
    {"a": "int64List", "b": "float32List", "é": "stringv"}
)

integers = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=20)
floats = st.lists(st.floats(width=32, allow_nan=False), max_size=40)
texts = st.lists(st.text(max_size=70), max_size=4)


def scan(content: bytes) -> tuple[list[bytes], str]:
    scanner = framing.FrameScanner(io.BytesIO(content), len(content))
    return [payload for block in scanner for payload in block], scanner.status


def test_crc32c_matches_standard_check_value():
    assert crc32c([b"123456789", b""]).tolist() == [0xE3069283, 0]


def test_encoded_record_matches_known_bytes():
    types = resolve_column_types({"c2": "string", "c1": "int64"})
    payloads = encode_examples(pa.record_batch({"c2": ["2"], "c1": [1]}), types)
    assert framing.frames(payloads.to_pylist()).hex() == (
        "1c00000000000000c8c1951d0a1a0a0b0a02633112051a030a01010a0b0a02633212050a030a0132c521498b"
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=300), max_size=8), st.data())
def test_scan_stops_at_first_corrupt_record(payloads, data):
    content = bytearray(framing.frames(payloads))
    assert content == b"".join(map(plain.frame, payloads))
    assert scan(bytes(content)) == (payloads, "ok" if payloads else "empty")
    if content:
        truncated = bytes(content[: data.draw(st.integers(0, len(content)))])
        assert scan(truncated) == plain.read_frames(truncated)
        content[data.draw(st.integers(0, len(content) - 1))] ^= 1 << data.draw(
            st.integers(0, 7)
        )
        assert scan(bytes(content)) == plain.read_frames(bytes(content))
        assert scan(bytes(content))[1] in ("bad_length_crc", "bad_payload_crc")


def test_scan_reads_multi_block_file(monkeypatch):
    monkeypatch.setattr(framing, "BLOCK_BYTES", 100)
    payloads = [bytes([size % 256]) * size for size in (0, 5, 90, 5000, 1, 1, 200)]
    assert scan(framing.frames(payloads)) == (payloads, "ok")
    assert scan(framing.frames(payloads)[:-1]) == (payloads[:-1], "truncated")


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.none() | integers, st.none() | floats, st.none() | texts),
        min_size=1,
        max_size=5,
    )
)
def test_encoded_lists_round_trip_and_match_reference_reader(rows):
    schema = pa.schema(
        {
            "a": pa.list_(pa.int64()),
            "b": pa.list_(pa.float32()),
            "é": pa.list_(pa.string()),
        }
    )
    payloads = encode_examples(
        pa.record_batch(list(zip(*rows)), schema=schema), LIST_TYPES
    )
    for payload, (a, b, c) in zip(payloads.to_pylist(), rows):
        encoded = c and [text.encode() for text in c]
        expected = {
            b"a": (plain.INTEGERS, a),
            b"b": (plain.FLOATS, b),
            "é".encode(): (plain.BYTES, encoded),
        }
        assert plain.parse_example(payload) == {
            name: feature
            for name, feature in expected.items()
            if feature[1] is not None
        }
    columns = [
        column.to_pylist()
        for column in decode_examples(payloads, LIST_TYPES).columns.values()
    ]
    assert list(zip(*columns)) == [
        tuple(values or [] for values in row) for row in rows
    ]


@st.composite
def damaged_examples(draw) -> bytes:
    values = integers | floats | st.lists(st.binary(max_size=5), max_size=2)
    features = draw(st.dictionaries(st.sampled_from("abz"), values))
    payload = bytearray(
        plain.encode_example(features, packed=draw(st.booleans()))
        * draw(st.integers(1, 2))
    )
    for _ in range(draw(st.integers(0, 2))):
        payload[draw(st.integers(0, len(payload) - 1))] = draw(
            st.sampled_from(b"\x00\x01\x08\x0a\x0d\x12\x1a\x80\xff")
        )
    return bytes(payload)


@settings(deadline=None, max_examples=500)
@given(st.lists(damaged_examples() | st.binary(max_size=12), min_size=1, max_size=6))
def test_decoding_arbitrary_payloads_matches_reference_reader(payloads):
    decoded = decode_examples(
        pa.array(payloads), resolve_column_types({"a": "int64List"})
    )
    for payload, reason, values in zip(
        payloads, decoded.reason.to_pylist(), decoded.columns["a"].to_pylist()
    ):
        features = plain.parse_example(payload)
        if features is None:
            assert reason == "not_example"
        elif (feature := features.get(b"a", (None, [])))[0] in (
            plain.BYTES,
            plain.FLOATS,
        ):
            assert reason == "wrong_type"
        else:
            assert (reason, values) == (None, feature[1])


@pytest.mark.parametrize(
    ("features", "verdict"),
    [
        ({"a": [1], "b": [2]}, (None, None)),
        ({"b": [1, 2]}, ("missing", "a")),
        ({"a": b"", "b": [1]}, ("missing", "a")),
        ({"a": [1], "b": [1, 2]}, ("too_many", "b")),
        ({"a": plain.field(plain.FLOATS, b""), "b": [1]}, ("wrong_type", "a")),
        ({"a": [1], "b": [2**31]}, ("overflow", "b")),
    ],
)
def test_decoding_reports_first_invalid_column(features, verdict):
    decoded = decode_examples(
        pa.array([plain.encode_example(features)]),
        resolve_column_types({"a": "int64", "b": "int32"}),
    )
    assert (decoded.reason[0].as_py(), decoded.column_name[0].as_py()) == verdict


def test_encoded_example_round_trips_through_protobuf_library():
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, message_factory, text_format

    definition = """
        name: "example.proto" syntax: "proto3"
        message_type { name: "Example" field { name: "features" number: 1 type_name: "Features" } }
        message_type { name: "Features" field { name: "entries" number: 1 label: LABEL_REPEATED type_name: "Entry" } }
        message_type { name: "Entry" field { name: "key" number: 1 type: TYPE_STRING }
                                     field { name: "value" number: 2 type_name: "Feature" } }
        message_type { name: "Feature" field { name: "texts" number: 1 type_name: "Texts" }
                                       field { name: "floats" number: 2 type_name: "Floats" }
                                       field { name: "longs" number: 3 type_name: "Longs" } }
        message_type { name: "Texts" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
        message_type { name: "Floats" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
        message_type { name: "Longs" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
    """
    file_proto = text_format.Parse(definition, descriptor_pb2.FileDescriptorProto())
    example_cls = message_factory.GetMessages([file_proto])["Example"]
    row = {"a": [[-1, 2**40, *range(200)]], "b": [[0.5, -2.0]], "é": [["", "ü"]]}
    payload = encode_examples(pa.record_batch(row), LIST_TYPES)[0].as_py()
    parsed = example_cls.FromString(payload)
    a, b, c = (entry.value for entry in parsed.features.entries)
    assert (a.longs.value, b.floats.value, c.texts.value) == (
        row["a"][0],
        row["b"][0],
        [b"", "ü".encode()],
    )
    assert parsed.SerializeToString() == payload
