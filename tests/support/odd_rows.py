"""Edge-case rows to append to the test tables. All data is synthetic, including the corrupt files."""

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickmill.features import STANDARD_SPEC
from clickmill.sources.tables import SCHEMAS
from tests.support.plain_records import masked_crc32c, encode_example, feature, frame

FIRST_ID = 2**53 + 1
# This local time falls in the daylight saving time gap in much of North America.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def token(slot: int, value: int) -> int:
    return (slot << 54) + value


def line(label: object, *pairs: tuple[int, int]) -> str:
    return f"{label} | " + " ".join(str(token(*pair)) for pair in pairs)


MALFORMED_LINES = [
    None,
    "",
    " \t\x0b\f",
    "1",
    "\xa0",
    "|",
    "x | 5",
    "1. | 5",
    "٣ | 5",
    "1\xa0| 5",
    "1 | abc",
    "1 | 5 +",
    "1 | 5-3",
    "1 | --5",
    "1 | 1.0",
    "1 | 1_000",
    "1 | ٣",
    "1 | 5\xa06",
    "1 | \x015",
    "1 | 5\x85",
    "1 | 0x1f 7e3",
]
SAMPLE_LINES = [
    "1|",
    "10 | | ignored",
    "-1 |\t",
    "2 | 5|x|y",
    "é 7\x0b|\f-0 +0 -1",
    f"1 | {2**63 - 1} {2**63} {-(2**63)} {10**60} {token(1, 3) + 2**64}",
    f"0 |\t+{token(1, 9)}  {'0' * 40}{token(51, 7)}\x0b{token(51, 30)} ",
    line(0, (1, 2), (1, 10), (200, 1)),
    line(1, (1, 77), (1, 0), (51, 0), (51, 7), (2, 5), (51, 7)),
    line(1, (4, 2**54 - 1), (91, 2**54 - 1), (251, 1), (511, 1)),
    line(0, *((57, value % 700) for value in range(1500))),
]

REQUEST_BODIES = [
    None,
    "",
    "null",
    "7",
    '"{}"',
    "[]",
    "{}",
    '{"inputs": [[1, 2]]} x',
    '{"inputs": [[1, 2]]}, {}',
    '{"inputs": [[1, 2]]}]',
    '{"inputs": [[1, 2]]}{"inputs": [[1, 2]]}',
    "{'inputs': [[1, 2]]}",
    '{"inputs": [[01, 2]]}',
    '{"signature_name": 5, "inputs": [[1, 2]]}',
    '{"signature_name": ["serving_default"]}',
    '{"signature_name": null, "instances": null, "inputs": [[-0.0, 2E0]]}',
    '{"instances": null}',
    '{"signature_name": "serving\\u005fdefault", "inputs": [[1e-320, 123456789012345678901234567890]]}',
    '{"instances": [], "inputs": false}',
    '{"inputs": "[[1, 2]]"}',
    '{"inputs": [["1", 2]]}',
    '{"inputs": [[true, 2]]}',
    '{"inputs": [[1e999, 2]]}',
    '{"inputs": [[]]}',
    '{"inputs": [[[1], [2]]]}',
    '{"inputs": [1, 2]}',
    '{"inputs": [[1, 2], 3]}',
    '{"INPUTS": [[1, 2]]}',
    '{"x": {"inputs": [[1, 2]]}}',
    ' {"x": 1, "x": [2], "_seal": 3, "instances": [[0.1, 1.5], [3, 4]]}\r\n',
]

PAIR_LINES = [
    None,
    "",
    " 1 , a ",
    "1",
    "1,2,3",
    "x,2",
    ",",
    "+007,007",
    "-0,",
    f"{2**63},a",
    f"{-(2**63)},a",
    "1.0,a",
    "\t5\x0b,\f\xa0é ",
    '5,"a"',
    "\ufeff1,a",
    "٣,a",
]
TRIPLE_LINES = [
    None,
    "",
    " \t",
    ",,",
    "#a,b,c",
    'a,"b,c","d \\"e\\""',
    '"",NULL, x ',
    "a",
    " ,",
    "a,b,c,d,e",
    "é,007,🔷",
]


def _make_log_rows() -> list[dict]:
    lines = [*MALFORMED_LINES, *SAMPLE_LINES, *SAMPLE_LINES]
    rows = [
        (("train", "valid")[i % 2], "odd", None if i % 3 else DST_GAP_TIMESTAMP, text)
        for i, text in enumerate(lines)
    ]
    rows.append(("valid", "without-samples", DST_GAP_TIMESTAMP, "junk"))
    return _assign_ids(
        "line_id",
        (
            {
                "split": s,
                "source_file": f"{s}/{name}.log",
                "logged_at": ts,
                "line": text,
            }
            for s, name, ts, text in rows
        ),
    )


def _make_export_rows() -> list[dict]:
    base_features = {"label": [1]} | {name: [1] for name in STANDARD_SPEC.singles.names}
    valid_frame = frame(encode_example(base_features))
    payloads = [
        encode_example(
            base_features | {"f51": [3, 0, 3, -5, 2**62], "f1": [-1], "other": [b"x"]},
            packed=False,
        ),
        encode_example(base_features | {"label": [0], "f52": b"", "f53": []}),
        encode_example(
            base_features | {"f51": feature([1.5]) + feature([1]) + feature([2])}
        )
        + encode_example({"f2": [2]}),
        encode_example(base_features | {"label": [2]}),
        encode_example(base_features | {"f7": [1, 2]}),
        encode_example(base_features | {"f9": [0.5], "f51": [b"x"]}),
        encode_example(base_features | {"f58": b"", "f57": [0.5]}),
        encode_example(base_features | {"other": b"\x1a\x03\x0a\x01\x80"}),
        encode_example(base_features)[:-1],
        b"",
        b"no example",
    ]
    max_length_field = (2**64 - 1).to_bytes(8, "little")
    contents = [
        b"".join(map(frame, payloads)),
        b"",
        valid_frame + valid_frame[:11],
        valid_frame + valid_frame[:-1],
        valid_frame + b"\x01" + valid_frame[1:] + valid_frame,
        valid_frame + valid_frame[:-1] + b"?" + valid_frame,
        max_length_field + masked_crc32c(max_length_field),
    ]
    max_ids = dict.fromkeys(STANDARD_SPEC.singles.names, 2)
    manifests = [
        json.dumps([max_ids, {"f51": 2, "f52": -1}, {"f51": 10}, 8, 1]),
        "[{}, {}, {}, 0, 0]",
        "[{}, {}, {}, 0, 0] x",
        "[{}, {}, {}, 0, 0, 0]",
        '[{"f1": 9.0}, {}, {}, 0, 0]',
        '[{"f1": "9"}, {}, {}, 0, 0]',
        "[[], {}, {}, 0, 0]",
        '[{"f1": null}, {}, {}, 0, 0]',
        '[{"f1": 9}, {}, {}, true, 0]',
        '[{"f1": 9}, {}, {}, 0, 1e2]',
        "{}",
        "",
        '[{"f\xe9": 9}, {}, {}, 0, 0]',
        '[{"f1": "x", "f2": 1, "f1": 2}, {"f51": 1}, {"f51": 3, "f51": 4}, 0, 0]',
        '[{"f1": 2, "f1": "x"}, {}, {}, 0, 0]',
        '\n [\t{} ,\r\n{"f51" : 1}, {} , -0 ,\n7\n]\n',
        "[{}, {}, null, 0, 0]",
        '[{"f1": 1}, {}, "{}", 0, 0]',
        '[{"f1": 1}, {}, {}, 01, 0]',
        '[{"f1": 1}, {}, {}, {}, 0, 0]',
        "[, 0, 0]",
        '[{"f1": 1}, {}, {}]}, 0, 0]',
        '[{"f1": 1,}, {}, {}, 0, 0]',
        '[{"f1": 1}, {}, {}, "0", 0]',
        json.dumps([{"f1": 2**63 - 1}, {}, {}, 0, 0]),
        json.dumps([{"f1": 1}, {}, {"f51": 2**31}, 0, 0]),
        json.dumps([{"f1": 1}, {}, {}, 2**63, 0]),
        json.dumps([{"other": 2**63 - 2}, {}, {"f51": 2**31 - 1}, 0, 0]),
    ]
    files = [
        (f"odd/{split}/_a b%20*{i}.tfrecords", FIRST_ID, split, content)
        for split in ("train", "valid")
        for i, content in enumerate(contents)
    ]
    for i, text in enumerate(manifests):
        files.append(
            (f"odd-{i}/config.json", FIRST_ID + i, None, text.encode("latin-1"))
        )
    files.append(("odd/old-config.json", FIRST_ID, None, b"[{}, {}, {}, 0, 0]"))
    files.append(("odd/x.tfrecords.tmp", FIRST_ID, "train", valid_frame))
    return [
        dict(zip(("file_path", "export_id", "split", "content"), file))
        | {"written_at": DST_GAP_TIMESTAMP}
        for file in files
    ]


def _make_history_rows() -> list[dict]:
    metrics_by_settings = {
        '{"lr": "0.1", "optimizer": 5}': [
            0.5,
            0.5005,
            None,
            0.501,
            math.nan,
            0.4,
            0.5009,
            0.99,
        ],
        '{"lr": 1, "optimizer": "SGD"} x': [math.nan] * 6 + [0.7],
        '{"nested": {"lr": 2}, "lr": 3e-4}': [-math.inf, 0.2, 0.2],
        '[{"lr": 1}]': [None],
    }
    entries = [
        (FIRST_ID + run, settings, 2 * epoch, value, DST_GAP_TIMESTAMP)
        for run, (settings, values) in enumerate(metrics_by_settings.items())
        for epoch, value in enumerate(values)
    ]
    entries += [
        (FIRST_ID, None, 0, 0.9, DST_GAP_TIMESTAMP - timedelta(hours=1)),
        (FIRST_ID + 2, None, 4, None, DST_GAP_TIMESTAMP),
    ]
    common_fields = {
        "model_name": "odd",
        "started_at": DST_GAP_TIMESTAMP,
        "metric": "val_auc",
    }
    columns = ("run_id", "settings", "epoch", "metric_value", "logged_at")
    rows = [
        common_fields
        | dict(zip(columns, e))
        | {"entry_id": FIRST_ID + i, "study_id": e[0]}
        for i, e in enumerate(entries)
    ]
    return rows + rows[:3]


def _make_prediction_rows() -> list[dict]:
    scores = [None, math.nan, math.inf, -0.0, 0.0, 1.0, 1e-30, 0.5, 0.5, -0.1, 2.5]
    class_probs = [
        [],
        [0.0] * 9 + [1.0],
        [0.1] * 11,
        *([0.1] * 9 + [last] for last in (0.1, None, math.nan, -0.1)),
    ]
    rows = [
        (0, label, score, None) for label in (None, -1, 0, 1, 2) for score in scores
    ]
    rows += [(1, 1, 0.3, None), (2, None, None, None)]
    rows += [(3, label, None, probs) for label in (0, 9, 10) for probs in class_probs]
    return _assign_ids(
        "prediction_id",
        (
            {
                "run_id": FIRST_ID + run,
                "shard": i % 3,
                "label": label,
                "score": score,
                "class_probs": probs,
            }
            for i, (run, label, score, probs) in enumerate(rows)
        ),
    )


def _assign_ids(id_column: str, rows: Iterable[dict]) -> list[dict]:
    return [{id_column: FIRST_ID + i} | row for i, row in enumerate(rows)]


def make_edge_case_rows() -> dict[str, list[dict]]:
    points = [
        None,
        [],
        [1.0],
        [1.0, 1.0, 1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0],
        [1.0, 1.0],
    ]
    images = [
        (None, 1),
        ([], 1),
        ([255] * 783, 1),
        ([0] * 784, None),
        ([0] * 784, 10),
        ([0] * 784, 0),
    ]
    lines = [("pairs", text) for text in PAIR_LINES] + [
        ("triples", text) for text in TRIPLE_LINES
    ]
    requests = _assign_ids(
        "request_id",
        [{"received_at": DST_GAP_TIMESTAMP, "body": body} for body in REQUEST_BODIES],
    )
    return {
        "sample_logs": _make_log_rows(),
        "export_files": _make_export_rows(),
        "stored_vocabulary": [
            {"feature": "f1", "raw_value": "09", "value_id": 9001},
            {"feature": "f1", "raw_value": str(2**54 + 5), "value_id": 9002},
            {"feature": "f91", "raw_value": str(2**54 - 1), "value_id": 2**40},
        ],
        "embedding_weights": [
            {
                "feature": "f91",
                "value_id": 2**40,
                "weight": 0.5,
                "vec": [0.25, -0.25, 0.0, 0.125],
            }
        ],
        "labelled_points": _assign_ids(
            "point_id",
            [
                {"features": p, "label": label}
                for p in points
                for label in (1.0, 0.5, math.nan, None)
            ],
        ),
        "digit_images": _assign_ids(
            "image_id",
            [{"split": "train", "pixels": p, "label": label} for p, label in images],
        ),
        "predict_requests": requests + requests,
        "text_lines": _assign_ids(
            "line_id",
            [{"folder": f, "source_file": "odd", "line": text} for f, text in lines],
        ),
        "run_history": _make_history_rows(),
        "eval_predictions": _make_prediction_rows(),
    }


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> str:
    """Copy every table to ``target_dir`` with the edge-case rows appended."""
    rows_by_table = make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            rows_by_table.get(name, []), schema=table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
