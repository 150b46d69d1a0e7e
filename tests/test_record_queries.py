"""Test queries on exported TFRecord files against a reference reader."""

import hashlib
from collections import Counter

import pytest

from clickmill.features import SPLITS, STANDARD_SPEC
from clickmill.queries import records
from tests.support import plain_records as plain
from tests.support.compare import assert_rows_equal, read_table_rows


def test_file_check(spark, tables):
    expected = []
    for file in plain.scanned_files(tables):
        sizes = sum(len(payload) + 16 for payload in file["payloads"]), len(
            file["content"]
        )
        expected.append(
            (
                file["file_path"],
                file["export_id"],
                file["status"],
                len(file["payloads"]),
                *sizes,
            )
        )
    assert len({row[2] for row in expected}) == 5
    assert_rows_equal(records.tfrecord_file_check(spark, tables), expected)


def test_rejected_records(spark, tables):
    rejected = [
        frame for frame in plain.judged_frames(tables, STANDARD_SPEC) if frame["reason"]
    ]
    assert len({frame["reason"] for frame in rejected}) == 4
    expected = [
        (frame["file_path"], frame["record_no"], frame["reason"], frame["column_name"])
        for frame in rejected
    ]
    assert_rows_equal(records.rejected_records(spark, tables), expected)


def test_reshard_preserves_all_payloads(spark, tables):
    counts = Counter(
        (file["split"], payload)
        for file in plain.scanned_files(tables)
        for payload in file["payloads"]
    )
    expected = [
        (split, hashlib.md5(payload).hexdigest(), len(payload), n)
        for (split, payload), n in counts.items()
    ]
    assert_rows_equal(records.tfrecord_reshard(spark, tables), expected)


def test_select_features_ignores_errors_in_unselected_features(spark, tables):
    spec = STANDARD_SPEC.in_model
    valid_records = plain.read_valid_records(tables, spec)
    assert len(valid_records) > len(plain.read_valid_records(tables, STANDARD_SPEC))
    expected = [
        (
            r["file_path"],
            r["record_no"],
            r["split"],
            *plain.get_feature_ids(r, spec),
            r["label"],
        )
        for r in valid_records
    ]
    assert_rows_equal(records.select_features(spark, tables), expected)
    assert (
        "label" not in records.select_features(spark, tables, with_label=False).columns
    )


def test_rejected_manifests(spark, tables):
    files = (
        file
        for file in read_table_rows(tables, "export_files")
        if file["file_path"].endswith("/config.json")
    )
    valid_manifests = plain.read_valid_manifests(tables)
    expected = [
        (file["file_path"], file["export_id"])
        for file in files
        if file["export_id"] not in valid_manifests
    ]
    assert_rows_equal(records.rejected_manifests(spark, tables), expected)


def _expected_export_checks(tables: str) -> list[tuple]:
    manifests = plain.read_valid_manifests(tables)
    rows = []
    for export_id in {
        file["export_id"] for file in read_table_rows(tables, "export_files")
    }:
        for split_index, split in enumerate(SPLITS):
            split_records = [
                plain.id_lists(record, STANDARD_SPEC)
                for record in plain.read_valid_records(tables, STANDARD_SPEC)
                if (record["export_id"], record["split"]) == (export_id, split)
            ]
            if export_id not in manifests:
                rows.append(
                    (export_id, split, len(split_records), None, None, "no_manifest")
                )
                continue
            max_ids, n_declared = (
                manifests[export_id][0] | manifests[export_id][1],
                manifests[export_id][3 + split_index],
            )
            n_out_of_range = sum(
                any(
                    not 0 <= value_id <= max_ids.get(name, 0)
                    for name, ids in id_lists.items()
                    for value_id in ids
                )
                for id_lists in split_records
            )
            status = (
                "count_differs"
                if len(split_records) != n_declared
                else "id_out_of_range" if n_out_of_range else "ok"
            )
            rows.append(
                (
                    export_id,
                    split,
                    len(split_records),
                    n_declared,
                    n_out_of_range,
                    status,
                )
            )
    return rows


@pytest.mark.parametrize("beyond_limit", [False, True])
def test_manifest_check(spark, tables, request, beyond_limit):
    if beyond_limit:
        request.getfixturevalue("low_broadcast_limit")
    assert_rows_equal(
        records.manifest_check(spark, tables), _expected_export_checks(tables)
    )


@pytest.mark.parametrize("beyond_limit", [False, True])
def test_decode_records(spark, tables, request, beyond_limit):
    if beyond_limit:
        request.getfixturevalue("low_broadcast_limit")
    raw_values = {
        (row["feature"], row["value_id"]): row["raw_value"]
        for row in read_table_rows(tables, "stored_vocabulary")
    }
    expected = [
        (
            record["file_path"],
            record["record_no"],
            name,
            position,
            value_id,
            raw_values.get((name, value_id)),
        )
        for record in plain.read_valid_records(tables, STANDARD_SPEC)
        for name, ids in plain.id_lists(record, STANDARD_SPEC).items()
        for position, value_id in enumerate(ids)
        if value_id != 0
    ]
    assert_rows_equal(records.decode_records(spark, tables), expected)


def test_embedding_tables_have_the_declared_sizes(spark, tables):
    saved_weights = {
        (r["feature"], r["value_id"]): [r["weight"], *r["vec"]]
        for r in read_table_rows(tables, "embedding_weights")
    }
    expected = [
        (
            name,
            value_id,
            (name, value_id) in saved_weights,
            *saved_weights.get((name, value_id), [0.0] * 5),
        )
        for name, max_id in plain.declared_max_ids(
            tables, STANDARD_SPEC.in_model
        ).items()
        for value_id in range(max_id + 1)
    ]
    assert_rows_equal(records.size_embedding_tables(spark, tables), expected)
