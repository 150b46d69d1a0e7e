"""Tests for the training set job and the vocabulary, using synthetic log lines with hand-verifiable results."""

import json
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from clickmill.features import Feature, FeatureSpec
from clickmill.operators import parsing
from clickmill.operators.encoding import UnknownValueError, encode
from clickmill.operators.vocabulary import assign_value_ids
from clickmill.plans.merges import VocabularyTable
from clickmill.plans.training_set import (
    MalformedLineError,
    RawLogs,
    TrainingSet,
    audit_training_set,
    build_training_set,
)
from clickmill.queries import vocabularies, vocabularies_sql
from clickmill.sources import vocabulary_store
from clickmill.sources.literal import literal_table
from tests.support.compare import assert_rows_equal, get_executed_plan, run_sql
from tests.support.odd_rows import line
from tests.support.traffic import traffic

SPEC = FeatureSpec.of(single=[1, 14], multi={51: 3})
TRAIN_LINES = [
    line(1, (1, 9), (51, 7), (51, 30)),
    line(0, (1, 2), (1, 10), (200, 1)),
    line(-1, (51, 0), (51, 7), (51, 7)),
    "10 | | ignored",
]
VALID_LINES = [line(1, (1, 100), (51, 7), (51, 30), (51, 7), (51, 4)), "1 | abc"]
RECORDS = [
    ("train", 1, 3, 0, [3, 1, 0]),
    ("train", 0, 1, 0, [0, 0, 0]),
    ("train", 1, 0, 0, [0, 3, 3]),
    ("train", 0, 0, 0, [0, 0, 0]),
    ("valid", 1, 2, 0, [3, 1, 3, 2]),
]
SINGLE_ENTRIES = [
    ("f1", "0", 0),
    ("f1", "10", 1),
    ("f1", "100", 2),
    ("f1", "9", 3),
    ("f14", "0", 0),
]
MULTI_ENTRIES = [("f51", "0", 0), ("f51", "30", 1), ("f51", "4", 2), ("f51", "7", 3)]


@pytest.fixture
def logs(tmp_path) -> RawLogs:
    for split, lines in {"train": TRAIN_LINES, "valid": VALID_LINES}.items():
        (tmp_path / "raw" / split).mkdir(parents=True)
        (tmp_path / "raw" / split / "a.log").write_text("\n".join(lines))
    return RawLogs(f"{tmp_path}/raw/train", f"{tmp_path}/raw/valid")


def parse_sample_lines(spark, lines, strict=False):
    return parsing.parse_lines(
        literal_table(spark, enumerate(lines), "line_id bigint, line string"), strict
    )


@pytest.mark.usefixtures("low_broadcast_limit", "many_partitions")
def test_build_above_broadcast_limit_writes_same_records_and_cleans_up_intermediates(
    spark, tmp_path, logs
):
    output = TrainingSet.under(f"{tmp_path}/out")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    build_training_set(spark, logs, output, SPEC, train_shards=2, valid_shards=2)
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
    assert_rows_equal(output.records(spark, SPEC.record_types), RECORDS)


def test_quarantines_invalid_line_ids_and_keeps_duplicate_ids(spark, tmp_path):
    bad_id_lines = [f"x\t{line(1)}", line(1), f"{2**63}\t{line(1)}", "12"]
    (tmp_path / "logs").write_text(
        "\n".join(
            [f"7\t{line(1, (51, 1))}", "", f"7\t{line(1, (51, 2))}", *bad_id_lines]
        )
    )
    output = TrainingSet.under(f"{tmp_path}/out")
    build_training_set(
        spark, RawLogs(*[f"{tmp_path}/logs"] * 2, numbered=True), output, SPEC, 1, 1
    )
    records_df = output.records(spark, {"line_id": "int64", "f51": "int64List"}).where(
        "split = 'train'"
    )
    assert_rows_equal(records_df.drop("split"), [(7, [1, 0, 0]), (7, [2, 0, 0])])
    quarantine_df = spark.read.parquet(output.quarantine).where("split = 'train'")
    assert_rows_equal(
        quarantine_df.select("line", "reason"),
        [("", "blank"), *((text, "bad_id") for text in bad_id_lines)],
    )


def test_audit_summarizes_training_set_and_counts_unexpected_files(
    spark, tmp_path, logs
):
    output = TrainingSet.under(f"{tmp_path}/out")
    build_training_set(spark, logs, output, SPEC, train_shards=2, valid_shards=2)
    (tmp_path / "out" / "valid" / "_SUCCESS").touch()
    expected = [
        ("train", "f1", 4, 4, 4, 3, 4, 0),
        ("train", "f14", 4, 0, 4, 0, 1, 0),
        ("train", "f51", 4, 10, 4, 3, 4, 0),
        ("valid", "f1", 1, 2, 1, 3, 4, 1),
        ("valid", "f14", 1, 0, 1, 0, 1, 1),
        ("valid", "f51", 1, 9, 1, 3, 4, 1),
    ]
    assert_rows_equal(audit_training_set(spark, output, SPEC), expected)


def test_strict_build_fails_before_writing_output(spark, tmp_path, logs):
    with pytest.raises(MalformedLineError, match="abc"):
        build_training_set(
            spark, logs, TrainingSet.under(f"{tmp_path}/out"), SPEC, strict=True
        )
    assert not (tmp_path / "out").exists()


def test_build_refuses_to_overwrite_input(spark, tmp_path, logs):
    with pytest.raises(ValueError, match="must not hold"):
        build_training_set(spark, logs, TrainingSet.under(f"{tmp_path}/raw"), SPEC)
    assert os.listdir(logs.train) == ["a.log"]


def test_save_vocabulary_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "file").write_text("")
    vocabulary_df = literal_table(spark, SINGLE_ENTRIES, vocabulary_store.SCHEMA)
    with pytest.raises(Py4JJavaError):
        vocabulary_store.save_vocabulary(vocabulary_df, SPEC, f"{tmp_path}/file")


def test_strict_parsing_fails_on_malformed_line(spark):
    assert parse_sample_lines(spark, TRAIN_LINES, strict=True).count() == 4
    with pytest.raises(SparkRuntimeException, match="bad_token"):
        parse_sample_lines(spark, VALID_LINES, strict=True).count()


def test_strict_encoding_fails_only_when_unknown_value_is_used(spark):
    vocabulary_df = literal_table(
        spark, SINGLE_ENTRIES + MULTI_ENTRIES, vocabulary_store.SCHEMA
    )
    assert (
        encode(
            parse_sample_lines(spark, TRAIN_LINES), vocabulary_df, SPEC, strict=True
        ).count()
        == 4
    )
    with pytest.raises(UnknownValueError, match="value 9 of f51"):
        encode(
            parse_sample_lines(spark, [line(1, (51, 9))]),
            vocabulary_df,
            SPEC,
            strict=True,
        )


def test_merge_preserves_ids_is_idempotent_and_recovers_from_partial_write(
    spark, tmp_path
):
    table = VocabularyTable(spark, str(tmp_path))
    table.start_from(literal_table(spark, [("f1", "9", 40)], vocabulary_store.SCHEMA))
    literal_table(
        spark, [("f1", "half-written", 41)], vocabulary_store.SCHEMA
    ).write.parquet(table.path(2))
    assert_rows_equal(table.read_all(), [("f1", "9", 40)])

    new_entries = [("f1", "10", 41), ("f51", "30", 1), ("f51", "7", 2)]
    assert_rows_equal(
        table.merge(parse_sample_lines(spark, TRAIN_LINES), SPEC), new_entries
    )
    assert_rows_equal(table.merge(parse_sample_lines(spark, TRAIN_LINES), SPEC), [])
    assert_rows_equal(table.read_all(), [("f1", "9", 40), *new_entries])


def test_approx_vocab_sizes_are_within_tolerance(spark, larger_tables):
    exact = {
        row["feature"]: row["max_id"]
        for row in run_sql(larger_tables, vocabularies_sql.MANIFEST).to_pylist()
    }
    estimates = {
        row.feature: row.n_values
        for row in vocabularies.approx_vocab_sizes(spark, larger_tables).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize(
    "features",
    [
        [(512, "single")],
        [(1, "list")],
        [(1, "multi", 0)],
        [(1, "single"), (1, "multi")],
    ],
)
def test_rejects_invalid_feature_spec(features):
    with pytest.raises(ValueError):
        FeatureSpec(Feature(*feature) for feature in features)


@pytest.mark.usefixtures("low_broadcast_limit")
def test_encoding_with_large_vocabulary_does_not_rewrite_parsed_lines(spark, tmp_path):
    spec = FeatureSpec.of(single=[1])
    output = TrainingSet.under(f"{tmp_path}/set")
    # Synthetic logs with values 10 to 29, which map to IDs 1 to 20, and one malformed line per split.
    rows = [("train" if i % 3 else "valid", i % 10, 1 + i % 20) for i in range(600)]
    for split in ("train", "valid"):
        lines = [
            line(label, (1, 9 + value_id))
            for row_split, label, value_id in rows
            if row_split == split
        ]
        (tmp_path / split).mkdir()
        (tmp_path / split / "day.log").write_text("\n".join([*lines, "1|x"]))
    with traffic(spark) as io_metrics:
        build_training_set(
            spark, RawLogs(f"{tmp_path}/train", f"{tmp_path}/valid"), output, spec, 2, 2
        )
    assert_rows_equal(
        output.records(spark, spec.record_types).select("split", "label", "f1"), rows
    )
    assert io_metrics["written_rows"] < 1.5 * len(rows)


def write_raw_logs(base_dir, train_lines, valid_lines) -> RawLogs:
    for split, lines in {"train": train_lines, "valid": valid_lines}.items():
        (base_dir / split).mkdir()
        (base_dir / split / "day.log").write_text("\n".join(lines))
    return RawLogs(f"{base_dir}/train", f"{base_dir}/valid")


@pytest.mark.parametrize("n_values", [1, 1000])
def test_build_avoids_extra_scans_for_row_counts(spark, tmp_path, n_values):
    # Synthetic logs.
    lines = [line(1, (1, 1 + i % n_values)) for i in range(1000)]
    output = TrainingSet.under(f"{tmp_path}/set")
    with traffic(spark, reads=True) as io_metrics:
        build_training_set(
            spark,
            write_raw_logs(tmp_path, lines[:900], lines[900:]),
            output,
            SPEC,
            3,
            2,
        )
    manifest = json.loads(Path(output.manifest).read_text())
    assert manifest == [{"f1": n_values, "f14": 0}, {"f51": 0}, {"f51": 3}, 900, 100]
    assert io_metrics["read_rows"] < 4 * len(lines) + 5 * n_values + 50


@pytest.mark.parametrize("n_samples", [0, 3])
def test_manifest_counts_duplicates_excludes_malformed_lines_and_allows_empty_splits(
    spark, tmp_path, n_samples
):
    # Synthetic logs with two malformed lines and an empty split.
    logs = write_raw_logs(tmp_path, ["", "1|x", *[line(1, (1, 5))] * n_samples], [])
    output = TrainingSet.under(f"{tmp_path}/set")
    build_training_set(spark, logs, output, SPEC, 5, 2)
    assert json.loads(Path(output.manifest).read_text())[3:] == [n_samples, 0]


@pytest.mark.usefixtures("low_broadcast_limit")
def test_assign_value_ids_avoids_extra_shuffle_after_sort(spark):
    values_df = spark.range(100, 1000).selectExpr(
        "if(id < 900, 'f1', NULL) AS feature", "string(id) AS raw_value"
    )
    indexed_df = assign_value_ids(values_df, after={"f1": 7})
    assert "SortMergeJoin" not in get_executed_plan(indexed_df)
    assert_rows_equal(
        indexed_df,
        [
            ("f1", str(i), i - 92) if i < 900 else (None, str(i), None)
            for i in range(100, 1000)
        ],
    )


def test_single_and_multi_vocabulary_stores_skip_each_others_entries(spark, tmp_path):
    # Synthetic edge cases: a zero-padded feature name, a null value, a null feature and an unconfigured feature.
    edge_cases = [("f01", "5", 4), ("f51", None, 4), (None, "1", 1), ("f2", "1", 1)]
    for entries in (SINGLE_ENTRIES[:4], MULTI_ENTRIES, edge_cases):
        literal_table(spark, entries, vocabulary_store.SCHEMA).coalesce(
            1
        ).write.parquet(f"{tmp_path}/table", "append")
    vocabulary_df = spark.read.parquet(f"{tmp_path}/table")
    with traffic(spark, reads=True) as io_metrics:
        vocabulary_store.save_vocabulary(vocabulary_df, SPEC, f"{tmp_path}/stores")
    assert io_metrics["read_rows"] == vocabulary_df.count() + len(edge_cases)
    for kind, entries in {
        "single": [*SINGLE_ENTRIES[:4], edge_cases[0]],
        "multi": [*MULTI_ENTRIES, edge_cases[1]],
    }.items():
        assert_rows_equal(
            vocabulary_store.load_vocabulary(spark, f"{tmp_path}/stores", [kind]).drop(
                "kind"
            ),
            entries,
        )
