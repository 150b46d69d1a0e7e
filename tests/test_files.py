"""Tests for writing and converting files. The malformed lines and credentials are synthetic test data."""

import math
import os
from datetime import date
from itertools import product

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, lit, spark_partition_id

from clickmill.plans import conversions
from clickmill.sources import tfrecord
from clickmill.sources.literal import literal_table
from clickmill.sources.storage import ObjectStoreConfig, Storage
from clickmill.sources.text import read_csv
from clickmill.sources.tfrecord import splitting, writer
from tests.support import plain_records as plain
from tests.support.compare import assert_rows_equal

PAIR_TYPES = {"c1": "int64", "c2": "string"}


def read_back(spark, directory, column_types, **options):
    return tfrecord.read_tfrecords(
        spark, str(directory), column_types, **options
    ).select(*column_types)


def count_frames_per_file(directory) -> list[int]:
    return [
        len(plain.read_frames(file.read_bytes())[0])
        for file in sorted(directory.iterdir())
    ]


def test_all_supported_types_round_trip(spark, tmp_path):
    schema = (
        "a string, b array<string>, c int, d array<int>, e bigint, "
        "f array<bigint>, g float, h array<float>, i double, j array<double>"
    )
    valid_row = (
        "é",
        ["", "x"],
        -(2**31),
        [2**31 - 1],
        -(2**63),
        [2**63 - 1, 0],
        math.inf,
        [math.nan],
        0.5,
        [-0.25],
    )
    null_element_row = (*valid_row[:-1], [1.0, None])
    df = literal_table(spark, [valid_row, (None,) * 10, null_element_row], schema)
    conversions.table_to_tfrecord(df, f"{tmp_path}/out", f"{tmp_path}/bad")

    column_types = tfrecord.type_names(df.schema)
    assert len(set(column_types.values())) == 10
    assert_rows_equal(
        read_back(spark, tmp_path / "out", column_types, require_scalars=False),
        [valid_row, (None, []) * 5],
    )
    assert_rows_equal(read_back(spark, tmp_path / "out", column_types), [valid_row])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/bad"), [null_element_row])
    with pytest.raises(PythonException, match="missing"):
        read_back(spark, tmp_path / "out", column_types, strict=True).collect()


def test_unsupported_types_are_rejected_before_writing(spark, tmp_path):
    df = literal_table(spark, [(1, date(2024, 3, 4))], ["n", "day"])
    with pytest.raises(TypeError, match="day:date"):
        conversions.table_to_tfrecord(df, f"{tmp_path}/out", f"{tmp_path}/bad")
    assert not os.listdir(tmp_path)


def test_existing_output_is_overwritten_only_when_requested(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (2, "d")]
    paths = (f"{tmp_path}/out", f"{tmp_path}/bad")
    conversions.table_to_tfrecord(literal_table(spark, rows, ["c1", "c2"]), *paths)
    new_df = literal_table(spark, [(9, "z")], ["c1", "c2"])
    with pytest.raises(AnalysisException, match="already exists"):
        conversions.table_to_tfrecord(new_df, *paths)
    assert_rows_equal(read_back(spark, paths[0], PAIR_TYPES), rows)
    conversions.table_to_tfrecord(new_df, *paths, replace=True)
    tfrecord.write_tfrecords(new_df, paths[0], mode="append")
    assert_rows_equal(read_back(spark, paths[0], PAIR_TYPES), [(9, "z")] * 2)


@pytest.mark.parametrize("n_rows", [0, 3, 1000])
def test_writes_requested_number_of_shards(spark, tmp_path, n_rows):
    tfrecord.write_tfrecords(
        spark.range(n_rows, numPartitions=2), f"file:{tmp_path}/a b", shards=5
    )
    assert sorted(os.listdir(tmp_path / "a b")) == [
        f"part-0000{shard}.tfrecords" for shard in range(5)
    ]
    counts = count_frames_per_file(tmp_path / "a b")
    assert sum(counts) == n_rows and max(counts) - min(counts) <= 2
    assert read_back(spark, tmp_path / "a b", {"id": "int64"}).count() == n_rows


def test_retried_write_task_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_frames = writer.frames

    def fail_on_first_attempt(payloads):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return original_frames(payloads)

    monkeypatch.setattr(writer, "frames", fail_on_first_attempt)
    tfrecord.write_tfrecords(spark.range(100), f"{tmp_path}/out", shards=3)
    assert len(os.listdir(tmp_path / "out")) == 3
    assert_rows_equal(
        read_back(spark, tmp_path / "out", {"id": "int64"}), [(n,) for n in range(100)]
    )


def test_reshard_balances_shards_and_reports_corrupt_files(spark, tmp_path):
    contents = {"a": plain.frame(b"x") * 97, "b": plain.frame(b"y") * 3 + b"cut"}
    rows = [(name, "train", content) for name, content in contents.items()]
    files_df = literal_table(spark, rows, ["file_path", "split", "content"])
    for n_shards in (7, 4):
        conversions.reshard(files_df, str(tmp_path), n_shards)
    assert all(abs(n - 25) <= 2 for n in count_frames_per_file(tmp_path / "train"))
    assert (
        sum(count_frames_per_file(tmp_path / "train")),
        count_frames_per_file(tmp_path / "valid"),
    ) == (100, [0] * 4)
    corrupt_df = spark.read.parquet(f"{tmp_path}/damaged")
    assert_rows_equal(
        corrupt_df.select("file_path", "record_no", "reason"), [("b", 3, "truncated")]
    )


def test_large_file_split_across_tasks_matches_sequential_read(spark, tmp_path):
    valid_content = b"".join(plain.frame(bytes(size % 70)) for size in range(100))
    contents = {
        "small": plain.frame(b"x"),
        "whole": valid_content,
        "aligned": plain.frame(bytes(84)) * 20,
        "long-frame": valid_content + plain.frame(bytes(3000)) + valid_content,
        "frames-in-a-payload": valid_content
        + plain.frame(valid_content)
        + valid_content,
        "cut": valid_content[:-1],
        **{
            f"flipped-{offset}": valid_content[:offset]
            + b"\xff"
            + valid_content[offset + 1 :]
            for offset in (0, 499, 500, 501, 1503, 2222)
        },
    }
    expected_rows, expected_statuses = [], []
    for name, content in contents.items():
        (tmp_path / f"{name}.tfrecords").write_bytes(content)
        payloads, status = plain.read_frames(content)
        frames = [(payload, None) for payload in payloads] + [(None, status)] * (
            status != "ok"
        )
        expected_rows += [
            (f"file:{tmp_path}/{name}.tfrecords", i, *frame)
            for i, frame in enumerate(frames)
        ]
        expected_statuses.append(
            (
                status,
                len(payloads),
                sum(len(payload) + 16 for payload in payloads),
                len(content),
            )
        )

    spark.conf.set(splitting.SPLIT_BYTES_SETTING, "500")
    files_df = tfrecord.list_files(spark, str(tmp_path))
    payloads_df = tfrecord.read_payloads(files_df)
    statuses_df = tfrecord.check_files(files_df)
    spark.conf.unset(splitting.SPLIT_BYTES_SETTING)
    assert_rows_equal(payloads_df, expected_rows)
    assert_rows_equal(statuses_df.drop("file_path"), expected_statuses)
    tasks_df = payloads_df.withColumn("task", spark_partition_id()).where(
        col("file_path").endswith("/whole.tfrecords")
    )
    assert tasks_df.select("task").distinct().count() > 5


def test_strict_read_fails_on_corrupt_file(spark, tmp_path):
    (tmp_path / "a.tfrecords").write_bytes(
        plain.frame(plain.encode_example({"id": [1]})) + b"cut"
    )
    (tmp_path / "a.tfrecords.tmp").write_bytes(
        plain.frame(plain.encode_example({"id": [2]}))
    )
    assert_rows_equal(read_back(spark, tmp_path, {"id": "int64"}), [(1,)])
    with pytest.raises(PythonException, match="truncated"):
        read_back(spark, tmp_path, {"id": "int64"}, strict=True).collect()


def test_text_to_tfrecord(spark, tmp_path):
    source = tmp_path / "pairs.txt"
    paths = (f"{tmp_path}/out", f"{tmp_path}/bad")
    for text in ("5,old", "1,2\n 3 ,\t04 \n1\n1,2,3\nx,2\n\n9,0"):
        source.write_text(text)
        conversions.text_to_tfrecord(spark, str(source), *paths)
    with pytest.raises(conversions.MalformedLineError):
        conversions.text_to_tfrecord(spark, str(source), *paths, strict=True)
    assert_rows_equal(
        read_back(spark, paths[0], PAIR_TYPES), [(1, "2"), (3, "04"), (9, "0")]
    )
    rejected = [
        ("1", "not_two_fields"),
        ("1,2,3", "not_two_fields"),
        ("x,2", "bad_integer"),
        ("", "blank"),
    ]
    assert_rows_equal(spark.read.parquet(paths[1]).select("line", "reason"), rejected)


def test_csv_copy(spark, tmp_path):
    source = tmp_path / "in.csv"
    target = tmp_path / "out"
    source.write_text('1, 2 ,"a,\\"b\\""\n,,\n' * 20)
    conversions.copy_csv(
        spark,
        str(source),
        str(target),
        n_columns=3,
        store=ObjectStoreConfig("http://store.invalid"),
    )
    assert [len(file.read_text().splitlines()) for file in target.glob("*.csv")] == [
        10
    ] * 4
    with pytest.raises(AnalysisException, match="already exists"):
        conversions.copy_csv(spark, str(source), str(target), n_columns=1)
    assert_rows_equal(
        read_csv(spark, str(target), 3),
        [("1", " 2 ", 'a,"b"'), (None, None, None)] * 20,
    )


def test_csv_with_malformed_quotes_keeps_one_row_per_line(spark, tmp_path):
    lines = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a,"\\', repeat=length)
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    conversions.copy_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", n_columns=3)
    source_rows = read_csv(spark, f"{tmp_path}/in.csv", 3).collect()
    assert len(source_rows) == len(lines)
    assert_rows_equal(read_csv(spark, f"{tmp_path}/out", 3), source_rows)


@pytest.mark.parametrize("n_columns", [1, 2])
def test_csv_copy_preserves_control_characters_and_byte_order_marks(
    spark, tmp_path, n_columns
):
    first_column_values = [
        "#",
        "\x01",
        "\x1a",
        "\x00",
        "\x85\u2028",
        "NULL",
        *(f"\ufeff{i}" for i in range(30)),
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join([*first_column_values, " \t\x0b", "", " ,\ufeff", ",x"])
    )
    conversions.copy_csv(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", n_columns, n_files=12
    )
    expected = [
        *((value, None) for value in first_column_values),
        (" ", "\ufeff"),
        (None, "x"),
    ]
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out"), [row[:n_columns] for row in expected]
    )


def test_reshard_rejects_output_path_containing_input(spark, tmp_path):
    tfrecord.write_tfrecords(spark.range(5), f"{tmp_path}/train/old", shards=1)
    files_df = tfrecord.list_files(spark, str(tmp_path)).withColumn(
        "split", lit("valid")
    )
    with pytest.raises(ValueError, match="must not hold"):
        conversions.reshard(files_df, str(tmp_path))
    assert count_frames_per_file(tmp_path / "train" / "old") == [5]


def test_check_files_reports_empty_and_hidden_files(spark, tmp_path):
    (tmp_path / "day 1" / "_old").mkdir(parents=True)
    for name, content in {"a": plain.frame(b""), "b": b"", "_old/_c": b"cut"}.items():
        (tmp_path / "day 1" / f"{name}.tfrecords").write_bytes(content)
    (tmp_path / "day 1" / "_SUCCESS").touch()
    statuses_df = tfrecord.check_files(
        tfrecord.list_every_file(spark, f"{tmp_path}/day*")
    )
    assert_rows_equal(
        statuses_df.select("status"), [("ok",), ("empty",), ("truncated",)]
    )


def test_object_store_config_maps_to_hadoop_options_and_redacts_credentials():
    config = ObjectStoreConfig(
        "http://store.invalid:9000", "made-up-id", "made-up-secret", region="nowhere-1"
    )
    assert config.hadoop_options() == {
        "fs.s3a.endpoint": "http://store.invalid:9000",
        "fs.s3a.endpoint.region": "nowhere-1",
        "fs.s3a.access.key": "made-up-id",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.path.style.access": "true",
    }
    assert "made-up" not in repr(config)


def test_storage_uses_per_bucket_spark_settings(spark):
    config = ObjectStoreConfig(
        "store.invalid",
        "made-up-id",
        "made-up-secret",
        False,
        "nowhere-1",
        "made-up-token",
        ssl=False,
    )
    overrides = {
        "endpoint.region": "elsewhere-2",
        "connection.ssl.enabled": "true",
        "secret.key": "made-up-other",
    }
    session = spark.newSession()
    for name, value in (
        config.hadoop_options()
        | {f"fs.s3a.bucket.a.b.{key}": overrides[key] for key in overrides}
    ).items():
        session.conf.set(name, value)
    storage = Storage.of(session)
    assert (
        "made-up" not in repr(storage)
        and ObjectStoreConfig.of_bucket(storage.s3_settings, "plain") == config
    )

    def resolve_path_and_options(uri):
        file_system, path = storage.resolve(uri)
        options = file_system.__reduce__()[1][0]
        return path, *(
            options[name]
            for name in ("region", "scheme", "secret_key", "session_token")
        )

    assert resolve_path_and_options("s3a://plain/a b") == (
        "plain/a b",
        "nowhere-1",
        "http",
        "made-up-secret",
        "made-up-token",
    )
    assert resolve_path_and_options("s3a://a.b/c") == (
        "a.b/c",
        "elsewhere-2",
        "https",
        "made-up-other",
        "made-up-token",
    )


def test_path_resolution_matches_spark():
    storage = Storage("hdfs://names:8020")
    assert storage.locate("/a//b/") == ("hdfs", "names:8020", "/a/b")
    assert storage.locate("s3a://bucket/a b") == ("s3a", "bucket", "/a b")
    assert (
        storage.locate("file:/a") == storage.locate("file:///a") == ("file", "", "/a")
    )
    assert storage.contains("/a", "hdfs://names:8020/a/b") and not storage.contains(
        "/a", "/ab"
    )
