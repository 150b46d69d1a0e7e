"""Merged tables and streams do not slow down as micro-batches accumulate. All test data is synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.features import FeatureSpec
from clickmill.plans.merges import RunTable
from clickmill.sources.literal import literal_table
from clickmill.sources.tables import SCHEMAS, stream_table
from clickmill.sources.versions import (
    VersionedTable,
    get_versions_to_compact,
    get_covering_versions,
)
from clickmill.streaming.logs import HourlyClickRate, VocabularyUpdater
from clickmill.streaming.predictions import ValidationMetrics
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import line

MICRO_BATCH_IDS = range(21)


def timestamp_at_hour(hour):
    return datetime(2024, 3, 5, hour)


@pytest.fixture(autouse=True)
def few_folders_are_read(monkeypatch):
    def read_with_version_limit(table, versions, original_read=VersionedTable.read):
        assert len(versions) <= 6
        return original_read(table, versions)

    monkeypatch.setattr(VersionedTable, "read", read_with_version_limit)


def assert_low_write_amplification(table_dir):
    """Check the rows written per version, assuming each micro-batch inserts one key and updates one shared key."""
    row_counts = [
        ds.dataset(table_dir / str(batch_id + 1)).count_rows()
        for batch_id in MICRO_BATCH_IDS
    ]
    assert row_counts == [2, 2, 2, 5] * 3 + [2, 2, 2, 17] + [2, 2, 2, 5, 2]


def make_stream(spark, base_dir, table_name, make_batch_rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    (base_dir / f"{table_name}.parquet").mkdir()
    for batch_id in MICRO_BATCH_IDS:
        rows = [dict(zip(schema.names, row)) for row in make_batch_rows(batch_id)]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            base_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )
    return stream_table(spark, str(base_dir), table_name, files_per_portion=1)


def test_compaction_keeps_each_batch_exactly_once_and_bounds_version_count():
    batch_counts = {}
    for version in range(1, 4100):
        batch_counts[version] = 1 + sum(
            map(batch_counts.pop, get_versions_to_compact(version))
        )
        assert (
            get_covering_versions(version) == list(batch_counts)
            and sum(batch_counts.values()) == version
            and len(batch_counts) <= 18
        )


def test_run_table(spark, tmp_path):
    table = RunTable(spark, str(tmp_path))
    for batch_id in MICRO_BATCH_IDS:
        entry = (
            None,
            "m",
            timestamp_at_hour(0),
            None,
            0,
            "loss",
            float(batch_id),
            timestamp_at_hour(batch_id * 5 % 21),
        )
        table.merge(
            literal_table(
                spark,
                [(batch_id, run, *entry) for run in (batch_id, 99)],
                SCHEMAS["run_history"],
            )
        )
    assert_low_write_amplification(tmp_path)
    assert_rows_equal(
        table.read().select("run_id", "metric_value"),
        [*((run, float(run)) for run in MICRO_BATCH_IDS), (99, 4.0)],
    )


def test_vocabulary(spark, tmp_path):
    base_vocabulary = literal_table(
        spark, [("f1", "0", 0), ("f1", "5", 7)], SCHEMAS["stored_vocabulary"]
    )
    job = VocabularyUpdater(
        spark, str(tmp_path), base_vocabulary, FeatureSpec.of(single=[1], multi={})
    )
    for batch_id in MICRO_BATCH_IDS:
        lines = [
            (timestamp_at_hour(23 - batch_id), line(0, (1, value)))
            for value in (5, 1, 100 + batch_id)
        ]
        job.merge(literal_table(spark, lines, "logged_at timestamp_ntz, line string"))
    assert_low_write_amplification(tmp_path / "additions")
    new_entries = [
        ("f1", str(100 + batch_id), timestamp_at_hour(23 - batch_id), 9 + batch_id)
        for batch_id in MICRO_BATCH_IDS
    ]
    assert_rows_equal(job.read(), [("f1", "1", timestamp_at_hour(3), 8), *new_entries])


def test_click_rates(spark, tmp_path):
    def make_log_rows(batch_id):
        return [
            (batch_id, "train", "a", logged_at, "1|")
            for logged_at in (timestamp_at_hour(batch_id), None)
        ]

    job = HourlyClickRate(spark, str(tmp_path))
    job.start(
        make_stream(spark, tmp_path, "sample_logs", make_log_rows)
    ).awaitTermination()
    assert_low_write_amplification(tmp_path / "counts")
    assert_rows_equal(
        job.read().select("hour_start", "n_clicks"),
        [
            (None, 21),
            *((timestamp_at_hour(batch_id), 1) for batch_id in MICRO_BATCH_IDS),
        ],
    )


def test_validation_metrics(spark, tmp_path):
    def make_prediction_rows(batch_id):
        return [
            (batch_id, run, 0, batch_id % 2, 0.25 + batch_id % 2 / 2, None)
            for run in (batch_id, 99)
        ]

    job = ValidationMetrics(spark, str(tmp_path))
    job.start(
        make_stream(spark, tmp_path, "eval_predictions", make_prediction_rows)
    ).awaitTermination()
    assert_low_write_amplification(tmp_path / "metrics")
    assert_rows_equal(
        job.read().drop("log_loss"),
        [(99, 21, 1.0), *((run, 1, None) for run in MICRO_BATCH_IDS)],
    )
