"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickmill.features import STANDARD_SPEC
from clickmill.queries import inputs, runs_sql, streams, streams_sql, vocabularies_sql
from clickmill.queries.inputs_sql import CELLS
from clickmill.sources import tfrecord
from clickmill.sources.tables import read_table, stream_table
from clickmill.streaming.logs import HourlyClickRate, VocabularyUpdater
from clickmill.streaming.predictions import (
    RecordScorer,
    RequestScorer,
    ValidationMetrics,
)
from tests.support import plain_models, plain_records
from tests.support.compare import (
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    read_table_rows,
)

UNKNOWN_VALUES_SQL = f"""
WITH {CELLS}
SELECT feature, raw_value, min(logged_at) AS first_logged_at
FROM cells ANTI JOIN stored_vocabulary USING (feature, raw_value) WHERE raw_value <> '0' GROUP BY ALL"""


def delete_first_commit(job) -> None:
    """Simulate a crash after the first micro-batch is written but before it is committed to the checkpoint."""
    for name in ("0", ".0.crc"):
        Path(job.folder, "checkpoint", "commits", name).unlink(missing_ok=True)


@pytest.fixture
def run_in_two_portions(spark, tables, tmp_path):
    def run(job, table_name, *args, between_runs=lambda: None):
        table = pq.read_table(f"{tables}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        table = table.sort_by(table.column_names[0])
        input_dir.mkdir()
        for run_index in (0, 1):
            pq.write_table(table[run_index::2], input_dir / f"{run_index}.parquet")
            job.start(
                stream_table(spark, str(tmp_path), table_name), *args
            ).awaitTermination()
            if run_index == 0:
                between_runs()
                delete_first_commit(job)
        return job.read()

    return run


def assert_vocabulary_extended(new_entries_df, tables):
    assert_matches_sql(new_entries_df.drop("value_id"), tables, UNKNOWN_VALUES_SQL)
    new_ids_sql = f"SELECT feature, value_id FROM ({vocabularies_sql.EXTENDED_VOCABULARY}) WHERE is_new"
    assert_matches_sql(
        new_entries_df.select("feature", "value_id"), tables, new_ids_sql
    )


def test_vocabulary_updater_preserves_existing_ids(
    spark, tables, tmp_path, run_in_two_portions
):
    job = VocabularyUpdater(
        spark,
        f"{tmp_path}/job",
        read_table(spark, tables, "stored_vocabulary"),
        STANDARD_SPEC,
    )
    snapshot = set()
    added_df = run_in_two_portions(
        job,
        "sample_logs",
        between_runs=lambda: snapshot.update(as_tuples(job.vocabulary())),
    )
    assert_vocabulary_extended(added_df, tables)
    assert snapshot < set(as_tuples(job.vocabulary()))


def test_vocabulary_query(spark, tables):
    assert_vocabulary_extended(streams.stream_vocabulary(spark, tables), tables)


def test_hourly_click_rate(spark, tables, tmp_path, run_in_two_portions):
    click_rates_df = run_in_two_portions(
        HourlyClickRate(spark, f"{tmp_path}/job"), "sample_logs"
    )
    assert_matches_sql(click_rates_df, tables, streams_sql.HOURLY_CLICK_RATES)


def test_request_scorer_deduplicates_requests(
    spark, tables, tmp_path, run_in_two_portions
):
    models = inputs.point_models(spark, tables)
    responses_df = run_in_two_portions(
        RequestScorer(spark, f"{tmp_path}/job"), "predict_requests", models[max(models)]
    )
    assert_matches_sql(responses_df, tables, streams_sql.RESPONSES)
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "1").read_text()


def test_validation_metrics(spark, tables, tmp_path, run_in_two_portions):
    metrics_df = run_in_two_portions(
        ValidationMetrics(spark, f"{tmp_path}/job"), "eval_predictions"
    )
    assert_matches_sql(metrics_df, tables, runs_sql.RUN_METRICS)


def expected_scores(tables) -> list[tuple]:
    spec = STANDARD_SPEC.in_model
    scores = []
    for record in plain_records.read_valid_records(tables, spec):
        probability = plain_models.probability(
            tables, "deepfm", plain_records.id_lists(record, spec)
        )
        scores.append((record["file_path"], record["record_no"], probability))
    return scores


def test_record_scores_query(spark, tables):
    assert_rows_equal(
        streams.stream_score_records(spark, tables), expected_scores(tables)
    )


def test_watched_files_are_scored_exactly_once_regardless_of_age(
    spark, tables, tmp_path
):
    job = RecordScorer(spark, f"{tmp_path}/job")
    input_dir = tmp_path / "inbox"
    model = inputs.load_click_model(spark, tables, "deepfm")
    files = read_table_rows(tables, "export_files")
    paths = {}
    input_dir.mkdir()
    for run_index in (0, 1):
        for i, file in list(enumerate(files))[run_index::2]:
            paths[file["file_path"]] = (
                input_dir / f"{i}{Path(file['file_path']).suffix}"
            )
            paths[file["file_path"]].write_bytes(file["content"])
            if run_index == 1:
                os.utime(paths[file["file_path"]], (1, 1))
        job.start(tfrecord.watch_files(spark, str(input_dir)), model).awaitTermination()
        if run_index == 0:
            delete_first_commit(job)
    assert_rows_equal(
        job.read(),
        [(f"file:{paths[path]}", *rest) for path, *rest in expected_scores(tables)],
    )
