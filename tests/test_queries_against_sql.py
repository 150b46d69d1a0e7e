"""Every query with a SQL equivalent returns the same rows and column types as its reference SQL."""

import pytest

from clickmill.queries import (
    datasets,
    datasets_sql,
    logs,
    logs_sql,
    records,
    records_sql,
    runs,
    runs_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    vocabularies,
    vocabularies_sql,
)
from tests.support.compare import assert_matches_sql

CASES = [
    (logs.parse_samples, logs_sql.PARSED_SAMPLES),
    (logs.rejected_lines, logs_sql.REJECTED_LINES),
    (logs.unpack_tokens, logs_sql.UNPACKED_TOKENS),
    (logs.filter_slots, logs_sql.SLOT_USAGE),
    (logs.explode_values, logs_sql.LIST_ELEMENTS),
    (logs.sql_project, logs_sql.SMALL_GROUP),
    (logs.split_counts, logs_sql.SPLIT_COUNTS),
    (logs.predicate_rate, logs_sql.FILE_CLICK_RATES),
    (logs.preview_samples, logs_sql.FIRST_SAMPLES),
    (logs.list_length_report, logs_sql.LIST_LENGTH_REPORT),
    (logs.list_length_percentiles, logs_sql.LIST_LENGTH_PERCENTILES),
    (vocabularies.distinct_values, vocabularies_sql.VALUE_COUNTS),
    (vocabularies.vocab_sizes, vocabularies_sql.STORED_SIZES),
    (vocabularies.vocab_single, vocabularies_sql.SINGLE_VOCABULARY),
    (vocabularies.vocab_multi, vocabularies_sql.MULTI_VOCABULARY),
    (vocabularies.vocab_store, vocabularies_sql.STORED_BY_KIND),
    (vocabularies.vocab_coverage, vocabularies_sql.COVERAGE),
    (vocabularies.vocab_extend, vocabularies_sql.EXTENDED_VOCABULARY),
    (vocabularies.manifest_write, vocabularies_sql.MANIFEST),
    (vocabularies.encode_single, vocabularies_sql.ENCODED_SINGLES),
    (vocabularies.encode_multi, vocabularies_sql.ENCODED_LISTS),
    (vocabularies.assemble_features, vocabularies_sql.SPARSE_VECTORS),
    (records.table_to_tfrecord, records_sql.STORABLE_PREDICTIONS),
    (records.rejected_pairs, records_sql.REJECTED_PAIRS),
    (datasets.scale_images, datasets_sql.SCALED_IMAGES),
    (datasets.batch_per_file, datasets_sql.FILE_BATCHES),
    (datasets.global_batches, datasets_sql.GLOBAL_BATCHES),
    (datasets.pad_to_batch, datasets_sql.PADDED_BATCHES),
    (datasets.shard_batches, datasets_sql.WORKER_SHARDS),
    (datasets.epoch_batches, datasets_sql.EPOCH_SCHEDULE),
    (scores.embedding_lookup, scores_sql.SINGLE_EMBEDDINGS),
    (scores.pool_embeddings, scores_sql.POOLED_EMBEDDINGS),
    (scores.score_fm, scores_sql.FM_SCORES),
    (scores.evaluate_point_models, scores_sql.POINT_MODEL_QUALITY),
    (scores.model_store, scores_sql.LATEST_TENSORS),
    (scores.answer_requests, scores_sql.SCORED_INSTANCES),
    (scores.rejected_requests, scores_sql.REJECTED_REQUESTS),
    (runs.auc_thresholded, runs_sql.THRESHOLDED_AUC),
    (runs.auc_exact, runs_sql.EXACT_AUC),
    (runs.roc_curve, runs_sql.ROC_POINTS),
    (runs.log_loss, runs_sql.LOG_LOSS),
    (runs.huber_loss, runs_sql.HUBER_LOSS),
    (runs.multiclass_metrics, runs_sql.MULTICLASS_METRICS),
    (runs.metric_average, runs_sql.SHARD_AVERAGES),
    (runs.best_epoch, runs_sql.BEST_EPOCHS),
    (runs.best_trial, runs_sql.BEST_TRIALS),
    (streams.stream_encode_logs, streams_sql.ENCODED_SAMPLES),
    (streams.stream_click_rate, streams_sql.HOURLY_CLICK_RATES),
    (streams.stream_answer_requests, streams_sql.RESPONSES),
    (streams.stream_validation_metrics, runs_sql.RUN_METRICS),
]

LOOKUPS = [
    vocabularies.vocab_coverage,
    vocabularies.encode_single,
    vocabularies.encode_multi,
    scores.embedding_lookup,
    scores.pool_embeddings,
    scores.score_fm,
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query", LOOKUPS)
@pytest.mark.usefixtures("low_broadcast_limit")
def test_lookup_above_broadcast_limit_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, dict(CASES)[query])
