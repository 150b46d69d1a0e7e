"""Tests for physical plan properties that cannot be verified from query results on small tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickmill.queries import datasets, logs, runs, scores, vocabularies
from tests.support.compare import get_executed_plan, read_table_rows


@pytest.mark.parametrize(
    "query",
    [
        logs.parse_samples,
        logs.unpack_tokens,
        logs.filter_slots,
        logs.explode_values,
        logs.list_length_report,
        vocabularies.distinct_values,
        vocabularies.vocab_coverage,
        scores.embedding_lookup,
        scores.pool_embeddings,
    ],
)
def test_lines_are_tokenised_once_in_the_jvm(spark, tables, query):
    plan = get_executed_plan(query(spark, tables))
    assert plan.count("array_remove(split(") == 1
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.mark.parametrize(
    "query",
    [
        vocabularies.encode_single,
        vocabularies.encode_multi,
        vocabularies.assemble_features,
    ],
)
def test_encoding_with_small_vocabulary_runs_map_side(spark, tables, query):
    plan = get_executed_plan(query(spark, tables))
    assert plan.count("array_remove(split(") == plan.count("MapInArrow") == 1
    assert not any(
        node in plan
        for node in ("hashpartitioning", "posexplode", "Join", "SinglePartition")
    )


def test_padding_does_not_rescan_sample_logs(spark, tables):
    assert "sample_logs" not in get_executed_plan(datasets.pad_to_batch(spark, tables))


def test_scoring_with_small_weight_table_adds_no_shuffle(spark, tables):
    assert "hashpartitioning" not in get_executed_plan(
        scores.score_autoint(spark, tables)
    )


def test_holdout_adds_no_shuffle(spark, tables):
    assert "Exchange" not in get_executed_plan(
        datasets.train_valid_split(spark, tables)
    )


def test_sql_projection_prunes_features_and_pushes_down_filters(spark, tables):
    plan = get_executed_plan(
        logs.sql_project(
            spark, tables, "SELECT f1 FROM {samples} WHERE split = 'valid'"
        )
    )
    assert "f51" not in plan and "EqualTo(split,valid)" in plan


def test_metrics_prune_unused_columns(spark, tables):
    assert (
        "ReadSchema: struct<run_id:bigint,label:int,score:float>"
        in get_executed_plan(runs.auc_thresholded(spark, tables))
    )


@pytest.mark.usefixtures("low_broadcast_limit")
@pytest.mark.parametrize(
    "query",
    [vocabularies.encode_multi, vocabularies.vocab_coverage, scores.pool_embeddings],
)
def test_large_vocabulary_is_joined_without_writing_a_row_per_token(
    spark, tables, query
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    n_lines = len(read_table_rows(tables, "sample_logs"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert "SortMergeJoin" in get_executed_plan(query(spark, tables))
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= n_lines
