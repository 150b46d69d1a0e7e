"""Tests for row numbering, batching, shuffling and holdout splits on skewed tables with many partitions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from clickmill.features import FeatureSpec
from clickmill.operators import batching, sampling
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ranking import with_position
from clickmill.queries import datasets, logs_sql
from clickmill.sources.literal import literal_table
from tests.support.compare import assert_rows_equal, run_sql, read_table_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_positions_are_contiguous_and_large_group_spans_partitions(spark):
    skewed_key_expr = (
        "CASE WHEN id % 10 < 8 THEN 'large' WHEN id % 10 = 8 THEN 'small' END AS g"
    )
    df = spark.range(3000).selectExpr(skewed_key_expr, "string(id) AS v")
    groups = defaultdict(list)
    for group, value in df.collect():
        groups[group].append(value)
    numbered_df = with_position(df, ["g"], ["v"])
    expected = [
        (g, v, i, len(values))
        for g, values in groups.items()
        for i, v in enumerate(sorted(values))
    ]
    assert_rows_equal(numbered_df, expected)
    assert (
        numbered_df.where("g = 'large'").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.usefixtures("low_broadcast_limit")
def test_lookup_join_spreads_hot_keys_across_tasks(spark):
    skewed_key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN -1 WHEN 2 THEN id END AS k"
    df = spark.range(30_000, numPartitions=8).selectExpr("id", skewed_key_expr)
    lookup_df = spark.range(0, 20_000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = lookup_join(df, lookup_df, ["k"])
    value_by_key = dict(lookup_df.collect())
    assert_rows_equal(
        joined_df.select("id", "v"),
        [(row.id, value_by_key.get(row.k)) for row in df.collect()],
    )
    rows_per_task = Counter(
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 4000


@pytest.mark.parametrize("steps", [None, 11])
def test_epochs_cycle_through_each_workers_batches(spark, steps):
    files = {
        ("train", "feed-2"): 23,
        ("train", "feed-10"): 40,
        ("train", "é"): 1,
        ("valid", "a"): 7,
    }
    rows = [(split, name, -i) for (split, name), n in files.items() for i in range(n)]
    samples = literal_table(
        spark, rows, "split string, source_file string, line_id bigint"
    )
    assigned_df = batching.assign_batches_to_workers(
        batching.with_file_batches(samples, size=5), workers=3
    )

    expected = []
    for split in ("train", "valid"):
        sizes = [
            min(5, n - start)
            for (file_split, _), n in sorted(files.items())
            if file_split == split
            for start in range(0, n, 5)
        ]
        n_steps = steps or max(sum(sizes) // 5 + 1, 3) // 3
        for worker in range(min(3, len(sizes))):
            batches = list(enumerate(sizes))[worker::3]
            for epoch, step in np.ndindex(4, n_steps):
                batch_offset = step + (epoch * n_steps if split == "train" else 0)
                expected.append(
                    (split, epoch, worker, step, *batches[batch_offset % len(batches)])
                )
    assert_rows_equal(
        batching.epoch_schedule(
            assigned_df, workers=3, epochs=4, batch_size=5, steps=steps
        ),
        expected,
    )


def test_padding_length_is_per_batch_and_feature(spark):
    rows = [(0, [1, 2, 3], [4]), (0, [5], []), (1, [6], [7])]
    wide_df = literal_table(
        spark, rows, "batch int, f1 array<bigint>, f2 array<bigint>"
    )
    padded_df = batching.pad_to_batch(
        wide_df, FeatureSpec.of(multi={1: 2, 2: 1}), ["batch"]
    )
    assert_rows_equal(
        padded_df, [(0, [1, 2, 3], [4]), (0, [5, 0, 0], [0]), (1, [6, 0], [7])]
    )


def get_validation_ids(df, **options) -> set[int]:
    return {row.id for row in sampling.hold_out(df, "id", **options).valid.collect()}


@pytest.mark.parametrize(
    ("n", "share", "n_valid"),
    [(0, 0.33, 0), (1, 0.33, 1), (100, 0.07, 7), (50, 0, 0), (50, 1, 50)],
)
def test_holdout_has_exact_size(spark, n, share, n_valid):
    assert len(get_validation_ids(spark.range(n), share=share)) == n_valid


def test_holdout_depends_only_on_keys_and_seed(spark, monkeypatch):
    validation_ids = get_validation_ids(spark.range(20_000))
    assert (
        len(validation_ids) == 6600
        and abs(sum(key < 10_000 for key in validation_ids) - 3300) < 200
    )
    assert get_validation_ids(spark.range(20_000), seed=1) != validation_ids
    monkeypatch.setattr(sampling, "_SORTABLE_ROWS", 0)
    assert (
        get_validation_ids(spark.range(19_999, -1, -1).repartition(3)) == validation_ids
    )


def test_points_are_validated_scaled_and_split(spark, tables):
    expected = [
        (point["point_id"], [2 * x for x in point["features"]], int(point["label"]))
        for point in read_table_rows(tables, "labelled_points")
        if point["label"] in (0, 1)
        and [x is not None and math.isfinite(x) for x in point["features"] or []]
        == [True, True]
    ]
    splits_df = datasets.train_valid_split(spark, tables)
    assert_rows_equal(splits_df.drop("split"), expected)
    assert Counter(row.split for row in splits_df.collect())["valid"] == -(
        -33 * len(expected) // 100
    )


def test_each_epoch_reshuffles_all_train_samples(spark, larger_tables):
    counts = run_sql(larger_tables, logs_sql.SPLIT_COUNTS).to_pylist()
    (n,) = (row["n_samples"] for row in counts if row["split"] == "train")
    positions = (
        datasets.shuffle_rows(spark, larger_tables)
        .orderBy("epoch", "line_id")
        .toArrow()
    )
    permutations = positions["position"].to_numpy().reshape(5, n)
    assert (np.sort(permutations) == np.arange(n)).all()
    assert np.abs(
        np.corrcoef([np.arange(n), *permutations]) - np.eye(6)
    ).max() < 4 / math.sqrt(n)
