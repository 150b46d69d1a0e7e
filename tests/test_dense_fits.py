"""Tests for training the point and image classifiers."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, median
from clickmill.operators.history import best_epochs, best_trials
from clickmill.plans import image_classifier, point_classifier
from clickmill.queries.inputs import create_point_model_store
from clickmill.sources.model_store import ModelStore
from clickmill.sources.tables import read_table
from clickmill.training.dense import BatchingConfig
from tests.support.compare import as_tuples, assert_rows_equal


@pytest.mark.parametrize("n_rows", [1, 65, 1000, 100_001])
@pytest.mark.parametrize(
    "batching",
    [
        BatchingConfig(256, 66, may_shrink=True),
        BatchingConfig(64, 70, may_shrink=False),
    ],
)
def test_batches_cover_all_rows_and_meet_min_steps(n_rows, batching):
    batches = batching.batches(np.arange(n_rows))
    assert len(np.unique(batches)) == n_rows
    assert (
        len(batches) >= batching.least_steps and batches.shape[1] <= batching.batch_size
    )


def test_initial_weights_use_data_from_all_waves(spark, tables, tmp_path, monkeypatch):
    def spy_start(trial, centre, seed, original_start=point_classifier.Trial.start):
        centres.append(centre)
        return original_start(trial, centre, seed)

    centres = []
    monkeypatch.setattr(point_classifier, "_BLOCK_ROWS", 20)
    monkeypatch.setattr(point_classifier.Trial, "start", spy_start)
    with point_classifier.Study(
        read_table(spark, tables, "labelled_points"), str(tmp_path)
    ) as study:
        list(study.run([point_classifier.Trial()], epochs=0))
        medians_df = study._train.rows.groupBy("wave", "block").agg(
            median(col("features")[0]).alias("median")
        )
        assert study._train.layout.waves > 1 and centres[0][0] == pytest.approx(
            medians_df.agg(avg("median")).first()[0]
        )


def test_gradient_descent_uses_every_core(spark, data_root, monkeypatch):
    def fake_descend(wave, gradients, tensors, steps, lr):
        worker_counts.append(wave.workers)
        return tensors

    points_df = read_table(spark, f"{data_root}/sf0.1", "labelled_points")
    worker_counts = []
    monkeypatch.setattr(point_classifier, "descend", fake_descend)
    point_classifier.continue_training(
        points_df, create_point_model_store(spark, f"{data_root}/sf0.1"), version=1
    )
    assert worker_counts == [spark.sparkContext.defaultParallelism]


def test_resumed_image_training_matches_uninterrupted_run(spark, tables, tmp_path):
    def fit(run_name, **options):
        images_df = read_table(spark, tables, "digit_images")
        run_dir = f"{tmp_path}/{run_name}"
        return image_classifier.train(
            images_df, f"{run_dir}/checkpoints", run_dir, epochs=4, **options
        )

    def interrupt_training(epoch):
        if epoch == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        fit("broken", on_epoch=interrupt_training)
    assert (tmp_path / "broken" / "checkpoints" / "2").exists()
    resumed_df = fit("broken")
    uninterrupted_df = fit("unbroken")
    assert_rows_equal(
        resumed_df.select("epoch", "attempt", "lr"),
        [(0, 1, 1e-3), (1, 1, 1e-3), (2, 2, 1e-3), (3, 2, 1e-4)],
    )
    assert_rows_equal(
        resumed_df.drop("attempt"), as_tuples(uninterrupted_df.drop("attempt"))
    )
    assert_rows_equal(fit("broken"), as_tuples(resumed_df))
    assert ModelStore(spark, f"{tmp_path}/broken").versions(
        image_classifier.IMAGE_MODEL
    ) == [1]
