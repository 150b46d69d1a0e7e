"""End-to-end tests for running jobs through the CLI."""

import os

from clickmill.cli import main
from clickmill.operators.history import best_trials
from clickmill.sources.model_store import ModelStore
from tests.support.odd_rows import line


def run(base_dir, command: str) -> None:
    main(command.replace("~", str(base_dir)).split())


def test_train_points_then_answer_requests(spark, tables, tmp_path):
    trial_args = "--optimizer SGD --hidden-units 5 --batch-size 8"
    run(
        tmp_path, f"train-points {tables}/labelled_points.parquet ~/models {trial_args}"
    )
    run(
        tmp_path,
        f"answer-requests {tables}/predict_requests.parquet ~/models ~/responses ~/refused",
    )
    assert ModelStore(spark, f"{tmp_path}/models").load("points").tensors[
        "hidden_kernel"
    ].shape == (2, 5)
    assert spark.read.json(f"{tmp_path}/responses").columns == [
        "model_version",
        "predictions",
        "request_id",
    ]
    assert spark.read.parquet(f"{tmp_path}/refused").columns == [
        "request_id",
        "received_at",
        "body",
        "reason",
    ]


def test_train_images_saves_model(spark, tables, tmp_path):
    run(tmp_path, f"train-images {tables}/digit_images.parquet ~/checkpoints ~/models")
    assert ModelStore(spark, f"{tmp_path}/models").versions("digits") == [1]


def test_conversion_commands_write_output_files(spark, tmp_path):
    (tmp_path / "pairs").write_text("1,a\n2,b\n")
    run(tmp_path, "text-to-records ~/pairs ~/records ~/bad --strict")
    run(tmp_path, "copy-csv ~/pairs ~/copy --files 1")
    assert os.listdir(tmp_path / "records") == ["part-00000.tfrecords"]
    assert sorted(next((tmp_path / "copy").glob("*.csv")).read_text().split()) == [
        "1,a",
        "2,b",
    ]
