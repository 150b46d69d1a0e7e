"""Schemas and I/O for the project's Parquet tables, each stored as ``NAME.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.features import FeatureSpec

SCHEMAS = {
    "sample_logs": "line_id bigint, split string, source_file string, logged_at timestamp_ntz, line string",
    "feature_slots": "feature string, slot bigint, kind string, maxlen int, in_model boolean",
    "export_files": "file_path string, export_id bigint, split string, written_at timestamp_ntz, content binary",
    "stored_vocabulary": "feature string, raw_value string, value_id bigint",
    "embedding_weights": "feature string, value_id bigint, weight float, vec array<float>",
    "dense_weights": "model_name string, model_version int, tensor_name string, shape array<int>, cells array<float>",
    "labelled_points": "point_id bigint, features array<float>, label float",
    "digit_images": "image_id bigint, split string, pixels array<smallint>, label int",
    "predict_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "text_lines": "line_id bigint, folder string, source_file string, line string",
    "run_history": (
        "entry_id bigint, run_id bigint, study_id bigint, model_name string, started_at timestamp_ntz, "
        "settings string, epoch int, metric string, metric_value double, logged_at timestamp_ntz"
    ),
    "eval_predictions": (
        "prediction_id bigint, run_id bigint, shard int, label int, score float, class_probs array<float>"
    ),
}


def stream_options(files_per_portion: int) -> dict[str, str]:
    """Return file stream options. Spark's default ``maxFileAge`` would skip files with timestamps over a week old."""
    return {"maxFilesPerTrigger": str(files_per_portion), "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_portion: int = 1024
) -> DataFrame:
    """Read a table as a stream, with at most ``files_per_portion`` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **stream_options(files_per_portion)
    )
    # File streams require a directory or glob. The braces make the path a glob, so single-file tables also work.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_spec(spark: SparkSession, data_dir: str) -> FeatureSpec:
    return FeatureSpec.from_table(read_table(spark, data_dir, "feature_slots"))


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
