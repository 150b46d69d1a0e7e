"""Jobs that convert data between file formats or layouts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, regexp_replace, size, when

from clickmill.features import SPLITS
from clickmill.functions.text import is_blank, strip, to_integer
from clickmill.operators.batching import (
    FILE_KEY,
    FILE_BATCH_KEY,
    assign_batches_to_workers,
    with_file_batches,
)
from clickmill.plans.training_set import SHARDS, MalformedLineError
from clickmill.runtime import run_concurrently
from clickmill.scratch import materialize, scratch_scope
from clickmill.sources import tfrecord
from clickmill.sources.storage import ObjectStoreConfig, Storage
from clickmill.sources.text import read_csv, read_lines, write_csv


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse ``integer,text`` lines into ``c1`` and ``c2``, setting ``reason`` for malformed lines."""
    line = col("line")
    fields = F.split(line, ",")
    reason = (
        when(is_blank(line), "blank")
        .when(size(fields) != 2, "not_two_fields")
        .when(col("c1").isNull(), "bad_integer")
    )
    parsed = lines.withColumns(
        {"c1": to_integer(strip(get(fields, 0))), "c2": strip(get(fields, 1))}
    )
    return parsed.withColumn("reason", reason)


def text_to_tfrecord(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    n_shards: int | None = None,
    strict: bool = False,
) -> None:
    """Convert files of ``integer,text`` lines to TFRecords with ``c1`` and ``c2``, overwriting existing output.

    Malformed lines go to the quarantine table; if ``strict``, they fail the job before anything is written.
    """
    Storage.of(spark).require_separate([target, quarantine], kept=[source])
    pairs = parse_pairs(read_lines(spark, source))
    valid = pairs.where("reason IS NULL").select("c1", "c2")
    malformed = pairs.where("reason IS NOT NULL").drop("c1", "c2")
    if strict and (first_error := malformed.first()):
        raise MalformedLineError(
            f"{first_error.reason} in {first_error.source_file}: {first_error.line!r}"
        )
    run_concurrently(
        spark,
        partial(tfrecord.write_tfrecords, valid, target, n_shards, mode="overwrite"),
        partial(malformed.write.mode("overwrite").parquet, quarantine),
    )


def table_to_tfrecord(
    df: DataFrame,
    target: str,
    quarantine: str,
    n_shards: int | None = None,
    replace: bool = False,
) -> None:
    """Write a flat table or a ``literal_table`` as TFRecords, quarantining rows with null array elements.

    Nothing is written if a column type is unsupported, or if the target exists and ``replace`` is false.
    """
    is_storable = tfrecord.is_storable(df)
    tfrecord.write_tfrecords(
        df.where(is_storable),
        target,
        n_shards,
        mode="overwrite" if replace else "error",
    )
    df.where(~is_storable).write.mode("overwrite" if replace else "append").parquet(
        quarantine
    )


def copy_csv(
    spark: SparkSession,
    source: str,
    target: str,
    n_columns: int | None = None,
    n_files: int = 4,
    store: ObjectStoreConfig | None = None,
) -> None:
    """Copy headerless CSV data into ``n_files`` files. Fails without writing if the target exists."""
    write_csv(read_csv(spark, source, n_columns, store), target, n_files, store)


def reshard(files: DataFrame, target: str, n_shards: int = SHARDS) -> None:
    """Rewrite TFRecord files as balanced shards in ``target/train`` and ``target/valid``, overwriting existing output.

    ``files`` lists each file's ``file_path`` and ``split``. Payloads are copied without being decoded.
    Corrupt files are reported in ``target/damaged`` with the failing frame and the reason. A target
    that would overwrite any input file is rejected.
    """
    spark = files.sparkSession
    if "content" not in files.columns:
        input_folders = (
            files.select(regexp_replace("file_path", "[^/]*$", "")).distinct().collect()
        )
        output_paths = [f"{target}/{name}" for name in (*SPLITS, "damaged")]
        Storage.of(spark).require_separate(
            output_paths, kept=[folder for (folder,) in input_folders]
        )
    with scratch_scope(spark, "reshard"):
        frames = materialize(tfrecord.read_payloads(files), "split")
        corrupt_frames = frames.where("reason IS NOT NULL").drop("payload")

        def write_split(split: str) -> None:
            split_frames = frames.where(
                col("reason").isNull() & (col("split") == split)
            )
            tfrecord.write_payloads(
                split_frames, f"{target}/{split}", n_shards, mode="overwrite"
            )

        write_error_report = partial(
            corrupt_frames.write.mode("overwrite").parquet, f"{target}/damaged"
        )
        run_concurrently(
            spark,
            write_error_report,
            *(partial(write_split, split) for split in SPLITS),
        )


def write_worker_shards(
    samples: DataFrame, target: str, n_workers: int, batch_size: int = 2048
) -> DataFrame:
    """Assign whole batches to workers round-robin and write the samples partitioned by split and worker.

    Returns the written table, including each sample's ``batch_index``. Only the sample keys are
    sorted to index the batches; the tokens are shuffled once, in the final join.
    """
    spark = samples.sparkSession
    with scratch_scope(spark, "samples"):
        parsed = materialize(samples)
        batched = with_file_batches(parsed.select(*FILE_KEY, "line_id"), batch_size)
        assignments = batched.join(
            assign_batches_to_workers(batched, n_workers), list(FILE_BATCH_KEY)
        )
        assigned_samples = parsed.join(
            assignments.select("line_id", "batch_index", "worker"), "line_id"
        )
        writer = assigned_samples.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("split", "worker").parquet(target)
    return spark.read.schema(assigned_samples.schema).parquet(target)
