"""Reading, validating and rewriting TFRecord files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, md5

from clickmill.functions import tokens as T
from clickmill.operators.columns import other_columns
from clickmill.operators.embeddings import densify_weights, key_by_id
from clickmill.operators.encoding import decode
from clickmill.operators.export_checks import check_exports
from clickmill.operators.vocabulary import get_max_ids
from clickmill.operators.wide import pack_singles, split_label
from clickmill.plans import conversions
from clickmill.plans.training_set import TrainingSet
from clickmill.queries.inputs import record_files
from clickmill.scratch import scratch_path
from clickmill.sources import manifest, tfrecord
from clickmill.sources.tables import read_spec, read_table, replace_table


def table_to_tfrecord(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged predictions as TFRecords and read them back using their column types."""
    predictions = read_table(spark, data_dir, "eval_predictions")
    output_dir = scratch_path(spark, "predictions")
    conversions.table_to_tfrecord(
        predictions, f"{output_dir}/records", f"{output_dir}/quarantine"
    )
    types = tfrecord.type_names(predictions.schema) | {"score": "float64"}
    return tfrecord.read_tfrecords(
        spark, f"{output_dir}/records", types, require_scalars=False
    ).select(*types)


def tfrecord_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of each exported TFRecord file and report where any corruption starts."""
    return tfrecord.check_files(record_files(spark, data_dir, "file_path", "export_id"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write intact but invalid payloads to a quarantine table and return the rejection reason for each."""
    invalid = tfrecord.unfit_records(
        record_files(spark, data_dir, "file_path"),
        read_spec(spark, data_dir).record_types,
    )
    return replace_table(invalid, scratch_path(spark, "quarantine")).drop("payload")


def tfrecord_reshard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all exports as evenly sized shards and count the output records per distinct payload."""
    output_dir = scratch_path(spark, "shards")
    conversions.reshard(record_files(spark, data_dir, "file_path", "split"), output_dir)
    payloads = tfrecord.read_payloads(TrainingSet.under(output_dir).files(spark))
    digest = md5("payload").alias("payload_md5")
    size = length("payload").cast("bigint").alias("payload_bytes")
    return payloads.groupBy("split", digest, size).agg(count("*").alias("n_records"))


def select_features(
    spark: SparkSession, data_dir: str, with_label: bool = True
) -> DataFrame:
    """Select the model's features from each exported record, followed by the label if ``with_label`` is set."""
    spec = read_spec(spark, data_dir).in_model
    records = tfrecord.read_examples(
        record_files(spark, data_dir, "file_path", "split"), spec.record_types
    )
    selected = records.select("file_path", "record_no", "split", "label", *spec.names)
    return split_label(pack_singles(selected, spec), keep=with_label)


def rejected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each ``integer,text`` line that cannot be converted to a record."""
    pairs = conversions.parse_pairs(
        read_table(spark, data_dir, "text_lines").where(col("folder") == "pairs")
    )
    return pairs.where("reason IS NOT NULL").select("line_id", "source_file", "reason")


def _read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.parse_manifests(
        manifest.manifest_files(read_table(spark, data_dir, "export_files"))
    )


def rejected_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export manifests that a trainer would fail to read."""
    return (
        _read_manifests(spark, data_dir)
        .where("NOT is_readable")
        .select("file_path", "export_id")
    )


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's records against its manifest."""
    return check_exports(
        read_table(spark, data_dir, "export_files"), read_spec(spark, data_dir)
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ids in the exported records to their raw values."""
    spec = read_spec(spark, data_dir)
    records = tfrecord.read_examples(
        record_files(spark, data_dir, "file_path"), spec.record_types
    )
    return decode(
        records.drop("label"), read_table(spark, data_dir, "stored_vocabulary"), spec
    )


def size_embedding_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense embedding tables sized from the manifests and populated with the saved weights."""
    spec = read_spec(spark, data_dir).in_model
    max_ids = get_max_ids(
        manifest.manifest_entries(_read_manifests(spark, data_dir)), spec, "max_id"
    )
    weights = read_table(spark, data_dir, "embedding_weights").where(
        col("value_id").between(0, max(max_ids.values()))
    )
    tables = densify_weights(key_by_id(weights, spec), spec, max_ids)
    token = col("token")
    feature = T.slot_to_feature(T.slot_of(token)).alias("feature")
    value_id = T.unpack_value(token).alias("value_id")
    return tables.select(feature, value_id, *other_columns(tables, "token"))
