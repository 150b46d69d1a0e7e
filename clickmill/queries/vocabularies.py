"""Queries that build, persist and apply vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill.operators import encoding, vocabulary
from clickmill.operators.wide import widen_ids
from clickmill.plans.merges import VocabularyTable
from clickmill.queries.inputs import samples
from clickmill.scratch import scratch_path
from clickmill.sources import manifest
from clickmill.sources.tables import read_spec, read_table
from clickmill.sources.vocabulary_store import load_vocabulary, save_vocabulary


def _read_stored_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_vocabulary")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct feature value in the logs."""
    return vocabulary.value_counts(samples(spark, data_dir), read_spec(spark, data_dir))


def vocab_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of single-valued features from the logs."""
    return vocabulary.build_vocabulary(
        samples(spark, data_dir), read_spec(spark, data_dir).singles
    )


def vocab_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of multi-valued features from the logs."""
    return vocabulary.build_vocabulary(
        samples(spark, data_dir), read_spec(spark, data_dir).multis
    )


def vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count and maximum ID of each feature in the stored vocabulary."""
    return vocabulary.vocabulary_sizes(
        _read_stored_vocabulary(spark, data_dir), read_spec(spark, data_dir)
    )


def vocab_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored vocabulary as two JSON stores and load both back."""
    vocab_dir = scratch_path(spark, "vocabulary")
    save_vocabulary(
        _read_stored_vocabulary(spark, data_dir), read_spec(spark, data_dir), vocab_dir
    )
    return load_vocabulary(spark, vocab_dir)


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values in the logs are missing from the stored vocabulary."""
    samples_df = samples(spark, data_dir, "line_id", "split")
    return vocabulary.coverage_report(
        samples_df, _read_stored_vocabulary(spark, data_dir), read_spec(spark, data_dir)
    )


def vocab_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge log values into a saved copy of the stored vocabulary and return it with new entries flagged."""
    vocab_table = VocabularyTable(spark, scratch_path(spark, "vocabulary"))
    vocab_table.start_from(_read_stored_vocabulary(spark, data_dir))
    existing_df = vocab_table.read_all()
    added_df = vocab_table.merge(samples(spark, data_dir), read_spec(spark, data_dir))
    return existing_df.withColumn("is_new", lit(False)).unionByName(
        added_df.withColumn("is_new", lit(True))
    )


def approx_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of each feature."""
    return vocabulary.estimate_sizes(
        samples(spark, data_dir), read_spec(spark, data_dir)
    )


def manifest_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest for the logs and read it back."""
    spec = read_spec(spark, data_dir)
    manifest_dir = scratch_path(spark, "manifest")
    max_ids, split_counts = vocabulary.count_values_and_samples(
        samples(spark, data_dir, "split"), spec
    )
    manifest.write_manifest(
        spark, f"{manifest_dir}/{manifest.FILE_NAME}", spec, max_ids, split_counts
    )
    entries_df = manifest.manifest_entries(manifest.read_manifests(spark, manifest_dir))
    return entries_df.select(
        "feature", "kind", "max_id", "maxlen", "train_rows", "valid_rows"
    )


def encode_single(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode each sample's single-valued features as stored vocabulary IDs."""
    spec = read_spec(spark, data_dir).singles
    return widen_ids(
        encoding.encode(
            samples(spark, data_dir, "line_id"),
            _read_stored_vocabulary(spark, data_dir),
            spec,
            strict,
        ),
        spec,
    )


def encode_multi(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Encode each sample's multi-valued features as stored vocabulary IDs, padded to their declared lengths."""
    spec = read_spec(spark, data_dir).multis
    samples_df = samples(spark, data_dir, "line_id").drop("label")
    return widen_ids(
        encoding.encode(
            samples_df, _read_stored_vocabulary(spark, data_dir), spec, strict
        ),
        spec,
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each sample's model features into one sparse vector."""
    spec = read_spec(spark, data_dir).in_model
    vocab_df = _read_stored_vocabulary(spark, data_dir)
    encoded_df = encoding.encode(samples(spark, data_dir, "line_id"), vocab_df, spec)
    return encoding.assemble_sparse_vector(
        encoded_df, spec, vocabulary.get_max_ids(vocab_df, spec)
    )
