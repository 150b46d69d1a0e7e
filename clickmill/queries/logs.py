"""Parsing and inspecting the raw click logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import log_reports, parsing
from clickmill.operators.ranking import top_n_rows
from clickmill.operators.wide import (
    explode_features,
    pack_singles,
    select_with_sql,
    widen_raw,
)
from clickmill.queries.inputs import valid_log_lines, samples
from clickmill.scratch import scratch_path
from clickmill.sources.tables import read_spec, read_table, replace_table

# The small feature group: 14 single-valued and 11 multi-valued features.
SMALL_GROUP = """
    SELECT line_id, label,
           f1, f2, f3, f8, f10, f12, f13, f68, f69, f77, f151, f152, f163, f166,
           f65, f66, f67, f71, f72, f73, f74, f75, f76, f158, f159
    FROM {samples}
"""


def parse_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sample into its label and raw feature values."""
    spec = read_spec(spark, data_dir)
    return pack_singles(
        widen_raw(samples(spark, data_dir, "line_id", "split"), spec), spec
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to a quarantine table and return the rejection reason for each."""
    malformed = parsing.get_malformed_lines(read_table(spark, data_dir, "sample_logs"))
    return replace_table(malformed, scratch_path(spark, "quarantine")).drop(
        "logged_at", "line"
    )


def unpack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each token into its slot and value."""
    return parsing.unpack_tokens(samples(spark, data_dir, "line_id").drop("label"))


def filter_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens per slot that the feature spec retains."""
    return log_reports.slot_usage(samples(spark, data_dir), read_spec(spark, data_dir))


def explode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-valued features into one row per element."""
    multi_spec = read_spec(spark, data_dir).multis
    wide = widen_raw(samples(spark, data_dir, "line_id").drop("label"), multi_spec)
    return explode_features(wide, multi_spec, "raw_value")


def sql_project(
    spark: SparkSession, data_dir: str, query: str = SMALL_GROUP
) -> DataFrame:
    """Run a SQL query on the parsed samples. Features the query does not reference are not computed."""
    wide = widen_raw(
        samples(spark, data_dir, "line_id", "split"), read_spec(spark, data_dir)
    )
    return select_with_sql(wide, query)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, lines and valid samples in each split."""
    return log_reports.count_by_split(read_table(spark, data_dir, "sample_logs"))


def predicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate of each log file."""
    return log_reports.click_rate(
        read_table(spark, data_dir, "sample_logs"), ["source_file"]
    ).drop("n_lines")


def preview_samples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` samples, tokenising only those rows."""
    spec = read_spec(spark, data_dir)
    first_lines = top_n_rows(
        valid_log_lines(spark, data_dir).select("line_id", "split", "line"),
        "line_id",
        n,
    )
    return pack_singles(widen_raw(parsing.parse_lines(first_lines), spec), spec)


def list_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each multi-valued feature's list lengths with its configured padded length."""
    return log_reports.list_length_report(
        samples(spark, data_dir), read_spec(spark, data_dir)
    )


def list_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of each multi-valued feature's list lengths."""
    return log_reports.list_length_percentiles(
        samples(spark, data_dir), read_spec(spark, data_dir)
    )
