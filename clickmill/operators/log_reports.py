"""Profiling reports on raw logs, for validating a feature configuration before starting a large job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    transform,
    try_divide,
    when,
)

from clickmill.features import FeatureSpec
from clickmill.functions import tokens as T
from clickmill.functions.arrays import longs


def parse_labels(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with its ``label``, which is null for a malformed line."""
    line = col("line")
    return lines_df.withColumn(
        "label", when(T.is_valid_sample(line), T.extract_label(line))
    ).drop("line")


def predicate_rate(
    df: DataFrame, condition: Column, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute how often ``condition`` is true in each group.

    Returns ``n_rows``, ``n_tested`` (condition is not null), ``n_met`` and ``rate`` (``n_met / n_tested``).
    """
    counts_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count(condition).alias("n_tested"),
        count_if(condition).alias("n_met"),
    )
    return counts_df.withColumn("rate", try_divide("n_met", "n_tested"))


def click_rate(lines_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute ``n_lines``, ``n_samples``, ``n_clicks`` and ``click_rate`` for each group of lines."""
    column_mapping = {
        "n_rows": "n_lines",
        "n_tested": "n_samples",
        "n_met": "n_clicks",
        "rate": "click_rate",
    }
    return predicate_rate(
        parse_labels(lines_df), col("label") == 1, by
    ).withColumnsRenamed(column_mapping)


def count_by_split(lines_df: DataFrame) -> DataFrame:
    """Count the files, lines, samples and rejected lines in each ``split``."""
    file_counts_df = lines_df.groupBy("split", "source_file").agg(
        count("*").alias("n_lines"),
        count_if(T.is_valid_sample(col("line"))).alias("n_samples"),
    )
    totals_df = file_counts_df.groupBy("split").agg(
        count("*").alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_samples").alias("n_samples"),
    )
    return totals_df.withColumn("n_rejected", col("n_lines") - col("n_samples"))


def _length_histogram(samples_df: DataFrame, slots: Column) -> DataFrame:
    """Count samples (``n``) by token count (``length``) for each of ``slots``, which may reference ``_slots``."""
    sample_slots_df = samples_df.select(transform("tokens", T.slot_of).alias("_slots"))
    exploded_df = sample_slots_df.select(
        "_slots", explode(slots.cast("array<int>")).alias("slot")
    )
    length = expr("size(_slots) - size(array_remove(_slots, slot))")
    return exploded_df.groupBy("slot", length.alias("length")).agg(
        count("*").alias("n")
    )


def slot_usage(samples_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """For each observed slot, count its tokens, the samples containing it and the tokens the spec retains."""
    n_kept = (
        when(T.slot_in(spec.multis.slots), col("n_tokens"))
        .when(T.slot_in(spec.singles.slots), col("n_samples"))
        .otherwise(0)
    )
    return (
        _length_histogram(samples_df, array_distinct("_slots"))
        .groupBy("slot")
        .agg(
            F.sum(col("length") * col("n")).alias("n_tokens"),
            F.sum("n").alias("n_samples"),
        )
        .select(
            "slot",
            T.slot_in(spec.slots).alias("configured"),
            "n_tokens",
            "n_samples",
            n_kept.alias("n_kept"),
        )
    )


def _list_length_histogram(samples_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return each multi-valued feature's length histogram, or one row of nulls per feature for empty input."""
    histogram_df = _length_histogram(samples_df, longs(spec.multis.slots))
    return spec.multis.to_table(samples_df.sparkSession).join(
        histogram_df, "slot", "left"
    )


def list_length_report(samples_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count the empty, short, full and overlong lists, and the padding cells, for each multi-valued feature."""
    length, maxlen = col("length"), col("maxlen")

    def weighted_sum(value: Column) -> Column:
        return coalesce(F.sum(value.cast("int") * col("n")), lit(0))

    return (
        _list_length_histogram(samples_df, spec)
        .groupBy("feature", "maxlen")
        .agg(
            weighted_sum(length == 0).alias("n_absent"),
            weighted_sum((length > 0) & (length < maxlen)).alias("n_short"),
            weighted_sum(length == maxlen).alias("n_full"),
            weighted_sum(length > maxlen).alias("n_over"),
            coalesce(F.max(length), lit(0)).alias("longest"),
            weighted_sum(greatest(maxlen - length, lit(0))).alias("unfilled_cells"),
        )
    )


def list_length_percentiles(
    samples_df: DataFrame, spec: FeatureSpec, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute list length percentiles for each multi-valued feature, ignoring empty lists.

    Lengths are low-cardinality integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    window = Window.partitionBy("feature")
    n_nonempty = when(col("length") > 0, col("n")).otherwise(0)
    cumulative_df = _list_length_histogram(samples_df, spec).withColumns(
        {
            "n_up_to": F.sum(n_nonempty).over(window.orderBy("length")),
            "n_lists": F.sum(n_nonempty).over(window),
        }
    )
    reaches_percentile = (col("length") > 0) & (
        100 * col("n_up_to") >= col("percent") * col("n_lists")
    )
    return (
        cumulative_df.withColumn("percent", explode(lit(list(percentiles))))
        .groupBy("feature", "percent", "n_lists")
        .agg(F.min(when(reaches_percentile, col("length"))).alias("list_length"))
    )
