"""Parse log lines into samples.

A sample is a row with a ``label`` and one array of packed ``tokens``. This compact format is used
for shuffling, storage and encoding; ``operators.wide`` converts it to one column per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    format_string,
    posexplode_outer,
    raise_error,
    reverse,
    transform,
    when,
)

from clickmill.features import FeatureSpec
from clickmill.functions import tokens as T
from clickmill.functions.text import is_blank
from clickmill.operators.columns import other_columns
from clickmill.scratch import materialize


def parse_lines(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``line`` with ``label`` and ``tokens``. Malformed lines are skipped, or fail the job if ``strict``."""
    line = col("line")
    other_cols = other_columns(lines_df, "line")
    if strict:
        error_message = format_string(
            "malformed log line (%s): %s", T.get_parse_error(line), line
        )
        lines_df = lines_df.where(
            when(T.is_valid_sample(line), True).otherwise(raise_error(error_message))
        )
    valid_df = lines_df.withColumn("_text", explode(T.extract_token_texts(line)))
    return valid_df.select(
        *other_cols,
        T.extract_label(line).alias("label"),
        T.split_tokens("_text").alias("tokens"),
    )


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` skips, with a ``reason`` and, if applicable, the ``bad_token``."""
    return _with_reason(
        lines_df.where(~T.is_valid_sample(col("line"))), T.get_parse_error(col("line"))
    )


def _with_reason(lines_df: DataFrame, reason: Column) -> DataFrame:
    bad_token = when(col("reason") == "bad_token", T.first_invalid_token(col("line")))
    return lines_df.withColumn("reason", reason).withColumn("bad_token", bad_token)


def split_valid_and_malformed(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``parse_lines`` and ``get_malformed_lines`` from a single materialized pass.

    Intended for jobs that need both or read them repeatedly. A line with a null ``line_id`` is also
    treated as malformed, with reason ``bad_id`` unless the line is blank.
    """
    parsed_df = materialize(parse_lines_permissive(lines_df))
    return parsed_df.where("label IS NOT NULL").drop("line"), extract_malformed_lines(
        parsed_df
    )


def parse_lines_permissive(lines_df: DataFrame) -> DataFrame:
    """Parse without dropping rows: valid lines get ``label`` and ``tokens``, and malformed ones keep ``line``."""
    line = col("line")
    has_id = col("line_id").isNotNull()
    is_valid = col("_text").isNotNull()
    return lines_df.withColumn(
        "_text", explode_outer(when(has_id, T.extract_token_texts(line)))
    ).select(
        *other_columns(lines_df, "line"),
        when(~is_valid, line).alias("line"),
        when(is_valid, T.extract_label(line)).alias("label"),
        T.split_tokens("_text").alias("tokens"),
    )


def extract_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_lines_permissive`` output, each with its ``reason``."""
    line = col("line")
    has_id = col("line_id").isNotNull()
    reason = when(has_id | is_blank(line), T.get_parse_error(line)).otherwise("bad_id")
    return _with_reason(
        parsed_df.where("label IS NULL").drop("label", "tokens"), reason
    )


def explode_tokens(samples: DataFrame) -> DataFrame:
    """Return one row per token, with ``token_no`` and ``slot``. A sample with no tokens yields one row with slot -1."""
    tokens = posexplode_outer("tokens").alias("token_no", "token")
    return samples.select(*other_columns(samples, "tokens"), tokens).withColumn(
        "slot", T.slot_of(col("token"))
    )


def is_first_token_row() -> Column:
    """Return a predicate that is true for exactly one row per sample in ``explode_tokens`` output."""
    return expr("coalesce(token_no, 0) = 0")


def unpack_tokens(samples: DataFrame) -> DataFrame:
    """Return one row per token in 0..2**63-1, configured or not, with its ``feature`` and ``raw_value``."""
    return with_raw_values(explode_tokens(samples).where(col("slot") >= 0))


def with_raw_values(df: DataFrame) -> DataFrame:
    """Replace ``token`` with its ``feature`` name and its ``raw_value`` as a decimal string."""
    token = col("token")
    columns = {
        "feature": T.slot_to_feature(T.slot_of(token)),
        "raw_value": T.unpack_value(token).cast("string"),
    }
    return df.withColumns(columns).drop("token")


def mark_values(samples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Explode samples into (``slot``, ``token``) rows, flagging the nonzero values a feature uses as ``is_taken``.

    A single-valued feature uses only the last value in its slot. ``is_first`` is true for exactly one row per sample.
    """
    if len(spec.singles):
        reversed_df = samples.withColumn("tokens", reverse("tokens"))
        tokens_df = explode_tokens(
            reversed_df.withColumn("_slots", transform("tokens", T.slot_of))
        )
        # With a plain "=", Spark would infer a not-null filter and tokenise every line again to evaluate it.
        is_last = expr("array_position(_slots, slot) <=> token_no + 1")
        is_used = T.slot_in(spec.multis.slots) | (
            T.slot_in(spec.singles.slots) & is_last
        )
    else:
        tokens_df = explode_tokens(samples)
        is_used = T.slot_in(spec.slots)
    flags = {
        "is_taken": is_used & (T.unpack_value(col("token")) != 0),
        "is_first": is_first_token_row(),
    }
    return tokens_df.withColumns(flags).drop("_slots", "token_no")


def feature_values(samples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the token rows that ``mark_values`` flags as ``is_taken``."""
    return mark_values(samples, spec).where("is_taken").drop("is_taken", "is_first")
