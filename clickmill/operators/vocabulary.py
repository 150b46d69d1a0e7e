"""Vocabulary tables with columns ``feature``, ``raw_value`` (a decimal string) and ``value_id``.

Ids are assigned in lexicographic order, so ``'10'`` sorts before ``'9'``, and ``'0'`` always has
id 0. A feature can have tens of millions of entries, so vocabularies are never collected into a dict.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_entries,
    struct,
    when,
)

from clickmill.features import SPLITS, FeatureSpec
from clickmill.functions import tokens as T
from clickmill.functions.arrays import longs
from clickmill.operators.lookup import lookup_join
from clickmill.operators.parsing import feature_values, mark_values, with_raw_values
from clickmill.operators.ranking import with_position

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def distinct_values(samples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return distinct (``feature``, ``raw_value``) pairs, excluding ``'0'``, in a single shuffle of 64-bit tokens."""
    return with_raw_values(
        feature_values(samples.select("tokens"), spec).select("token").distinct()
    )


def value_counts(samples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return ``distinct_values`` with occurrence counts, including duplicates within a list."""
    counts = (
        feature_values(samples.select("tokens"), spec)
        .groupBy("token")
        .agg(count("*").alias("n_occurrences"))
    )
    return with_raw_values(counts).select("feature", "raw_value", "n_occurrences")


def _lookup_by_feature(mapping: dict[str, int]) -> Column:
    """Look up the ``feature`` column in ``mapping``, defaulting to 0."""
    feature_names = F.split(lit(" ".join(mapping)), " ")
    return longs([0, *mapping.values()])[array_position(feature_names, col("feature"))]


def assign_value_ids(values: DataFrame, after: dict[str, int]) -> DataFrame:
    """Assign each distinct value a ``value_id`` in lexicographic order, starting at ``after.get(feature, 0) + 1``."""
    value_id = col("position") + 1 + _lookup_by_feature(after)
    ranked = with_position(values, ["feature"], ["raw_value"], few_groups=True)
    return ranked.select(*values.columns, value_id.alias("value_id"))


def build_vocabulary(samples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Assign ids 1..N to each feature's values and add a ``'0'`` entry for every feature, even if unobserved."""
    features = spec.to_table(samples.sparkSession)
    default_entries = features.selectExpr(
        "feature", "'0' AS raw_value", "0L AS value_id"
    )
    return assign_value_ids(distinct_values(samples, spec), after={}).unionByName(
        default_entries.coalesce(1)
    )


def configured(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Filter to rows whose ``feature`` is in the spec and add the feature's ``slot``."""
    return df.withColumn("slot", T.feature_to_slot(col("feature"))).where(
        T.slot_in(spec.slots)
    )


def get_max_ids(
    df: DataFrame, spec: FeatureSpec, id_column: str = "value_id"
) -> dict[str, int]:
    """Return each configured feature's maximum id (at least 0). Its embedding table needs ``max_id + 1`` rows."""
    max_ids = dict(
        configured(df, spec).groupBy("feature").agg(F.max(id_column)).collect()
    )
    return {name: max(max_ids.get(name, 0), 0) for name in spec.names}


def vocabulary_sizes(vocabulary: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return ``n_entries`` and ``max_id`` for each configured feature, or zeros if it has no entries."""
    sizes = vocabulary.groupBy("feature").agg(
        count("*").alias("n_entries"), F.max("value_id").alias("max_id")
    )
    features = spec.to_table(vocabulary.sparkSession).select("feature", "kind")
    return features.join(sizes, "feature", "left").fillna(0)


def build_new_entries(
    samples: DataFrame, vocabulary: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Build entries for the samples' out-of-vocabulary values, leaving existing ids unchanged."""
    unseen_values = distinct_values(samples, spec).join(
        vocabulary, ["feature", "raw_value"], "left_anti"
    )
    return assign_value_ids(unseen_values, after=get_max_ids(vocabulary, spec))


def with_tokens(vocabulary: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the configured entries with their packed log ``token``, for use as a single integer join key.

    Strings must match exactly: a non-canonical entry such as ``'007'`` matches no token and is dropped.
    """
    raw_value = col("raw_value")
    numeric_value = raw_value.try_cast("bigint")
    token = when(
        numeric_value.cast("string") == raw_value,
        T.pack_token(col("slot"), numeric_value),
    )
    return (
        configured(vocabulary, spec)
        .withColumn("token", token)
        .where("token IS NOT NULL")
        .drop("slot")
    )


def coverage_report(
    samples: DataFrame, vocabulary: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Count out-of-vocabulary values and the samples containing them, per ``split`` and feature."""
    entries = with_tokens(vocabulary, spec).select("token", "value_id")
    explode_values = partial(mark_values, spec=spec)
    joined = lookup_join(
        samples.select("line_id", "split", "tokens"),
        entries,
        ["token"],
        expand=explode_values,
    )
    # Pre-aggregate everything except unseen values to one row per slot before the shuffle and the distinct counts.
    is_unseen = col("is_taken") & col("value_id").isNull()
    unseen_keys = [
        when(is_unseen, col(name)).alias(name) for name in ("token", "line_id")
    ]
    occurrences = joined.groupBy("split", "slot", *unseen_keys).agg(
        count_if("is_taken").alias("n")
    )
    counts = occurrences.groupBy("split", "slot").agg(
        F.sum("n").alias("n_values"),
        F.sum(when(col("token").isNotNull(), col("n"))).alias("n_unseen"),
        count_distinct("token").alias("n_unseen_distinct"),
        count_distinct("line_id").alias("n_samples_hit"),
    )
    metric_names = counts.columns[2:]
    by_slot = map_from_entries(collect_list(struct("slot", struct(*metric_names))))
    report = (
        counts.groupBy("split")
        .agg(by_slot.alias("by_slot"))
        .withColumn("slot", explode(longs(spec.slots)))
    )
    totals = [
        expr(f"coalesce(try_element_at(by_slot, int(slot)).{name}, 0) AS {name}")
        for name in metric_names
    ]
    return report.select(
        "split", T.slot_to_feature(col("slot")).alias("feature"), *totals
    )


def count_values_and_samples(
    samples: DataFrame, spec: FeatureSpec
) -> tuple[dict[str, int], dict[str, int]]:
    """Compute each feature's cardinality (equal to its maximum id) and each split's sample count in one pass."""
    token = when(col("is_taken"), col("token")).alias("token")
    sample_counts = (
        count_if(col("is_first") & (col("split") == split)).alias(split)
        for split in SPLITS
    )
    slot_counts = (
        mark_values(samples.select("split", "tokens"), spec)
        .groupBy("slot", token)
        .agg(*sample_counts)
        .groupBy("slot")
        .agg(
            count("token").alias("n_values"),
            *(F.sum(split).alias(split) for split in SPLITS),
        )
        .collect()
    )
    n_values = {row.slot: row.n_values for row in slot_counts}
    n_samples = {split: sum(row[split] for row in slot_counts) for split in SPLITS}
    return {feature.name: n_values.get(feature.slot, 0) for feature in spec}, n_samples


def estimate_sizes(samples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Estimate each feature's cardinality (``n_values``). Only fixed-size HyperLogLog sketches are shuffled."""
    estimate = hll_sketch_estimate(hll_sketch_agg("token", _SKETCH_BITS))
    estimates = (
        feature_values(samples.select("tokens"), spec)
        .groupBy("slot")
        .agg(estimate.alias("n_values"))
    )
    features = spec.to_table(samples.sparkSession).join(estimates, "slot", "left")
    return features.select(
        "feature", "kind", coalesce("n_values", lit(0)).alias("n_values")
    )
