"""Embedding tables: a linear ``weight`` and a vector ``vec`` per ``feature`` and ``value_id``.

They grow with the vocabulary, so they are kept as DataFrames. For joins they are keyed by ``token``,
with one column per weight (``weight``, ``e0``, ``e1``, ...). Ids without a row default to zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    reverse,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from clickmill.features import FeatureSpec
from clickmill.functions import tokens as T
from clickmill.functions.arrays import longs
from clickmill.operators.columns import other_columns
from clickmill.operators.lookup import lookup_join
from clickmill.operators.parsing import explode_tokens
from clickmill.operators.vocabulary import configured, with_tokens
from clickmill.sources.literal import literal_table

EMBEDDING_SIZE = 4

_IDS_PER_CHUNK = 1 << 16
_QUANTILE_ACCURACY = 2000


def weight_column_names(size: int) -> list[str]:
    return ["weight", *(f"e{dimension}" for dimension in range(size))]


def _coalesce_to_zero(names: Sequence[str]) -> list[Column]:
    return [coalesce(name, lit(0.0)).alias(name) for name in names]


def _weight_columns(size: int) -> list[Column]:
    columns = [col("weight"), *(col("vec")[dimension] for dimension in range(size))]
    return [
        column.cast("double").alias(name)
        for column, name in zip(columns, weight_column_names(size))
    ]


def key_by_id(
    embeddings: DataFrame, spec: FeatureSpec, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return the embeddings of the features in ``spec``, keyed by the id tokens used in encoded samples."""
    token = T.pack_id(col("slot"), col("value_id"))
    return configured(embeddings, spec).select(
        token.alias("token"), *_weight_columns(size)
    )


def key_by_value(
    weights: DataFrame, vocabulary: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Re-key weights from id tokens to raw-value tokens and add their ``value_id``.

    Joining the two tables first avoids a second lookup on the much larger samples table.
    Every vocabulary entry gets a row, so an unmatched token is out of vocabulary.
    """
    weight_cols = other_columns(weights, "token")
    entries = with_tokens(vocabulary, spec).where(col("value_id") != 0)
    entries_by_id = entries.withColumn(
        "_id", T.pack_id(T.slot_of(col("token")), col("value_id"))
    )
    joined = entries_by_id.join(
        weights.withColumnRenamed("token", "_id"), "_id", "left"
    )
    return joined.select(
        "token", "value_id", *_coalesce_to_zero(weight_cols)
    ).unionByName(_get_fallback_rows(weights))


def _get_fallback_rows(weights: DataFrame) -> DataFrame:
    """Return the rows for id 0, at most one per slot."""
    return weights.where(T.unpack_value(col("token")) == 0).withColumn(
        "value_id", lit(0).cast("bigint")
    )


def to_embedding_table(weights: DataFrame, weight_type: str = "float") -> DataFrame:
    """Convert id-keyed weights back to an embedding table."""
    weight, *vector = (
        col(name).cast(weight_type) for name in other_columns(weights, "token")
    )
    token = col("token")
    feature = T.slot_to_feature(T.slot_of(token))
    value_id = T.unpack_value(token)
    return weights.select(feature, value_id, weight, array(*vector)).toDF(
        "feature", "value_id", "weight", "vec"
    )


def lookup_singles(
    samples: DataFrame, vocabulary: DataFrame, weights: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the ``value_id`` and weights per raw sample and single-valued feature. Unknown values map to id 0."""
    singles = spec.singles
    weight_cols = other_columns(weights, "token")
    passthrough_cols = other_columns(samples, "tokens")

    def explode_singles(df: DataFrame) -> DataFrame:
        reversed_df = df.withColumn("tokens", reverse("tokens"))
        last_token = expr("get(tokens, int(array_position(_slots, slot)) - 1)")
        return (
            reversed_df.withColumn("_slots", transform("tokens", T.slot_of))
            .withColumn("slot", explode(longs(singles.slots).cast("array<int>")))
            .select(
                *passthrough_cols,
                "slot",
                coalesce(last_token, T.missing_token(col("slot"))).alias("token"),
            )
        )

    defaults = _get_fallback_rows(weights).select(
        T.slot_of(col("token")).alias("slot"), struct(*weight_cols).alias("_id0")
    )
    joined = lookup_join(
        samples,
        key_by_value(weights, vocabulary, singles),
        ["token"],
        expand=explode_singles,
    )
    return joined.join(broadcast(defaults), "slot", "left").select(
        *passthrough_cols,
        T.slot_to_feature(col("slot")).alias("feature"),
        coalesce("value_id", lit(0)).alias("value_id"),
        *(coalesce(name, f"_id0.{name}", lit(0.0)).alias(name) for name in weight_cols),
    )


def pool_lists(
    samples: DataFrame, vocabulary: DataFrame, weights: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Mean-pool the weights per raw sample and multi-valued feature, over its ``n_ids`` known non-zero values.

    The columns other than ``tokens`` must uniquely identify a sample. Each task holds sums only for the
    samples in one shuffle partition, and only for the features they contain. Missing features are filled in last.
    """
    multis = spec.multis
    weight_cols = other_columns(weights, "token")
    passthrough_cols = other_columns(samples, "tokens")

    def explode_multis(df: DataFrame) -> DataFrame:
        # Append a missing-value token so that samples with no multi-valued features are not dropped.
        padded = df.withColumn(
            "tokens", concat("tokens", longs(multis.missing_tokens[:1]))
        )
        return explode_tokens(padded).where(T.slot_in(multis.slots))

    known_weights = key_by_value(weights, vocabulary, multis).where(
        col("value_id") != 0
    )
    sums = (
        lookup_join(
            samples,
            known_weights,
            ["token"],
            expand=explode_multis,
            partition_by=passthrough_cols,
        )
        .groupBy(*passthrough_cols, "slot")
        .agg(
            count("value_id").cast("int").alias("n_ids"),
            *(F.sum(name).alias(name) for name in weight_cols),
        )
    )
    means = struct(
        "n_ids", *(try_divide(name, "n_ids").alias(name) for name in weight_cols)
    )
    pooled = (
        sums.groupBy(*passthrough_cols)
        .agg(map_from_entries(collect_list(struct("slot", means))).alias("_by_slot"))
        .withColumn("slot", explode(longs(multis.slots).cast("array<int>")))
        .withColumn("_means", try_element_at("_by_slot", "slot"))
    )
    return pooled.select(
        *passthrough_cols,
        T.slot_to_feature(col("slot")).alias("feature"),
        *(
            coalesce(f"_means.{name}", lit(0)).alias(name)
            for name in ("n_ids", *weight_cols)
        ),
    )


def densify_weights(
    weights: DataFrame, spec: FeatureSpec, max_ids: dict[str, int]
) -> DataFrame:
    """Return id-keyed weights for exactly ids ``0..max_id`` of each feature, zero-filled where ``is_saved`` is false.

    Ids are generated in small chunks across the cluster to avoid skew, as one feature may hold most of them.
    """
    spark = weights.sparkSession
    ranges = [
        (first, first + max_ids[name])
        for name, first in zip(spec.names, spec.missing_tokens)
    ]
    chunks = literal_table(spark, ranges, "first bigint, last bigint").select(
        explode(sequence("first", "last", lit(_IDS_PER_CHUNK))).alias("start"), "last"
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        sum(max_ids.values()) // (16 * _IDS_PER_CHUNK),
    )
    chunk_tokens = sequence("start", least(col("start") + _IDS_PER_CHUNK - 1, "last"))
    tokens = chunks.repartition(n_tasks).select(explode(chunk_tokens).alias("token"))
    is_saved = col("weight").isNotNull().alias("is_saved")
    return tokens.join(weights, "token", "left").select(
        "token", is_saved, *_coalesce_to_zero(other_columns(weights, "token"))
    )


def fill_missing_weights(
    weights: DataFrame, vocabulary: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Add a row of zeros for each vocabulary id that is missing from the id-keyed weights."""
    tokens = configured(vocabulary, spec).select(
        T.pack_id(col("slot"), col("value_id")).alias("token")
    )
    return tokens.join(weights, "token", "full").select(
        "token", *_coalesce_to_zero(other_columns(weights, "token"))
    )


def _explode_weights(embeddings: DataFrame) -> DataFrame:
    tensors = embeddings.selectExpr(
        "feature", "stack(2, 'weight', array(weight), 'vec', vec) AS (tensor, cells)"
    )
    return tensors.select("feature", "tensor", explode("cells").alias("cell"))


def weight_quantiles(
    embeddings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each feature's ``weight`` and ``vec`` values using mergeable sketches."""
    quantiles = percentile_approx(
        "cell", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    aggregated = (
        _explode_weights(embeddings)
        .groupBy("feature", "tensor")
        .agg(
            count("*").alias("n_cells"),
            lit(list(percentiles)).alias("percent"),
            quantiles.alias("cell_value"),
        )
    )
    exploded = aggregated.select(
        "feature", "tensor", "n_cells", inline(arrays_zip("percent", "cell_value"))
    )
    return exploded.select("feature", "tensor", "percent", "n_cells", "cell_value")


def weight_summary(embeddings: DataFrame) -> DataFrame:
    """Compute the count, min, max and sum of squares of each feature's two tensors, named like ``vec/f1``."""
    value = col("cell").cast("double")
    summary = (
        _explode_weights(embeddings)
        .groupBy("feature", "tensor")
        .agg(
            count("*").alias("n_cells"),
            F.min(value).alias("min_cell"),
            F.max(value).alias("max_cell"),
            F.sum(value * value).alias("square_sum"),
        )
    )
    return summary.select(
        concat_ws("/", "tensor", "feature").alias("tensor_name"), *summary.columns[2:]
    )
