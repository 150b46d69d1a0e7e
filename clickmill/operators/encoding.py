"""Encode raw values as vocabulary ids and decode them back.

An encoded sample has the same compact layout as a raw one, but its ``tokens`` hold ids instead of values.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    transform,
    when,
    zip_with,
)

from clickmill.features import SPLITS, VALUE_BITS, VALUE_MASK, FeatureSpec
from clickmill.functions import tokens as T
from clickmill.functions.arrays import longs
from clickmill.models.bags import WeightRows
from clickmill.operators.blocks import (
    Block,
    TokenLookupTable,
    Samples,
    as_dataframe,
    where_in,
)
from clickmill.operators.columns import other_columns
from clickmill.operators.lookup import lookup_join
from clickmill.operators.parsing import feature_values, with_raw_values
from clickmill.operators.vocabulary import with_tokens
from clickmill.operators.wide import explode_features, feature_lists_sql, widen_ids
from clickmill.runtime import split_batches

_SAMPLES_PER_PASS = 2048


class UnknownValueError(ValueError):
    """Raised when a sample contains an out-of-vocabulary value."""


class Encoder:
    """A reusable vocabulary encoder that encodes samples without exploding them.

    ``most_rows`` is an upper bound on the vocabulary size; passing it avoids a ``count()``.
    """

    def __init__(
        self, vocabulary: DataFrame, spec: FeatureSpec, most_rows: int | None = None
    ) -> None:
        id_token = T.pack_id(T.slot_of(col("token")), col("value_id"))
        self._entries = with_tokens(vocabulary, spec).select(
            "token", id_token.alias("id")
        )
        self._spec = spec
        self._table = TokenLookupTable(
            self._entries,
            spec,
            np.int64,
            vocabulary.count() if most_rows is None else most_rows,
        )

    def require_known(self, samples: DataFrame) -> None:
        """Raise ``UnknownValueError`` if any feature value is out of vocabulary."""
        distinct_tokens = (
            feature_values(samples.select("tokens"), self._spec)
            .select("token")
            .distinct()
        )
        if unknown := with_raw_values(
            distinct_tokens.join(self._entries, "token", "left_anti")
        ).first():
            raise UnknownValueError(
                f"the vocabulary has no entry for value {unknown.raw_value} of {unknown.feature}"
            )

    def encode(self, samples: Samples) -> DataFrame:
        """Map ``tokens`` to ids (0 if unknown), preserving order and duplicates. Slots not in the spec are dropped."""
        if isinstance(samples, DataFrame):
            samples = samples.withColumn("tokens", col("tokens").cast("array<bigint>"))
        samples = samples.select(*other_columns(samples, "tokens"), "tokens")
        return self._table.map(
            samples, partial(_encode_block, self._spec), samples.schema
        )

    def encode_splits(self, samples: Samples) -> dict[str, DataFrame]:
        """Encode each ``split`` separately. Joining the vocabulary twice moves less data than copying the samples."""
        return {
            split: self.encode(where_in(samples, "split", [split]).drop("split"))
            for split in SPLITS
        }


def _encode_id_lists(
    spec: FeatureSpec, token_lists: pa.Array, entries: WeightRows
) -> pa.Array:
    tokens = pc.list_flatten(token_lists).fill_null(-1).to_numpy()
    fields = np.array([*spec.field_of_slot, -1])[np.maximum(tokens >> VALUE_BITS, -1)]
    valid_indices = np.flatnonzero(fields >= 0)
    ids = (
        tokens[valid_indices] & ~VALUE_MASK
        | entries.cells[entries.find(tokens[valid_indices]), 0]
    )
    end_offsets = np.searchsorted(
        valid_indices,
        pc.list_value_length(token_lists).fill_null(0).to_numpy().cumsum(),
    )
    return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)


def _encode_block(spec: FeatureSpec, block: Block, entries: WeightRows) -> Block:
    batches = split_batches(pa.table(block).to_batches(), _SAMPLES_PER_PASS)
    ids = pa.chunked_array(
        [_encode_id_lists(spec, batch["tokens"], entries) for batch in batches],
        pa.list_(pa.int64()),
    )
    ids = ids if isinstance(block, pa.Table) else ids.combine_chunks()
    return block.drop_columns("tokens").append_column("tokens", ids)


def encode(
    samples: Samples, vocabulary: DataFrame, spec: FeatureSpec, strict: bool = False
) -> DataFrame:
    """Run ``Encoder.encode`` on one table. If ``strict``, out-of-vocabulary values raise ``UnknownValueError``."""
    encoder = Encoder(vocabulary, spec)
    if strict:
        encoder.require_known(as_dataframe(samples))
    return encoder.encode(samples)


def decode(records: DataFrame, vocabulary: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row per non-zero id in a wide table, with its ``raw_value`` (null if not in the vocabulary)."""

    def explode_ids(df: DataFrame) -> DataFrame:
        return explode_features(df, spec, "value_id").where(col("value_id") != 0)

    entries = vocabulary.select("feature", "value_id", "raw_value")
    decoded = lookup_join(records, entries, ["feature", "value_id"], expand=explode_ids)
    return decoded.select(
        *other_columns(records, *spec.names),
        "feature",
        "position",
        "value_id",
        "raw_value",
    )


def has_id_out_of_range(spec: FeatureSpec, max_ids: Column) -> Column:
    """Check whether a record's ``tokens`` contain an id below 0 or above its feature's entry in ``max_ids``."""
    fields = longs(spec.field_of_slot)
    return exists(
        "tokens",
        lambda token: T.unpack_value(token) > max_ids[fields[T.slot_of(token)]],
    )


def assemble_sparse_vector(
    encoded: DataFrame, spec: FeatureSpec, max_ids: dict[str, int]
) -> DataFrame:
    """Replace encoded ``tokens`` with a sparse vector: ``n_positions``, ascending ``indices`` and ``amounts``.

    Each feature occupies ``max_id + 1`` positions. Single-valued features are one-hot encoded.
    Multi-valued features store the relative frequency of each id among their non-zero elements.
    """
    *offsets, n_positions = accumulate(
        (max_ids[name] + 1 for name in spec.names), initial=0
    )
    feature_offsets = dict(zip(spec.names, offsets))
    passthrough_cols = other_columns(encoded, "tokens")
    single_indices = expr(
        f"array({', '.join(f'{name} + {feature_offsets[name]}' for name in spec.singles.names)})"
    )

    def to_sorted_indices(ids: Column, offset: Column) -> Column:
        return when(
            array_max(ids) > 0,
            sort_array(transform(array_remove(ids, 0), lambda i: offset + i)),
        )

    def find_run_ends(indices: Column) -> Column:
        ends = transform(
            indices,
            lambda index, i: when(index.eqNullSafe(get(indices, i + 1)), 0).otherwise(
                i + 1
            ),
        )
        return array_remove(ends, 0)

    def to_frequencies(ends: Column) -> Column:
        length = element_at(ends, -1)
        return transform(
            ends, lambda end, i: (end - coalesce(get(ends, i - 1), lit(0))) / length
        )

    multi_ids = expr(feature_lists_sql(spec.multis)).cast("array<array<bigint>>")
    multi_indices = zip_with(
        multi_ids,
        longs(feature_offsets[name] for name in spec.multis.names),
        to_sorted_indices,
    )
    ones = array_repeat(lit(1.0), len(spec.singles))
    return (
        widen_ids(encoded, spec, pad=False)
        .select(
            *passthrough_cols,
            single_indices.alias("_singles"),
            array_compact(multi_indices).alias("_lists"),
        )
        .select(
            *passthrough_cols,
            lit(n_positions).cast("bigint").alias("n_positions"),
            concat("_singles", array_distinct(flatten("_lists"))).alias("indices"),
            concat(
                ones,
                flatten(transform(transform("_lists", find_run_ends), to_frequencies)),
            ).alias("amounts"),
        )
    )
