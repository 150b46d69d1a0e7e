"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is normalised to lowercase letters, with each run of other characters collapsed to one space. Spark
counts and smooths the n-grams. A model is stored as two sorted hash arrays with one value per hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    left,
    lit,
    log2,
    right,
    sequence,
    when,
)

from clickmill.llm.arrays import (
    SortedHashes,
    counts_to_offsets,
    distinct,
    mix64,
    segment_sums,
)
from clickmill.llm.texts import BLOCK_BYTES, LETTER, MARK, SpanHasher, Texts, blocks
from clickmill.runtime import collect_if_small, map_batches
from clickmill.scratch import materialize, scratch_scope

# Each distinct n-gram is looked up once per block, so larger blocks are more efficient here.
GRAM_BLOCK_BYTES = 3 * BLOCK_BYTES
# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
_ALPHABET_SIZE = 1 << 17
_SPACE = ord(" ")


class CharacterSequences:
    """The normalised characters a model predicts for a block of texts. Texts without letters are empty."""

    def __init__(self, texts: Texts, order: int) -> None:
        texts = texts.decoded()
        kinds = texts.kinds()
        has_letter = np.bitwise_or.reduceat(kinds, texts.bounds[:-1]) & LETTER != 0
        keep_mask = (kinds & (LETTER | MARK) != 0) & np.repeat(
            has_letter, np.diff(texts.bounds)
        )
        words = texts.runs(keep_mask)
        codes = texts.lower_case()
        codes[words.ends], keep_mask[words.ends] = _SPACE, True
        self.counts = words.sums(words.ends - words.starts + 1)
        self._order = order
        self._bounds = counts_to_offsets(self.counts)
        self._padded = np.insert(
            codes[keep_mask], np.repeat(self._bounds[:-1], order - 1), _SPACE
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded chunks of (distinct n-grams, index of the n-gram ending at each character, text bounds)."""
        for start in range(0, self._bounds[-1], 2 * GRAM_BLOCK_BYTES):
            bounds = np.clip(self._bounds - start, 0, 2 * GRAM_BLOCK_BYTES)
            pad_offsets = np.repeat(
                np.arange(len(self.counts)) * (self._order - 1), np.diff(bounds)
            )
            starts = np.arange(bounds[-1]) + (pad_offsets - pad_offsets[0])
            codes = self._padded[start + pad_offsets[0] :][: starts[-1] + self._order]
            unique_indices, ngram_ids = distinct(
                SpanHasher(codes).windows(self._order)[starts]
            )
            yield codes[
                starts[unique_indices, None] + np.arange(self._order)
            ], ngram_ids, bounds


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zeros do not affect the hash."""
    return mix64(ngrams.astype(np.uint64) @ mix64(np.arange(1, ngrams.shape[1] + 1)))


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model: ``P(c | h) = mass(hc) + backoff(h) * P(c | h without its first character)``.

    The last elements of ``masses`` and ``backoffs`` are the defaults for an unseen n-gram (0) and context (1).
    """

    grams: SortedHashes
    masses: np.ndarray
    contexts: SortedHashes
    backoffs: np.ndarray

    @classmethod
    def of(cls, ngrams: list[str], masses: np.ndarray, order: int) -> CharacterModel:
        codes = np.array(ngrams, f"<U{order}").view("<u4").reshape(-1, order)
        hashes = _hashes(codes)
        by_hash = np.argsort(hashes)
        codes, masses = codes[by_hash], masses[by_hash]
        codes[np.arange(len(codes)), np.count_nonzero(codes, axis=1) - 1] = 0
        contexts, context_ids = np.unique(_hashes(codes), return_inverse=True)
        backoffs = np.maximum(1 - np.bincount(context_ids, masses), np.finfo(float).eps)
        return cls(
            SortedHashes(hashes[by_hash]),
            np.append(masses, 0),
            SortedHashes(contexts),
            np.append(backoffs, 1),
        )


def probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the probability of each n-gram's last character given its context."""
    levels = [
        (_hashes(ngrams[:, start:]), _hashes(ngrams[:, start:-1]))
        for start in reversed(range(ngrams.shape[1]))
    ]
    for model in models:
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for ngram_hashes, context_hashes in levels:
            probability *= model.backoffs[model.contexts.find(context_hashes)]
            probability += model.masses[model.grams.find(ngram_hashes)]
        yield probability


def cross_entropies(
    models: Sequence[CharacterModel], sequences: CharacterSequences
) -> np.ndarray:
    """Return the cross-entropy in bits per character for each text and model, or 0 for an empty sequence."""
    bits = np.zeros((len(sequences.counts), len(models)))
    for ngrams, ngram_ids, bounds in sequences.grams():
        for model_index, probability in enumerate(probabilities(models, ngrams)):
            bits[:, model_index] -= segment_sums(
                np.log2(probability)[ngram_ids], bounds
            )
    return bits / np.maximum(sequences.counts, 1)[:, None]


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return partial counts ``n`` per ``label`` and ``gram`` from a DataFrame with ``label`` and ``text`` columns."""

    def count_for_label(
        label: pa.Scalar, label_texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        for _, block in blocks(label_texts, GRAM_BLOCK_BYTES):
            for codes, ids, _ in CharacterSequences(block, order).grams():
                ngrams = pa.array(
                    codes.view(f"<U{order}").ravel().tolist(), pa.string()
                )
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(ngrams)),
                        "gram": ngrams,
                        "n": np.bincount(ids),
                    }
                )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                yield from count_for_label(
                    label, batch["text"].filter(pc.equal(batch["label"], label))
                )

    return map_batches(
        texts.select("label", col("text").cast("binary")),
        count,
        "label string, gram string, n long",
    )


def estimate_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Estimate one model per label from the output of ``count_ngrams``.

    The ``max_grams`` limit is split evenly across the models. A model over its limit is pruned of its rarest
    n-grams. Their mass moves to their contexts' backoff weights, so probabilities still sum to 1.
    """
    spark = counts.sparkSession
    with scratch_scope(spark, "grams"):
        ngrams = materialize(_smoothing_counts(counts, order))
        # Round counts of 4 or more down to a power of two, leaving only a few dozen frequency buckets.
        ngrams = ngrams.withColumn(
            "rarity", when(col("n") < 4, col("n")).otherwise(2 ** floor(log2("n")))
        )
        histogram = collect_if_small(
            ngrams.groupBy("label", "length", "rarity").count()
        )
        if histogram is None:
            raise ValueError(
                "there are too many labels for their models to be broadcast"
            )
        settings_df = spark.createDataFrame(_settings(histogram, max_grams))
        retained_df = ngrams.join(broadcast(settings_df), ["label", "length"]).where(
            "rarity > pruned"
        )
        mass_table = retained_df.selectExpr(
            "label", "gram", "(n - discount) / total AS mass"
        ).toArrow()

    def build_model(label: str) -> CharacterModel:
        label_table = mass_table.filter(pc.field("label") == label)
        return CharacterModel.of(
            label_table["gram"].to_pylist(), label_table["mass"].to_numpy(), order
        )

    return {
        label: build_model(label) for label in histogram["label"].unique().to_pylist()
    }


def _smoothing_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding characters) for the rest."""
    highest_order_df = counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    length = col("length")
    suffixes_df = highest_order_df.withColumn(
        "length", explode(sequence(lit(1), lit(order)))
    ).select(
        "label",
        "length",
        right("gram", length).alias("gram"),
        right("gram", length + 1).alias("witness"),
        when(length == order, col("n")).otherwise(1).alias("n"),
    )
    ngrams = (
        suffixes_df.distinct()
        .groupBy("label", "length", "gram")
        .agg(F.sum("n").alias("n"))
    )
    return ngrams.withColumn(
        "total", F.sum("n").over(Window.partitionBy("label", left("gram", length - 1)))
    )


def _settings(histogram: pa.Table, max_grams: int) -> pa.Table:
    """Return Ney's discount estimate and the largest pruned count for each label and n-gram length."""
    sizes = defaultdict(lambda: defaultdict(dict))
    for label, length, bucket, size in zip(*histogram.to_pydict().values()):
        sizes[label][bucket][length] = size
    rows = []
    for label, sizes_by_bucket in sizes.items():
        remaining, cutoff = max_grams // len(sizes), 0
        for bucket in sorted(sizes_by_bucket, reverse=True):
            remaining -= sum(sizes_by_bucket[bucket].values())
            if remaining < 0:
                cutoff = bucket
                break
        for length in set().union(*sizes_by_bucket.values()):
            n1, n2 = (sizes_by_bucket[n].get(length, 0) + 1 for n in (1, 2))
            rows.append(
                {
                    "label": label,
                    "length": length,
                    "pruned": cutoff,
                    "discount": n1 / (n1 + 2 * n2),
                }
            )
    schema = pa.schema(
        {
            "label": pa.string(),
            "length": pa.int32(),
            "pruned": pa.float64(),
            "discount": pa.float64(),
        }
    )
    return pa.Table.from_pylist(rows, schema)
