"""A toxicity classifier trained with positive-unlabelled (PU) learning, without labelled non-toxic examples.

Unlabelled text is a mixture of both classes. Given the class prior, the loss on non-toxic texts is the
loss on the mixture minus its toxic component. This estimate is constrained to be non-negative, which
prevents a flexible model from overfitting (Kiryo et al., NeurIPS 2017).

The features are *terms*: lowercased words and their prefixes, which match inflected forms. A text's
odds are the mean of its passages' odds, so the most toxic passage dominates. A long text therefore
neither masks an insult nor accumulates a high score from benign words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, octet_length, xxhash64

from clickmill.llm.arrays import (
    SortedHashes,
    counts_to_offsets,
    changes,
    distinct,
    lists,
    concat_ranges,
    mix64,
)
from clickmill.llm.frames import AliasedFrame, bounded_sample, map_text_blocks
from clickmill.llm.linear import SparseRows, fit_weights, sigmoid
from clickmill.llm.look_alikes import NearDuplicateWeights
from clickmill.llm.texts import DIGIT, LETTER, MARK, SpanHasher, Spans, Texts, blocks
from clickmill.runtime import map_batches
from clickmill.scratch import materialize, scratch_scope

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_PASSAGE_WORDS = 1024
_EXAMPLE_SCHEMA = (
    "passages array<struct<indices: array<int>, values: array<float>>>, weight double"
)
_MAX_CANDIDATES = 500_000
# Log-likelihood ratio thresholds for a term's overrepresentation in toxic examples: for selection, and for full strength.
_MIN_EVIDENCE, _FULL_EVIDENCE = 3.0, 12.0
# Minimum toxic fraction of the texts containing a term, estimated using the prior.
_MIN_PRECISION = 0.4


@dataclass(frozen=True)
class Terms:
    """The feature vocabulary, with each term's log-likelihood ratio as ``evidence`` that it indicates toxicity."""

    hashes: SortedHashes
    evidence: np.ndarray

    @cached_property
    def strengths(self) -> np.ndarray:
        """Feature scale factors. Terms with weak evidence are scaled down so the model relies on them less."""
        capped = np.minimum(self.evidence, _FULL_EVIDENCE)
        return np.square(capped / capped.max(initial=_MIN_EVIDENCE))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per term, followed by the intercept."""

    terms: Terms
    weights: np.ndarray

    @classmethod
    def constant(cls, score: float) -> ToxicityModel:
        score = np.clip(score, 1e-9, 1 - 1e-9)
        return cls(
            Terms(SortedHashes(np.zeros(0, np.uint64)), np.zeros(0)),
            np.log([score / (1 - score)]),
        )

    def scores(self, texts: Texts) -> np.ndarray:
        passages, bounds = _passages(texts, self.terms)
        return sigmoid(_pool_margins(passages.dot(self.weights), bounds))


def fit_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_terms: int = 5_000,
    max_rows: int = 50_000,
    max_bytes: int = 48 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to confirmed toxic texts and unlabelled texts. ``prior`` is the toxic fraction of the latter.

    The features are the ``max_terms`` terms most overrepresented in the toxic examples relative to all
    unlabelled texts. Their weights are fitted on a sample of each DataFrame, limited to ``max_rows``
    whole texts and ``max_bytes`` in total. IDs are only used to sample duplicate texts independently,
    so that the prior also holds for the sample. Large groups of duplicates are then downweighted in
    the same way in both inputs, and the prior is adjusted accordingly.

    Null texts are treated as empty, and rows with the same ID and text are sampled as one. If either
    DataFrame is empty, or the prior is 0 or 1, the result is a constant model that predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    sample = partial(
        bounded_sample,
        size=octet_length("text"),
        max_rows=max_rows,
        max_size=max_bytes,
        seed=seed,
    )
    toxic_df, unlabelled_df = (
        aliased.rows.select(
            xxhash64(aliased[id_column]).alias("id_hash"),
            aliased.text(text_column).alias("text"),
        )
        for aliased in map(AliasedFrame, (toxic_df, unlabelled_df))
    )
    with scratch_scope(unlabelled_df.sparkSession, "toxicity"):
        toxic_sample = materialize(sample(materialize(toxic_df)))
        unlabelled_sample = materialize(sample(unlabelled_df))
        if prior in (0, 1) or toxic_sample.isEmpty() or unlabelled_sample.isEmpty():
            return ToxicityModel.constant(prior)
        train_df = toxic_sample.withColumn("toxic", lit(True)).union(
            unlabelled_sample.withColumn("toxic", lit(False))
        )
        look_alikes = NearDuplicateWeights.among(train_df)
        terms, prior = _select_discriminative_terms(
            toxic_sample, unlabelled_df, look_alikes, prior, max_terms
        )
        examples_df = map_text_blocks(
            train_df,
            partial(_build_examples, terms=terms, look_alikes=look_alikes),
            _EXAMPLE_SCHEMA,
            col("text"),
        )
        table = (
            examples_df.withColumn("text", xxhash64(*train_df.columns))
            .toArrow()
            .sort_by("text")
        )
    return ToxicityModel(terms, _fit_term_weights(table, len(terms.hashes), prior))


def _pool_margins(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Aggregate passage log-odds into per-text log-odds using log-mean-exp."""
    return np.logaddexp.reduceat(margins, bounds[:-1]) - np.log(np.diff(bounds))


def _fit_term_weights(examples: pa.Table, n_terms: int, prior: float) -> np.ndarray:
    passages = examples["passages"].combine_chunks()
    is_toxic = examples["toxic"].to_numpy()
    text_indices = passages.value_parent_indices().to_numpy()
    passage_counts = passages.value_lengths().to_numpy()
    weights = examples["weight"].to_numpy()
    sample_weights = weights * np.where(
        is_toxic, prior / weights[is_toxic].sum(), 1 / weights[~is_toxic].sum()
    )

    def compute_gradients(margins: np.ndarray) -> np.ndarray:
        pooled = _pool_margins(margins, counts_to_offsets(passage_counts))
        return (
            non_negative_risk_slopes(pooled, is_toxic, sample_weights) / passage_counts
        )[text_indices] * np.exp(margins - pooled[text_indices])

    features = SparseRows.from_table(pa.Table.from_struct_array(passages.flatten()))
    initial_weights = np.append(
        np.zeros(n_terms), ToxicityModel.constant(prior).weights
    )
    # Keep term weights non-negative. Otherwise adding benign words could offset an insult.
    return fit_weights(
        features,
        initial_weights,
        compute_gradients,
        l2=1e-6,
        lr=0.2,
        steps=400,
        least=np.append(np.zeros(n_terms), -np.inf),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each text, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Null and empty texts are scored as texts with no words. The score depends only on the text, so
    duplicate rows get the same score. Empty input gives empty output. Long texts are scored on all
    their passages. Other columns pass through, except those overwritten by the added columns.
    """
    aliased = AliasedFrame(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    text = aliased.text(text_column)
    scored_df = map_text_blocks(
        aliased.rows,
        lambda texts: (broadcast_model.value.scores(texts),),
        "score double",
        text,
    )
    scored_df = scored_df.withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
    return aliased.restore(scored_df, "score", "predicted")


def non_negative_risk_slopes(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss, with respect to each row's margin.

    ``sample_weights`` sums to 1 over the unlabelled rows and to the prior over the positives. With scores
    ``s``, the risk is the sum of ``weight * (1 - s)`` over the positives, plus the negative-class risk: the
    sum of ``weight * s`` over the unlabelled rows minus the same sum over the positives. While that term is
    below zero the model has overfitted, and the update only increases that term.
    """
    scores = sigmoid(margins)
    positive_weights = sample_weights * is_positive
    negative_class_weights = np.where(is_positive, -sample_weights, sample_weights)
    d_scores = (
        negative_class_weights - positive_weights
        if negative_class_weights @ scores >= 0
        else -negative_class_weights
    )
    return d_scores * scores * (1 - scores)


def _extract_terms(texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the word spans, and the hash and word index of each term, in order."""
    texts = texts.decoded()
    in_word = texts.kinds() & (LETTER | MARK | DIGIT) != 0
    words = texts.runs(in_word)
    term_counts = (
        np.clip(
            words.ends - words.starts - _SHORTEST_STEM,
            0,
            _LONGEST_STEM - _SHORTEST_STEM + 1,
        )
        + 1
    )
    ends = concat_ranges(words.starts + _SHORTEST_STEM, term_counts)
    # Whole-word terms include a trailing space to distinguish them from prefixes of longer words.
    ends[np.cumsum(term_counts) - 1] = words.ends + 1
    word_indices = np.repeat(np.arange(len(term_counts)), term_counts)
    return (
        words,
        SpanHasher(np.where(in_word, texts.lower_case(), ord(" "))).spans(
            words.starts[word_indices], ends
        ),
        word_indices,
    )


def _iter_known_terms(
    texts: Texts, vocabulary: SortedHashes
) -> Iterator[tuple[Spans, np.ndarray, np.ndarray]]:
    """Yield ``_extract_terms`` results per chunk, filtered to ``vocabulary`` and with term IDs instead of hashes."""
    for words, hashes, word_indices in map(_extract_terms, texts.pieces()):
        term_ids = vocabulary.find(hashes)
        yield words, term_ids[term_ids < len(vocabulary)], word_indices[
            term_ids < len(vocabulary)
        ]


def _best_term_per_word(texts: Texts, terms: Terms) -> tuple[np.ndarray, ...]:
    """Return per-text word counts, and each matched word's highest-evidence term, text index and index in the block."""
    n_words = np.zeros(len(texts), np.int64)
    matches = []
    for words, term_ids, word_indices in _iter_known_terms(texts, terms.hashes):
        order = np.lexsort((-terms.evidence[term_ids], word_indices))
        best = order[changes(word_indices[order])]
        matches.append(
            (
                term_ids[best],
                words.owners[word_indices[best]],
                word_indices[best] + n_words.sum(),
            )
        )
        n_words += words.counts
    return n_words, *map(np.concatenate, zip(*matches))


def _text_term_pairs(
    texts: Texts, vocabulary: SortedHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term ID) pairs for the ``vocabulary`` terms found in each text."""
    pairs = np.zeros(0, np.int64)
    for words, term_ids, word_indices in _iter_known_terms(texts, vocabulary):
        pairs = np.sort(np.append(pairs, words.owners[word_indices] << 32 | term_ids))
        pairs = pairs[changes(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _passages(texts: Texts, terms: Terms) -> tuple[SparseRows, np.ndarray]:
    """Return the passage features and each text's passage offsets. Every text has at least one passage.

    A term's feature is the log-scaled count of words for which it is the highest-evidence term.
    """
    n_words, term_ids, text_indices, word_indices = _best_term_per_word(texts, terms)
    n_passages = 1 + n_words // _PASSAGE_WORDS
    bounds = counts_to_offsets(n_passages)
    passage_indices = (
        bounds[text_indices]
        + (word_indices - counts_to_offsets(n_words)[text_indices])
        * n_passages[text_indices]
        // n_words[text_indices]
    )
    intercept_entries = np.arange(bounds[-1]), np.full(bounds[-1], len(terms.hashes))
    counts = SparseRows.counted(
        bounds[-1], *map(np.append, (passage_indices, term_ids), intercept_entries)
    )
    values = np.log2(1 + counts.values) * np.append(terms.strengths, 1)[counts.indices]
    return SparseRows(counts.indices, values, counts.bounds), bounds


def _build_examples(
    texts: Texts, terms: Terms, look_alikes: NearDuplicateWeights
) -> tuple:
    passages, bounds = _passages(texts, terms)
    features = pa.StructArray.from_arrays(passages.to_columns(), ["indices", "values"])
    return lists(bounds, features), look_alikes.weights(texts)


def _distinct_terms(texts: Texts) -> tuple[pa.Array]:
    words, hashes, word_indices = _extract_terms(texts)
    unique_indices = np.sort(distinct(hashes + mix64(words.owners)[word_indices])[0])
    return (
        lists(
            np.searchsorted(word_indices[unique_indices], words.bounds),
            hashes[unique_indices].view(np.int64),
        ),
    )


def _select_discriminative_terms(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    look_alikes: NearDuplicateWeights,
    prior: float,
    max_terms: int,
) -> tuple[Terms, float]:
    """Return the terms significantly overrepresented in toxic texts, and the prior after near-duplicate weighting."""
    terms_df = map_text_blocks(
        toxic_df, _distinct_terms, "terms array<long>", col("text")
    )
    frequent_terms_df = (
        terms_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .where("count > 1")
    )
    candidates = (
        frequent_terms_df.orderBy(desc("count"), "term")
        .limit(_MAX_CANDIDATES)
        .toArrow()["term"]
    )
    hashes = np.sort(candidates.to_numpy().view(np.uint64))

    observed, toxic_weight, n_toxic = _weighted_document_frequencies(
        toxic_df, SortedHashes(hashes), look_alikes
    )
    unlabelled_freqs, unlabelled_weight, n_unlabelled = _weighted_document_frequencies(
        unlabelled_df, SortedHashes(hashes), look_alikes
    )
    prior = min(
        1.0, prior * (toxic_weight / n_toxic) / (unlabelled_weight / n_unlabelled)
    )
    expected = toxic_weight * (unlabelled_freqs + 0.5) / (unlabelled_weight + 1)
    evidence = observed * np.log(observed / expected) - observed + expected
    eligible = np.flatnonzero(
        (evidence >= _MIN_EVIDENCE)
        & (prior * observed > max(_MIN_PRECISION, prior) * expected)
    )
    selected = np.sort(
        eligible[np.argsort(-evidence[eligible], kind="stable")[:max_terms]]
    )
    return Terms(SortedHashes(hashes[selected]), evidence[selected]), prior


def _weighted_document_frequencies(
    df: DataFrame, terms: SortedHashes, look_alikes: NearDuplicateWeights
) -> tuple[np.ndarray, float, float]:
    """Return each term's weighted document frequency, the total document weight and the document count."""
    broadcast_terms = df.sparkSession.sparkContext.broadcast(terms)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(broadcast_terms.value) + 2)
        for batch in batches:
            for _, block in blocks(batch["text"]):
                (text_indices, term_ids), weights = _text_term_pairs(
                    block, broadcast_terms.value
                ), look_alikes.weights(block)
                np.add.at(sums, term_ids, weights[text_indices])
                sums[-2:] += weights.sum(), len(block)
        yield pa.record_batch(
            {"number": np.flatnonzero(sums), "weight": sums[sums > 0]}
        )

    partial_sums = map_batches(
        df.select(col("text").cast("binary")),
        aggregate_partition,
        "number long, weight double",
    )
    indices, weights = (
        column.to_numpy()
        for column in partial_sums.groupBy("number").sum("weight").toArrow().columns
    )
    sums = np.bincount(indices, weights, len(terms) + 2)
    return sums[:-2], sums[-2], sums[-1]
