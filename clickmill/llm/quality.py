"""A weakly supervised quality classifier (data programming: Ratner et al., NeurIPS 2016).

Heuristic labellers vote on every document, so no manual labels are needed. Expectation-maximisation
estimates each labeller's accuracy from their agreement. The posterior labels then train a linear
model on hashed features, which also scores documents on which all labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from clickmill.llm.arrays import mix64
from clickmill.llm.frames import AliasedFrame, bounded_sample, map_text_blocks
from clickmill.llm.labellers import BAD, GOOD, LABELLERS, Labeller, WordFeatures
from clickmill.llm.linear import FEATURES_SCHEMA, SparseRows, fit_weights, sigmoid
from clickmill.llm.texts import Texts

_BUCKET_BITS = 18
# Smoothing term added to the word count when normalising features, so very short texts score near the prior.
_PRIOR_WORDS = 8
# With three possible votes each, this many labellers give at most 1.6 million vote patterns.
_MAX_LABELLERS = 13
# Prior on labeller accuracy: 8 correct votes out of 10. Prevents label switching between good and bad.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share``, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
    ) -> LabelModel:
        """Fit by expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        for _ in range(max_steps):
            good_counts = counts * model.posterior(votes)
            correct_counts = good_counts @ (votes == GOOD) + (counts - good_counts) @ (
                votes == BAD
            )
            accuracies = (correct_counts + _PRIOR_RIGHT) / (
                counts @ np.abs(votes) + _PRIOR_VOTES
            )
            model, previous = (
                cls((good_counts.sum() + 1) / (counts.sum() + 2), accuracies),
                model,
            )
            if np.allclose(
                [model.good_share, *accuracies],
                [previous.good_share, *previous.accuracies],
                rtol=1e-9,
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        return sigmoid(
            _log_odds(self.good_share)
            + (votes * _log_odds(self.accuracies)).sum(axis=1)
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        features = WordFeatures(texts)
        words = features.words
        margins = words.sums(sum(map(self.weights.take, _buckets(features)))) / (
            words.counts + _PRIOR_WORDS
        )
        return np.where(
            words.counts > 0, sigmoid(_log_odds(self.labels.good_share) + margins), 0.0
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    text_column: str = "text",
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents, then train the linear model on a weakly labelled sample.

    The sample has at most ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``. Null,
    empty and blank texts are ignored. With no training data, the model scores every non-blank text 0.5.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {_MAX_LABELLERS} labellers")
    base3_powers = 3 ** np.arange(len(labellers))

    def apply_labellers(features: WordFeatures) -> np.ndarray:
        return np.column_stack([labeller(features) for labeller in labellers])

    aliased = AliasedFrame(docs)
    texts = aliased.rows.select(aliased.text(text_column).alias("text")).where(
        col("text").rlike(r"\S")
    )
    encoded_votes = map_text_blocks(
        texts,
        lambda block: ((apply_labellers(WordFeatures(block)) - BAD) @ base3_powers,),
        "pattern long",
        col("text"),
    )
    patterns, counts = (
        c.to_numpy()
        for c in encoded_votes.groupBy("pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
        .columns
    )
    label_model = LabelModel.fit(patterns[:, None] // base3_powers % 3 + BAD, counts)

    def build_examples(block: Texts) -> tuple:
        features = WordFeatures(block)
        return (
            label_model.posterior(apply_labellers(features)),
            *_extract_features(features).to_columns(),
        )

    sample = bounded_sample(texts, octet_length("text"), max_rows, max_bytes, seed)
    sample = map_text_blocks(
        sample, build_examples, f"label double, {FEATURES_SCHEMA}", col("text")
    )
    table = sample.withColumn("text", xxhash64("text")).toArrow().sort_by("text")
    targets = table["label"].to_numpy()
    prior_log_odds = _log_odds(label_model.good_share)
    weights = fit_weights(
        SparseRows.from_table(table),
        np.zeros(1 << _BUCKET_BITS),
        lambda margins: (sigmoid(prior_log_odds + margins) - targets)
        / max(len(targets), 1),
        l2=1e-6,
        lr=0.5,
        steps=60,
    )
    return QualityModel(label_model, weights.astype(np.float32))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a document quality ``score`` from 0 (low) to 1 (high), and a ``keep`` flag for ``score >= threshold``.

    Null, empty and blank texts score 0. The score depends only on the text, so duplicate rows get the
    same score. Long texts are scored by averaging over all their words. Empty input returns an empty
    DataFrame. Other columns are preserved unless an output column has the same name.
    """
    aliased = AliasedFrame(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    text = aliased.text(text_column)
    scored = map_text_blocks(
        aliased.rows,
        lambda texts: (broadcast_model.value.scores(texts),),
        "score double",
        text,
    )
    return aliased.restore(
        scored.withColumn("keep", col("score") >= threshold), "score", "keep"
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``score_quality`` flags with ``keep``."""
    aliased = AliasedFrame(docs)
    scored = score_quality(
        aliased.rows.withColumn("text", aliased[text_column]), model, threshold
    )
    return aliased.restore(scored.where("keep"))


def _log_odds(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _iter_feature_families(features: WordFeatures) -> Iterator[np.ndarray]:
    """Yield per-word features one family at a time: word hash, word shape, shape bigram and repetition flags."""
    yield features.hashes.view(np.int64)
    shapes = (
        features.kinds.astype(np.int32) << 16
        | features.last_kinds.astype(np.int32) << 8
        | ~features.is_short
    )
    yield shapes
    yield features.previous(shapes).astype(np.int64) << 24 | shapes
    yield features.stutters | features.repeats_phrase << np.uint8(
        1
    ) | features.repeats_line << np.uint8(2)


def _buckets(features: WordFeatures) -> Iterator[np.ndarray]:
    def hash_family(family_index: int, family: np.ndarray) -> np.ndarray:
        return (
            mix64(family ^ np.int64(family_index << 56)) >> np.uint64(64 - _BUCKET_BITS)
        ).view(np.int64)

    return map(hash_family, count(), _iter_feature_families(features))


def _extract_features(features: WordFeatures) -> SparseRows:
    words = features.words
    counts = SparseRows.counted(
        len(words.counts), words.owners, np.stack(list(_buckets(features)))
    )
    return SparseRows(
        counts.indices,
        counts.values / counts.per_cell(words.counts + _PRIOR_WORDS),
        counts.bounds,
    )
