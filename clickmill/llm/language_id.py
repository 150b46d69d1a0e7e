"""Identify a text's language by choosing the character model with the lowest cross-entropy.

Confidence scores and the rejection threshold are calibrated on unseen texts, so two sets of models
are estimated from the same counts: trial models, which exclude a holdout set and are evaluated on
it, and final models, which are trained on all texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from clickmill.llm.frames import AliasedFrame, map_text_blocks
from clickmill.llm.kneser_ney import (
    GRAM_BLOCK_BYTES,
    CharacterModel,
    CharacterSequences,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from clickmill.llm.texts import Texts

UNDETERMINED = "und"

_HOLDOUT_MODULUS = 8
_FINAL, _TRIAL = "final:", "trial:"
_TEMPERATURES = 2.0 ** np.arange(9)
# Below this text length, cross-entropy variance comes more from sampling noise than from topic.
_VARIANCE_LENGTH_SCALE = 1000
_MIN_CALIBRATION_TEXTS = 20


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their calibration parameters.

    Log-likelihoods are divided by ``temperature`` to produce calibrated probabilities. A text is
    rejected when its cross-entropy exceeds its language's median (``usual_bits``) by more than
    ``tolerance``, which is scaled up for short texts.
    """

    order: int
    models: dict[str, CharacterModel]
    temperature: float = 1.0
    usual_bits: dict[str, float] = field(default_factory=dict)
    tolerance: float = math.inf

    def measure(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's character count and its cross-entropy (bits per character) for each language."""
        sequences = CharacterSequences(texts, self.order)
        return sequences.counts, cross_entropies(list(self.models.values()), sequences)

    def identify(self, texts: Texts) -> tuple:
        if not self.models:
            return tuple(
                [value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)
            )
        lengths, bits = self.measure(texts)
        best_indices = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_empty = lengths == 0
        scores = np.exp2(_log_posteriors(lengths, bits, self.temperature).max(axis=1))
        medians = np.array(
            [self.usual_bits.get(language, math.inf) for language in self.models]
        )
        rejected = (
            _excess_cross_entropy(min_bits, medians[best_indices], lengths)
            > self.tolerance
        )
        predictions = pa.array([*self.models, UNDETERMINED]).take(
            np.where(is_empty, len(self.models), best_indices)
        )
        return (
            predictions,
            np.where(is_empty, 0.0, scores),
            pa.array(min_bits, mask=is_empty),
            rejected | is_empty,
        )


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    reject_rate: float = 0.005,
    max_grams: int = 2_000_000,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModels:
    """Fit character ``order``-gram models on all full texts, targeting a false rejection rate of ``reject_rate``.

    The trial and final models together keep at most ``max_grams`` n-grams; see ``estimate_models``.

    Rows with a null language or no letters are ignored. Duplicate rows all count in training but are
    deduplicated for calibration. If there are too few texts to calibrate on, no rejection threshold is set.
    """
    if order < 1 or not 0 <= reject_rate < 1:
        raise ValueError(
            "the order must be positive, and the reject rate a share below 1"
        )
    aliased = AliasedFrame(docs)
    language = make_valid_utf8(aliased[language_column].cast("string")).alias(
        "language"
    )
    texts = aliased.rows.select(
        language, aliased.text(text_column).alias("text")
    ).where("language is not null")
    is_holdout = pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0

    split_label = concat(when(is_holdout, _FINAL).otherwise(_TRIAL), "language")
    counts = count_ngrams(texts.withColumn("label", split_label), order)
    model_labels = array_distinct(
        array("label", regexp_replace("label", f"^{_TRIAL}", _FINAL))
    )
    models = sorted(
        estimate_models(
            counts.withColumn("label", explode(model_labels)), order, max_grams
        ).items()
    )
    final_models, trial_models = (
        LanguageModels(
            order,
            {
                label.removeprefix(tag): model
                for label, model in models
                if label.startswith(tag)
            },
        )
        for tag in (_FINAL, _TRIAL)
    )
    if not trial_models.models:
        return final_models
    return _calibrate_models(
        final_models,
        _evaluate_trial_models(texts.where(is_holdout), trial_models),
        reject_rate,
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Predict each document's language, adding ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    ``score`` is the predicted language's posterior probability among the known languages. ``rejected``
    is true when even the best model fits too poorly, as it does for a text in an unknown language.

    Ties go to the language that sorts first. Null texts and texts without letters are labelled ``und``
    and rejected, with score 0 and null cross-entropy, as is every text if there are no models. Results
    depend only on the text, so duplicate rows get the same result. Empty input returns an empty
    DataFrame. Long texts are not truncated: cross-entropy is averaged over all their letters. Input
    columns are preserved unless an added column has the same name.
    """
    aliased = AliasedFrame(docs)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    predictions_df = map_text_blocks(
        aliased.rows,
        lambda texts: broadcast_models.value.identify(texts),
        "lang_pred string, score double, cross_entropy double, rejected boolean",
        aliased.text(text_column),
        block_bytes=GRAM_BLOCK_BYTES,
    )
    return aliased.restore(
        predictions_df, "lang_pred", "score", "cross_entropy", "rejected"
    )


def _log_posteriors(
    lengths: np.ndarray, bits: np.ndarray, temperature: float
) -> np.ndarray:
    logits = (bits.min(axis=1, keepdims=True) - bits) * lengths[:, None] / temperature
    return logits - np.log2(np.exp2(logits).sum(axis=1, keepdims=True))


def _excess_cross_entropy(
    bits: np.ndarray, medians: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (bits - medians) / np.sqrt(
        1 + _VARIANCE_LENGTH_SCALE / np.maximum(lengths, 1)
    )


def _evaluate_trial_models(texts: DataFrame, trial_models: LanguageModels) -> pa.Table:
    """Return a histogram by ``language``, ``length`` and true-language ``bits``, with total loss per temperature."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(trial_models)
    index_by_language = {
        language: index for index, language in enumerate(trial_models.models)
    }
    losses = [f"loss{i}" for i in range(len(_TEMPERATURES))]

    def evaluate(block: Texts, languages: pa.Array) -> tuple:
        lengths, bits = broadcast_models.value.measure(block)
        targets = np.arange(len(block)), [
            index_by_language[language] for language in languages.to_pylist()
        ]
        # Squared error is bounded, so a few mislabelled texts cannot dominate the choice of temperature.
        errors = (
            1 - np.exp2(_log_posteriors(lengths, bits, temperature)[targets])
            for temperature in _TEMPERATURES
        )
        return lengths, bits[targets], *map(np.square, errors)

    schema = ", ".join(
        ["length long", "bits double", *(f"{name} double" for name in losses)]
    )
    eval_df = texts.where(col("language").isin(list(index_by_language)))
    scored = map_text_blocks(
        eval_df,
        evaluate,
        schema,
        col("text"),
        col("language"),
        block_bytes=GRAM_BLOCK_BYTES,
    )
    deduped = (
        scored.where("length > 0")
        .withColumn("text", xxhash64("text"))
        .dropDuplicates(["language", "text"])
    )
    bins = [
        "language",
        (2 ** F.round(log2("length"))).alias("length"),
        F.round("bits", 2).alias("bits"),
    ]
    return (
        deduped.groupBy(*bins)
        .agg(count("*").alias("n"), *(F.sum(name).alias(name) for name in losses))
        .toArrow()
    )


def _calibrate_models(
    models: LanguageModels, histogram: pa.Table, reject_rate: float
) -> LanguageModels:
    languages, lengths, bits, counts, *losses = (
        column.to_numpy() for column in histogram.columns
    )
    if counts.sum() < _MIN_CALIBRATION_TEXTS:
        return models

    def quantile(values: np.ndarray, weights: np.ndarray, q: float) -> float:
        return float(np.quantile(values, q, weights=weights, method="inverted_cdf"))

    medians = {
        name: quantile(bits[languages == name], counts[languages == name], 0.5)
        for name in set(languages)
    }
    # Use each bin's upper edge so that texts in the threshold bin are not rejected.
    excess = _excess_cross_entropy(
        bits + 0.005, np.array([medians[name] for name in languages]), lengths
    )
    temperature = float(_TEMPERATURES[np.argmin(np.sum(losses, axis=1).round(9))])
    tolerance = quantile(excess, counts, 1 - reject_rate)
    return replace(
        models, temperature=temperature, usual_bits=medians, tolerance=tolerance
    )
