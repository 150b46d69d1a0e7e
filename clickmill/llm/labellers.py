"""Heuristic labelling functions that vote a text good or bad, or abstain. They overlap, and none is reliable alone.

They use only character classes and repetition, so they need no word lists and are
language-agnostic.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np

from clickmill.llm.arrays import changes, mix64
from clickmill.llm.texts import (
    DIGIT,
    EXCLAMATION,
    LETTER,
    LOWER,
    STOP,
    SYMBOL,
    UPPER,
    Spans,
    Texts,
    span_hashes,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
# Require this many flagged words so that an address or phone number does not penalise a short text.
_MIN_WORDS = 8


class WordFeatures:
    """Per-word features for a block of texts, tokenised on whitespace."""

    def __init__(self, texts: Texts) -> None:
        kinds, self._lowered = _classify_and_lowercase(texts.decoded())
        self.words = self._lowered.runs(kinds != 0)
        starts, ends = self.words.starts, self.words.ends
        self.kinds = np.bitwise_or.reduceat(kinds, starts)
        self.last_kinds = kinds[ends - 1]
        self.is_short = ends - starts <= 3
        self.hashes = span_hashes(self._lowered.units, starts, ends)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, using 0 for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.words.bounds[:-1][self.words.counts > 0]] = 0
        return shifted

    def share(self, mask: np.ndarray) -> np.ndarray:
        return self.words.sums(mask) / np.maximum(self.words.counts, 1)

    def exceeds(self, mask: np.ndarray, threshold: float) -> np.ndarray:
        """Return, per text, whether ``mask`` flags at least ``_MIN_WORDS`` words and a fraction above ``threshold``."""
        counts = self.words.sums(mask)
        return (counts >= _MIN_WORDS) & (counts > threshold * self.words.counts)

    @cached_property
    def ordinary(self) -> np.ndarray:
        return (self.kinds & LOWER != 0) & (
            self.kinds & (DIGIT | EXCLAMATION | SYMBOL) == 0
        )

    @cached_property
    def stutters(self) -> np.ndarray:
        return self.hashes == self.previous(self.hashes)

    @cached_property
    def repeats_word(self) -> np.ndarray:
        return _mark_duplicates(self.hashes, self.words)

    @cached_property
    def repeats_phrase(self) -> np.ndarray:
        previous_hashes = self.previous(self.hashes)
        return _mark_duplicates(
            self.hashes + 3 * previous_hashes + 5 * self.previous(previous_hashes),
            self.words,
        )

    @cached_property
    def repeats_line(self) -> np.ndarray:
        lines = self._lowered.runs(self._lowered.units != ord("\n"))
        is_duplicate = _mark_duplicates(
            span_hashes(self._lowered.units, lines.starts, lines.ends), lines
        )
        return np.repeat(
            is_duplicate,
            np.diff(np.searchsorted(self.words.starts, lines.ends), prepend=0),
        )

    @cached_property
    def reads_well(self) -> np.ndarray:
        """Whether each text consists mostly of ordinary words with little repetition."""
        return (self.share(self.ordinary) > 0.7) & (
            self.share(self.repeats_phrase | self.stutters) < 0.3
        )


def _classify_and_lowercase(texts: Texts) -> tuple[np.ndarray, Texts]:
    return texts.kinds(), Texts(texts.lower_case(), texts.bounds)


def _mark_duplicates(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    """Flag duplicate hashes within each text, excluding the first occurrence."""
    keys = hashes + mix64(np.arange(len(spans.counts))).repeat(spans.counts)
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(changes(keys[order])))] = (
        False
    )
    return is_duplicate


Labeller = Callable[[WordFeatures], np.ndarray]


def _vote(
    good: np.ndarray | bool = False, bad: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def ordinary_words(text: WordFeatures) -> np.ndarray:
    return _vote(good=text.reads_well, bad=text.exceeds(~text.ordinary, 0.45))


def sentences(text: WordFeatures) -> np.ndarray:
    stop_ratio = text.share(text.last_kinds == STOP)
    return _vote(
        good=text.reads_well & (stop_ratio > 0.02) & (stop_ratio < 0.34),
        bad=(stop_ratio == 0) & (text.words.counts > 100),
    )


def function_words(text: WordFeatures) -> np.ndarray:
    """Vote on the fraction of short words, which is high in prose and low in keyword lists."""
    short_word_ratio = text.share(text.ordinary & text.is_short)
    lacks_short_words = (short_word_ratio < 0.05) & (text.words.counts > 30)
    return _vote(
        good=text.reads_well & (short_word_ratio > 0.15),
        bad=~text.reads_well & lacks_short_words,
    )


def symbols(text: WordFeatures) -> np.ndarray:
    return _vote(bad=text.exceeds(text.kinds & SYMBOL != 0, 0.25))


def letterless_words(text: WordFeatures) -> np.ndarray:
    return _vote(bad=text.exceeds(text.kinds & LETTER == 0, 0.4))


def capitals(text: WordFeatures) -> np.ndarray:
    return _vote(bad=text.exceeds(text.kinds & LETTER == UPPER, 0.5))


def exclamations(text: WordFeatures) -> np.ndarray:
    return _vote(bad=text.exceeds(text.kinds & EXCLAMATION != 0, 0.3))


def stuttering(text: WordFeatures) -> np.ndarray:
    return _vote(bad=text.exceeds(text.stutters, 0.25))


def repeated_phrases(text: WordFeatures) -> np.ndarray:
    return _vote(bad=text.exceeds(text.repeats_phrase, 0.5))


def repeated_lines(text: WordFeatures) -> np.ndarray:
    return _vote(bad=text.exceeds(text.repeats_line, 0.5))


def small_vocabulary(text: WordFeatures) -> np.ndarray:
    """Flag low lexical diversity. In prose, vocabulary size grows at least as the square root of the word count."""
    has_low_diversity = text.words.sums(~text.repeats_word) < 2 * np.sqrt(
        text.words.counts
    )
    return _vote(bad=has_low_diversity & text.exceeds(text.repeats_word, 0.5))


LABELLERS: tuple[Labeller, ...] = (
    ordinary_words,
    sentences,
    function_words,
    symbols,
    letterless_words,
    capitals,
    exclamations,
    stuttering,
    repeated_phrases,
    repeated_lines,
    small_vocabulary,
)
