"""Tests that processing long texts in chunks bounds task memory without changing results."""

import tracemalloc

import numpy as np
import pytest

from clickmill.llm import look_alikes, texts, toxicity
from clickmill.llm.arrays import SortedHashes
from clickmill.llm.quality import LabelModel, QualityModel
from clickmill.llm.texts import SpanHasher, Texts, span_hashes
from clickmill.llm.toxicity import Terms, ToxicityModel
from tests.llm.corpora import generate_text


@pytest.fixture(scope="module")
def kernels():
    """Return the functions that classifier tasks run on each batch, using random weights."""
    rng = np.random.default_rng(0)
    term_hashes = np.unique(
        toxicity._extract_terms(Texts.of([generate_text(1).encode()]))[1]
    )[::10]
    terms = Terms(SortedHashes(term_hashes), rng.uniform(3, 12, len(term_hashes)))
    return {
        "quality": QualityModel(
            LabelModel(0.5, np.ones(1)), rng.normal(size=1 << 18).astype(np.float32)
        ).scores,
        "toxicity": ToxicityModel(
            terms, rng.normal(size=len(term_hashes) + 1) / 10
        ).scores,
        "held_terms": lambda batch: toxicity._text_term_pairs(batch, terms.hashes),
        "sketches": look_alikes._compute_sketches,
    }


@pytest.mark.parametrize("piece", [1, 7, 50, 100, 101])
def test_chunked_span_hashes_match_single_pass(monkeypatch, piece):
    monkeypatch.setattr(texts, "_PIECE_UNITS", piece)
    units = np.random.default_rng(0).integers(256, size=100).astype(np.uint8)
    starts = np.array([0, 0, 7, 7, 49, 50, 100])
    ends = np.array([0, 7, 8, 99, 100, 100, 100])
    np.testing.assert_array_equal(
        span_hashes(units, starts, ends), SpanHasher(units).spans(starts, ends)
    )


@pytest.mark.parametrize("piece", [5, 333])
def test_results_are_independent_of_chunk_size(kernels, monkeypatch, piece):
    valid_texts = [
        generate_text(1, 2500),
        "",
        generate_text(2, language="east"),
        "é" * 400,
        f"{generate_text(3)}\n" * 3,
        " ",
    ]
    # The last text deliberately contains truncated UTF-8 sequences.
    batch = Texts.of([*(text.encode() for text in valid_texts), b"th\xc3 er\xe2\x82"])
    expected = {name: kernel(batch) for name, kernel in kernels.items()}
    monkeypatch.setattr(texts, "_PIECE_UNITS", piece)
    for name, kernel in kernels.items():
        np.testing.assert_array_equal(kernel(batch), expected[name], name)


@pytest.mark.parametrize(
    ("name", "most"),
    [("quality", 24), ("toxicity", 8), ("held_terms", 3), ("sketches", 16)],
)
def test_peak_memory_is_small_multiple_of_text_size(kernels, monkeypatch, name, most):
    monkeypatch.setattr(texts, "_PIECE_UNITS", 1 << 14)
    batch = Texts.of([generate_text(1, 5000).encode() * 40])
    tracemalloc.start()
    try:
        kernels[name](batch)
        assert tracemalloc.get_traced_memory()[1] < most * len(batch.units)
    finally:
        tracemalloc.stop()
