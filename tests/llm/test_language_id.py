"""Tests for Kneser-Ney character n-gram models and language identification."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from clickmill.llm import kneser_ney, queries
from clickmill.llm.language_id import fit_language_models, identify_languages
from clickmill.llm.texts import Texts
from clickmill.sources.literal import literal_table
from tests.llm.corpora import generate_text, make_texts_df
from tests.support.compare import as_tuples, assert_rows_equal

LABELLED_SCHEMA = "lang string, text string"


def extract_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_cross_entropy(train_texts, text, order):
    counts = {
        order: Counter(
            ngram
            for train_text in train_texts
            for ngram in extract_ngrams(train_text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2**-17
        ngram_counts = counts[len(ngram)]
        n1, n2 = (list(ngram_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean(
        [math.log2(probability(ngram)) for ngram in extract_ngrams(text, order)]
    )


@pytest.mark.parametrize("order", [1, 4])
def test_chunked_cross_entropy_matches_reference(spark, monkeypatch, order):
    train_texts = [generate_text(seed, 40, "south") for seed in range(9)]
    models = fit_language_models(
        literal_table(
            spark, [("south", text) for text in train_texts], LABELLED_SCHEMA
        ),
        order,
    )
    texts = [
        generate_text(50, 30, "south"),
        "a",
        generate_text(51, 20, "east"),
        "Ración 12, ÑAdo!",
    ]
    monkeypatch.setattr(kneser_ney, "GRAM_BLOCK_BYTES", 16)
    _, cross_entropies = models.measure(
        Texts.of([b"", *(text.encode() for text in texts)])
    )
    assert cross_entropies[1:, 0] == pytest.approx(
        [reference_cross_entropy(train_texts, text, order) for text in texts]
    )


def test_pruned_model_respects_size_limit_and_sums_to_one(spark):
    df = literal_table(
        spark, [("north", generate_text(seed)) for seed in range(20)], LABELLED_SCHEMA
    )
    model = fit_language_models(df, order=3, max_grams=200).models["north"]
    ngrams = np.column_stack(
        [np.tile([ord("t"), ord("h")], (2**17, 1)), np.arange(1, 2**17 + 1)]
    )
    assert 0 < len(model.grams) <= 100 and next(
        kneser_ney.probabilities([model], ngrams)
    ).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark):
    languages = ["north", "south", "east"]
    rows = [
        (languages[i % 3], generate_text(i, 10 + i % 90, languages[i % 3]))
        for i in range(1500)
    ]
    models = fit_language_models(
        literal_table(spark, [*rows[:1200], ("digits", "123")], LABELLED_SCHEMA),
        reject_rate=0.02,
    )
    assert sorted(models.models) == sorted(languages)
    held_out = identify_languages(
        literal_table(spark, rows[1200:], LABELLED_SCHEMA), models
    ).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in held_out)
    assert sum(row.rejected for row in held_out) < 20

    edge_case_df = make_texts_df(
        spark,
        list(enumerate([generate_text(1, 60, "west"), None, "", "12 + 3 ² ́ 😀"])),
    )
    unknown_language_row, *no_letter_rows = sorted(
        as_tuples(identify_languages(edge_case_df, models).drop("text"))
    )
    assert unknown_language_row[1] in languages and unknown_language_row[-1]
    assert [row[1:] for row in no_letter_rows] == [("und", 0.0, None, True)] * 3


def test_breaks_ties_alphabetically_by_language(spark):
    df = literal_table(
        spark,
        [("b", generate_text(1)), ("a", generate_text(1)), (None, generate_text(2))],
        LABELLED_SCHEMA,
    )
    assert_rows_equal(
        identify_languages(df, fit_language_models(df)).select("lang_pred", "score"),
        [("a", 0.5)] * 3,
    )


def test_query_predicts_held_out_languages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = queries.language_predictions(spark, data_dir).where("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, reject_rate = labelled_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and reject_rate < 0.05
