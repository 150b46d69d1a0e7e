"""Tests for the weakly supervised quality classifier."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, length

from clickmill.llm import queries
from clickmill.llm.frames import bounded_sample
from clickmill.llm.labellers import LABELLERS, WordFeatures
from clickmill.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from clickmill.llm.texts import Texts
from tests.llm.corpora import generate_text, make_texts_df
from tests.support.compare import as_tuples, assert_rows_equal


def junk(seed):
    """Generate low-quality text using one of four corruption patterns, selected by ``seed``."""
    words = generate_text(seed).split()
    return " ".join(
        [f"{word}###", f"{word.upper()}!!", f"{word} |", words[0]][seed % 4]
        for word in words
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)


def test_classifies_unseen_texts_even_when_labellers_abstain(spark):
    corpus = [
        (doc_id, junk(doc_id) if doc_id % 5 == 0 else generate_text(doc_id))
        for doc_id in range(200)
    ]
    model = fit_quality_model(make_texts_df(spark, corpus))
    clean_rows = [
        (1, generate_text(900)),
        (2, generate_text(901, 20_000)),
        (3, generate_text(902, language="east")),
        (4, "Ther anin on."),
    ]
    short_spam = "BUY!! CHEAP!! NOW!! HERE!! FAST!!"
    assert not any(
        labeller(WordFeatures(Texts.of([short_spam.encode()])))
        for labeller in LABELLERS
    )
    low_quality_rows = [
        *((doc_id, junk(doc_id)) for doc_id in range(904, 908)),
        (10, short_spam),
        (11, None),
        (12, " "),
    ]
    assert_rows_equal(
        drop_low_quality(make_texts_df(spark, clean_rows + low_quality_rows), model),
        clean_rows,
    )


def test_keeps_clean_corpus_and_scores_are_independent_of_partitioning(spark):
    docs = make_texts_df(
        spark, [(doc_id, generate_text(doc_id, 5 + 7 * doc_id)) for doc_id in range(80)]
    )
    scored_rows = as_tuples(score_quality(docs, fit_quality_model(docs, max_rows=40)))
    assert all(keep for *_, keep in scored_rows)
    assert_rows_equal(
        score_quality(docs, fit_quality_model(docs.repartition(7), max_rows=40)),
        scored_rows,
    )


def test_bounded_sample_respects_limits_and_deduplicates(spark):
    texts_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'copy', repeat(string(id), 5)) AS text"
    )
    row_limited_df = bounded_sample(
        texts_df, length("text"), max_rows=200, max_size=10**6, seed=0
    )
    size_limited_df = bounded_sample(
        texts_df, length("text"), max_rows=999, max_size=4000, seed=0
    )
    assert 170 < row_limited_df.distinct().count() == row_limited_df.count() <= 200
    assert 3400 < sum(len(row.text) for row in size_limited_df.collect()) <= 4000


def test_query_agrees_with_unseen_ground_truth_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labelled_df = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
