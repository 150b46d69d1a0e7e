"""Tests for the positive-unlabelled (PU) toxicity classifier. The toxic terms are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from clickmill.llm import queries
from clickmill.llm.linear import sigmoid
from clickmill.llm.toxicity import (
    fit_toxicity_model,
    non_negative_risk_slopes,
    score_toxicity,
)
from clickmill.sources.literal import literal_table
from tests.llm.corpora import generate_text, make_texts_df
from tests.support.compare import as_tuples, assert_rows_equal


def make_toxic_text(seed, suffixes=("", "s", "ish")):
    rng = random.Random(seed)
    words = generate_text(seed).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["blorg", "snivvel", "grutch"]) + rng.choice(suffixes),
        )
    return " ".join(words)


@pytest.mark.parametrize("overfitted", [False, True])
def test_non_negative_risk_gradient_matches_finite_differences(overfitted):
    is_positive = np.arange(10) < 3
    margins = np.linspace(-1, 1, 10) + overfitted * np.where(is_positive, 4, -4)

    def objective(logits):
        scores = sigmoid(logits)
        negative_class_risk = (
            scores[~is_positive].mean() - 0.3 * scores[is_positive].mean()
        )
        assert (negative_class_risk < 0) == overfitted
        return (
            -negative_class_risk
            if overfitted
            else 0.3 * (1 - scores[is_positive]).mean() + negative_class_risk
        )

    numerical_gradient = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(10)
    ]
    sample_weights = np.where(is_positive, 0.3 / 3, 1 / 7)
    assert non_negative_risk_slopes(
        margins, is_positive, sample_weights
    ) == pytest.approx(numerical_gradient, abs=1e-8)


def test_detects_unlabelled_toxic_texts_and_unseen_inflections(spark):
    rows = [
        (doc_id, make_toxic_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id))
        for doc_id in range(600)
    ]
    docs = make_texts_df(spark, rows)
    model = fit_toxicity_model(docs.where("doc_id % 15 = 0"), docs, prior=0.2)
    unseen_rows = [
        (1000, make_toxic_text(1000, ["ery"]).upper()),
        (1005, f"{generate_text(7, 3000)} {make_toxic_text(8)}"),
    ]
    unseen_rows += [(1001, None), (1002, ""), (1003, generate_text(9, 30_000))]
    scored_df = score_toxicity(make_texts_df(spark, rows + unseen_rows), model)
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows + unseen_rows],
    )


@pytest.mark.parametrize("is_toxic", [True, False])
@pytest.mark.parametrize("extra_words", [0, 2])
def test_training_is_robust_to_many_exact_or_near_duplicates(
    spark, is_toxic, extra_words
):
    base_text = make_toxic_text(5000) if is_toxic else generate_text(5000)
    rows = [
        (i, generate_text(i) if i % 10 else make_toxic_text(i), i % 10 == 0)
        for i in range(2000)
    ]
    rows += [
        (i, f"{base_text} {generate_text(i, extra_words)}", is_toxic)
        for i in range(2000, 3000)
    ]
    docs = literal_table(spark, rows, "doc_id long, text string, toxic boolean")
    model = fit_toxicity_model(
        docs.where("toxic AND doc_id % 3 = 0"),
        docs,
        sum(row[2] for row in rows) / len(rows),
    )
    scored_df = score_toxicity(docs.where("doc_id < 2000"), model)
    positive_rates = dict(scored_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[True] > 0.9 and positive_rates[False] < 0.01


def test_scores_fall_back_to_prior_without_positive_examples(spark):
    docs = make_texts_df(spark, [(1, generate_text(1)), (2, None)])
    assert_rows_equal(
        score_toxicity(docs, fit_toxicity_model(docs.limit(0), docs, 0.25)).select(
            "score"
        ),
        [(0.25,)] * 2,
    )


def test_query_predicts_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        as_tuples(queries.toxicity_scores(spark, data_dir)),
    )
