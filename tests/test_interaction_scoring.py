"""Compressed interaction network (CIN) inference matches the training forward pass with less compute and memory."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from clickmill.features import FeatureSpec
from clickmill.models.click import Architecture
from clickmill.models.tensors import sigmoid
from clickmill.operators.scoring import ClickModel
from clickmill.sources.literal import literal_table
from clickmill.sources.tables import SCHEMAS
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import token


@pytest.mark.parametrize(
    "n_features, cin_layers", [(81, (64,) * 5), (17, (70, 3)), (1, (2,))]
)
@pytest.mark.parametrize("n_samples", [3, 53])
def test_scoring_matches_training_forward_pass(n_features, cin_layers, n_samples):
    network = Architecture("xdeepfm", cin_layers=cin_layers).new_network(
        n_features, seed=0
    )
    pooled = np.random.default_rng(1).normal(size=(n_samples, n_features, 5))
    pooled[0], pooled[1, -1, 2] = 0, np.nan
    expected, actual = (
        replace(network, scores_only=flag).forward(pooled)[0] for flag in (False, True)
    )
    for term, values in expected.items():
        np.testing.assert_allclose(actual[term], values, rtol=1e-12, atol=1e-12)


def test_scoring_deduplicates_most_feature_pairs_and_limits_peak_memory():
    network = replace(Architecture("xdeepfm").new_network(81, seed=0), scores_only=True)
    tracemalloc.start()
    try:
        network.forward(np.ones((160, 81, 5)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20e6
    assert (
        sum(band.kernel.size for band in network.cin_bands[1])
        < 0.6 * network.tensors["cin1_kernel"].size
    )


def test_scores_samples_with_null_ids_duplicate_ids_or_no_tokens(spark):
    spec = FeatureSpec.of(single=range(20))
    network = Architecture("xdeepfm").new_network(len(spec), seed=0)
    # Synthetic weights for id 1 of each feature, and samples with that id in the listed slots.
    weights = (
        np.random.default_rng(1)
        .normal(size=(len(spec), 5))
        .astype(np.float32)
        .astype(np.float64)
    )
    sample_slots = [(None, range(20)), (7, [0, 19]), (7, [0, 19]), (7, [3]), (8, [])]
    rows = [
        (name, 1, weight, vector)
        for name, (weight, *vector) in zip(spec.names, weights.tolist())
    ]
    scorer = ClickModel(
        network, spec, literal_table(spark, rows, SCHEMAS["embedding_weights"])
    ).id_scorer()
    sample_rows = [
        (line_id, [token(slot, 1) for slot in slots]) for line_id, slots in sample_slots
    ]
    samples = literal_table(spark, sample_rows, "line_id bigint, tokens array<bigint>")

    pooled = np.stack(
        [weights * np.isin(spec.slots, slots)[:, None] for _, slots in sample_slots]
    )
    probabilities = sigmoid(network.forward(pooled)[0]["logit"]).tolist()
    assert scorer._network.value.scores_only
    assert_rows_equal(
        scorer.score(samples),
        zip((line_id for line_id, _ in sample_slots), probabilities),
    )
    assert_rows_equal(scorer.score(samples.limit(0)), [])
