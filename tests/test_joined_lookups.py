"""Encoding and scoring with tables above the broadcast limit return the same rows with little shuffle or write I/O."""

from contextlib import contextmanager

import pytest

from clickmill.features import FeatureSpec
from clickmill.models.click import Architecture
from clickmill.operators import blocks
from clickmill.operators.encoding import Encoder
from clickmill.operators.scoring import ClickModel, Scorer
from clickmill.plans.serving import score_with_saved_model
from clickmill.runtime import BROADCAST_CELLS_SETTING
from clickmill.sources.literal import literal_table
from clickmill.sources.model_store import ModelStore, SavedModel
from tests.support.compare import as_tuples, assert_rows_equal
from tests.support.odd_rows import line, token
from tests.support.traffic import traffic

SPEC = FeatureSpec.of(single=[1], multi={51: 2})
N_SAMPLES = 600


@pytest.fixture
def samples(spark):
    """Synthetic samples covering unknown values, zeros, null and negative tokens, unused slots and empty lists."""
    rows = [
        (i, [token(1, i % 200), token(51, i % 7), token(51, 3), token(9, 1)])
        for i in range(2, N_SAMPLES)
    ]
    return literal_table(
        spark, [(0, []), (1, [None, -5]), *rows], "line_id bigint, tokens array<bigint>"
    )


def make_synthetic_model(spark, n_values):
    ids = [(name, i) for name in SPEC.names for i in range(n_values)]
    vocabulary_rows = [(name, str(i), -i % n_values) for name, i in ids]
    vocabulary = literal_table(
        spark, vocabulary_rows, "feature string, raw_value string, value_id bigint"
    )
    weight_rows = [
        (name, i, i / 300, [0.1, -i / 500, i % 3 / 9, 0.2]) for name, i in ids if i != 5
    ]
    embeddings = literal_table(
        spark,
        weight_rows,
        "feature string, value_id bigint, weight float, vec array<float>",
    )
    return ClickModel(
        Architecture(hidden_units=(4,)).new_network(len(SPEC), n_values),
        SPEC,
        embeddings,
        vocabulary,
    )


@contextmanager
def broadcast_limit(spark, max_cells):
    spark.conf.set(BROADCAST_CELLS_SETTING, str(max_cells))
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_CELLS_SETTING)


def test_join_lookup_avoids_shuffling_samples_and_preserves_extra_columns(
    spark, samples, monkeypatch
):
    monkeypatch.setattr(blocks, "_BLOCK_BITS", 7)
    vocabulary = make_synthetic_model(spark, 150).vocabulary
    exprs = (
        "timestamp'2999-03-10 12:00:00'",
        "timestamp_ntz'2024-03-10 02:30:00'",
        "struct(1.5, array(line_id))",
    )
    samples = samples.selectExpr(
        "*", *(f"{expr} AS c{i}" for i, expr in enumerate([*exprs, "map('a', 1)"]))
    )
    expected = sorted(Encoder(vocabulary, SPEC).encode(samples).collect())
    with broadcast_limit(spark, 20), traffic(spark) as io_metrics:
        encoder = Encoder(vocabulary, SPEC)
        assert sorted(encoder.encode(samples).collect()) == expected
    assert (
        io_metrics["shuffled_rows"] < N_SAMPLES / 2
        and io_metrics["written_rows"] == N_SAMPLES
    )
    assert encoder.encode(samples.limit(0)).collect() == []


@pytest.mark.parametrize("cells", [20, 1000], ids=["both joined", "one joined"])
def test_scoring_with_two_models_writes_each_sample_once(spark, samples, cells):
    models = {
        "old": make_synthetic_model(spark, 50),
        "new": make_synthetic_model(spark, 150),
    }
    old, new = (
        dict(as_tuples(model.value_scorer().score(samples)))
        for model in models.values()
    )
    with broadcast_limit(spark, cells):
        scorers = {name: model.value_scorer() for name, model in models.items()}
    with traffic(spark) as io_metrics:
        assert_rows_equal(
            Scorer.side_by_side(samples, scorers),
            [(i, old[i], new[i]) for i in range(N_SAMPLES)],
        )
    assert io_metrics["written_rows"] == N_SAMPLES


def test_encoding_both_splits_writes_each_sample_once(spark, samples):
    def collect_encoded_splits():
        return {
            split: sorted(df.collect())
            for split, df in Encoder(vocabulary, SPEC).encode_splits(splits_df).items()
        }

    vocabulary = make_synthetic_model(spark, 150).vocabulary
    splits_df = samples.selectExpr(
        "*", "if(line_id % 5 = 0, 'valid', 'train') AS split"
    )
    expected = collect_encoded_splits()
    with broadcast_limit(spark, 20), traffic(spark) as io_metrics:
        assert collect_encoded_splits() == expected
    assert io_metrics["written_rows"] == N_SAMPLES


def test_scoring_raw_samples_does_not_materialize_weights(spark, samples):
    model = make_synthetic_model(spark, 150)
    expected = as_tuples(model.value_scorer().score(samples))
    with broadcast_limit(spark, 20), traffic(spark) as io_metrics:
        assert_rows_equal(model.value_scorer().score(samples), expected)
    assert io_metrics["written_rows"] == N_SAMPLES


def test_saved_model_scores_parsed_lines_without_an_extra_copy(
    spark, tmp_path, monkeypatch
):
    def run_scoring():
        scores = score_with_saved_model(
            lines,
            *(f"{tmp_path}/{name}" for name in ("models", "scores", "quarantine")),
        )
        return as_tuples(scores), dict(
            spark.read.parquet(f"{tmp_path}/quarantine")
            .groupBy("reason")
            .count()
            .collect()
        )

    monkeypatch.setattr(blocks, "_BLOCK_BITS", 5)
    ModelStore(spark, f"{tmp_path}/models").save(
        SavedModel.of_click_model(make_synthetic_model(spark, 150))
    )
    # Synthetic lines with every label and duplicate ids, plus enough malformed lines to fill a block.
    valid_rows = [(i // 2, line(i % 10, (1, i), (51, i % 7))) for i in range(180)]
    rows = [*valid_rows, (None, line(1, (1, 1))), (-1, None), *[(-2, "1|x")] * 70]
    lines = literal_table(spark, rows, "line_id bigint, line string")
    expected, _ = run_scoring()
    with broadcast_limit(spark, 20), traffic(spark) as io_metrics:
        scores, reason_counts = run_scoring()
    assert sorted(scores) == [pytest.approx(row) for row in sorted(expected)] and len(
        scores
    ) == len(valid_rows)
    assert reason_counts == {"bad_id": 1, "blank": 1, "bad_token": 70} and io_metrics[
        "written_rows"
    ] == 2 * len(rows)
