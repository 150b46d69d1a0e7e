"""Tests for saved model scores against reference formulas, and for the model store and run table."""

from collections import defaultdict

import numpy as np
import pytest

from clickmill.operators import history, metrics
from clickmill.plans.merges import RunTable
from clickmill.queries import runs_sql, scores
from clickmill.sources.model_store import ModelStore, SavedModel
from clickmill.sources.tables import read_table
from tests.support import plain_models as plain
from tests.support.compare import as_tuples, assert_rows_equal, run_sql, read_table_rows

QUERIES = {
    "deepfm": scores.score_deepfm,
    "xdeepfm": scores.score_xdeepfm,
    "autoint": scores.score_autoint,
}


def expected_scores(tables: str, model_name: str) -> list[tuple]:
    samples = plain.encoded_samples(tables).items()
    return [
        (line_id, label, plain.probability(tables, model_name, ids))
        for (line_id, _, label), ids in samples
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_scores_match_reference_formulas(spark, tables, name):
    assert_rows_equal(QUERIES[name](spark, tables), expected_scores(tables, name))


@pytest.mark.usefixtures("low_broadcast_limit", "many_partitions")
def test_scores_are_unchanged_above_broadcast_limit(spark, tables):
    assert_rows_equal(
        scores.score_deepfm(spark, tables), expected_scores(tables, "deepfm")
    )


def test_approx_weight_quantiles_are_within_rank_tolerance(spark, larger_tables):
    values_by_tensor = defaultdict(list)
    for row in read_table_rows(larger_tables, "embedding_weights"):
        values_by_tensor[row["feature"], "weight"].append(row["weight"])
        values_by_tensor[row["feature"], "vec"] += row["vec"]
    quantiles = scores.approx_weight_quantiles(spark, larger_tables).collect()
    assert len(quantiles) == 5 * len(values_by_tensor)
    for row in quantiles:
        values = np.array(values_by_tensor[row.feature, row.tensor])
        assert row.n_cells == len(values) and row.cell_value in values
        assert (
            100 * (values < row.cell_value).mean() - 0.2
            <= row.percent
            <= 100 * (values <= row.cell_value).mean() + 0.2
        )


@pytest.mark.usefixtures("many_partitions")
def test_exact_auc_for_run_spanning_many_partitions(spark):
    exprs = (
        "int(id < 100) AS run",
        "int(id % 3 = 0) AS label",
        "hash(id) % 300 + 90 * label AS score",
    )
    df = spark.range(2000).selectExpr(*exprs)
    runs = [
        np.array([row[1:] for row in df.collect() if row.run == run]).T
        for run in (0, 1)
    ]
    assert_rows_equal(
        metrics.exact_auc(df, ["run"]).select("run", "auc"),
        enumerate(plain.auc(*run) for run in runs),
    )


def test_early_stopping_with_small_page_size_matches_sql(spark, tables):
    best_epochs_df = history.best_epochs(
        read_table(spark, tables, "run_history"), page_size=3
    )
    assert_rows_equal(best_epochs_df, as_tuples(run_sql(tables, runs_sql.BEST_EPOCHS)))


def test_run_table_keeps_latest_entries_regardless_of_merge_order(
    spark, tables, tmp_path
):
    history_df = read_table(spark, tables, "run_history")
    table = RunTable(spark, str(tmp_path))
    for batch_filter in ("entry_id % 2 = 1", "entry_id % 2 = 0", "entry_id % 2 = 1"):
        table.merge(history_df.where(batch_filter))
    expected = run_sql(tables, f"WITH {runs_sql.LATEST_ENTRIES} SELECT * FROM latest")
    assert_rows_equal(table.read().drop("run_name"), as_tuples(expected))


def test_model_store_loads_latest_complete_version_losslessly(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    rng = np.random.default_rng(0)
    kernels = {
        version: rng.normal(size=(2, 3)).astype(np.float32) for version in (10, 2)
    }
    for version, kernel in kernels.items():
        store.save(SavedModel("m", {"kernel": kernel}, version))
    with pytest.raises(FileExistsError):
        store.save(SavedModel("m", {"kernel": kernels[10]}, 2))
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS n")
    with pytest.raises(Exception, match="stopped"):
        store.save(
            SavedModel("m", {"kernel": kernels[2]}, tables={"embeddings": failing_df})
        )

    assert (tmp_path / "m" / "11").exists() and store.load("m").version == 10
    for version, kernel in kernels.items():
        np.testing.assert_array_equal(
            store.load("m", version).tensors["kernel"], kernel, strict=True
        )
    with pytest.raises(FileNotFoundError):
        store.load("m", 11)
    assert store.save(SavedModel("m", {"kernel": kernels[2]})) == 11
