"""Edge-case tests for all text operators: nulls, empty and very long texts, duplicates, column name conflicts and empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickmill.llm import queries
from clickmill.llm.decontamination import find_contamination
from clickmill.llm.language_id import fit_language_models, identify_languages
from clickmill.llm.line_dedup import remove_repeated_lines
from clickmill.llm.mixing import mix_sources
from clickmill.llm.quality import fit_quality_model, score_quality
from clickmill.llm.sharding import assign_shards
from clickmill.llm.simhash import near_duplicate_groups
from clickmill.llm.suffix_dedup import remove_repeated_substrings
from clickmill.llm.toxicity import fit_toxicity_model, score_toxicity
from clickmill.sources.literal import literal_table
from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_rows, with_conflicting_columns
from tests.support.compare import as_tuples, assert_rows_equal

OPERATORS = {
    "lines": remove_repeated_lines,
    "contamination": lambda docs: find_contamination(
        docs, docs.where("doc_id < 2"), item_column="doc_id"
    ),
    "quality": lambda docs: score_quality(docs, fit_quality_model(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs.where("doc_id % 4 = 0"), docs, 0.3)
    ),
    "substrings": remove_repeated_substrings,
    "near_duplicates": near_duplicate_groups,
    "languages": lambda docs: identify_languages(docs, fit_language_models(docs)),
    "shards": lambda docs: assign_shards(docs, 4, spread_by=["text"]),
    "mix": lambda docs: mix_sources(docs, queries.RECIPE),
}


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # Append a synthetic row containing invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 40L, string(X'61FF20C3'), string(X'FE'), string(X'FF')"
    )
    path = f"{tmp_path_factory.mktemp('odd')}/documents"
    literal_table(spark, edge_case_rows(), DOCUMENT_SCHEMA).union(
        invalid_utf8_df
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_is_unaffected_by_extra_columns(docs, name):
    baseline_df = OPERATORS[name](docs)
    conflicting_df = OPERATORS[name](with_conflicting_columns(docs))
    baseline_df = baseline_df.drop("text", "lang", "source")
    expected = as_tuples(baseline_df)
    assert len(expected) == docs.count()
    assert_rows_equal(conflicting_df.select(*baseline_df.columns), expected)
    assert name == "near_duplicates" or conflicting_df.select(
        "`a.b`", "_0"
    ).first() == ({"a.b": 1}, {"_0": 1})


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("condition, n_rows", [("doc_id = -1", 0), ("text IS NULL", 2)])
def test_operator_handles_empty_table_and_all_null_text(docs, name, condition, n_rows):
    assert len(OPERATORS[name](docs.where(condition)).collect()) == n_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.decontamination,
        queries.quality_scores,
        queries.embedding_neighbours,
        queries.toxicity_scores,
        queries.substring_dedup,
        queries.simhash_groups,
        queries.language_predictions,
        queries.ring_shards,
        queries.source_mix,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, data_root, tmp_path, query):
    for name in ("documents", "benchmark", "labels", "embeddings"):
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
