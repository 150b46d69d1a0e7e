"""Tests for the corpus pipeline stages, from raw documents to shards."""

from collections import Counter

import pytest

import corpus_pipeline
from clickmill.sources.literal import literal_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import as_tuples, assert_rows_equal

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 600), "north", f"source{doc_id % 3}")
    for doc_id in range(60)
]
# Synthetic cases: two low-quality documents, an exact duplicate, a near-duplicate and a benchmark-contaminated document.
EDGE_CASE_DOCS = {
    100: "BUY!! " * 80,
    101: None,
    102: CLEAN_DOCUMENTS[1][1],
    103: CLEAN_DOCUMENTS[2][1].lower(),
    104: f"{generate_text(70)} {generate_text(99, 30)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCUMENTS,
        *(
            (doc_id, text, "north", "source0")
            for doc_id, text in EDGE_CASE_DOCS.items()
        ),
    ]
    literal_table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    literal_table(
        spark, [(1, generate_text(99, 30))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder, tmp_path):
    docs, stage_counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))

    *filtered, mixed, sharded = stage_counts
    assert filtered == [
        Counter([*range(60), *remaining_ids])
        for remaining_ids in ([102, 103, 104], [104], [])
    ]
    assert [
        sum(mixed[doc_id] for doc_id in range(source, 60, 3)) for source in range(3)
    ] == [40, 33, 17]
    assert sharded == mixed
    assert_rows_equal(corpus_pipeline.run(spark, folder), as_tuples(docs))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_does_not_modify_edge_case_rows_or_extra_columns(
    spark, folder, name, stage
):
    docs = with_conflicting_columns(
        literal_table(spark, edge_case_rows(), DOCUMENT_SCHEMA)
    )
    result = stage(spark, docs, folder)
    assert name == "sharding" or result.dtypes == docs.dtypes
    assert (
        set()
        < set(as_tuples(result.select("doc_id", "text", "lang", "source")))
        <= set(edge_case_rows())
    )
    assert stage(spark, docs.limit(0), folder).collect() == []
