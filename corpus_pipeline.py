"""Pipeline that turns raw documents into a sharded training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
returns the retained documents with all input columns preserved, regardless of their names. The last stage
adds shard assignments. No stage modifies or truncates text of any length, and empty input gives empty output.
See each stage's underlying operator for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.mixing import mixed_documents
from clickmill.llm.quality import drop_low_quality, fit_quality_model
from clickmill.llm.queries import RECIPE, SHARDS, read_table
from clickmill.llm.sharding import assign_shards
from clickmill.llm.simhash import drop_near_duplicates
from clickmill.scratch import ScratchDir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those it rejects, including null, empty and blank texts."""
    return drop_low_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the smallest id) per cluster of exact and near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Treat null as a source and drop texts without words."""
    return mixed_documents(docs, RECIPE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, overwriting any columns with those names."""
    return assign_shards(docs, SHARDS, spread_by=["text"])


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is kept in shared storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = ScratchDir(spark, name)
        with scratch_scope(spark, name):
            docs = output_dir.materialize(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.delete()
        previous_dir = output_dir
    return docs
