"""Queries that run each corpus operator with production settings on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from clickmill.llm.decontamination import find_contamination
from clickmill.llm.frames import broadcast_if_small
from clickmill.llm.language_id import fit_language_models, identify_languages
from clickmill.llm.line_dedup import remove_repeated_lines
from clickmill.llm.mixing import Recipe, mix_sources
from clickmill.llm.neighbours import nearest_neighbours
from clickmill.llm.quality import fit_quality_model, score_quality
from clickmill.llm.sharding import assign_shards
from clickmill.llm.simhash import near_duplicate_groups
from clickmill.llm.suffix_dedup import remove_repeated_substrings
from clickmill.llm.toxicity import fit_toxicity_model, score_toxicity

SHARDS = 16
RECIPE = Recipe(
    lambda sources: list(islice(cycle((5, 2, 1)), len(sources))),
    budget=1.5,
    max_epochs=2,
    shards=SHARDS,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line windows that occur earlier in the corpus."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped_df.select("doc_id", "n_lines", "n_removed", n_spans, "kept_text")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark: its size, spans and matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("items").cast("long").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    ranges = transform("spans", lambda span: concat_ws("-", span["start"], span["end"]))
    hit_characters = array_join(ranges, ",").alias("hit_characters")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", hit_characters
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the corpus itself, without manual labels."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_quality(docs_df, fit_quality_model(docs_df)).select(
        "doc_id", "score", "keep"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.where(col("vec_id") % 100 == 0), embeddings_df, k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. One third is ``held_out``; the remaining labels supply training examples and the prior."""
    held_out = _in_fold(1, 3)
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels_df = read_table(spark, data_dir, "labels").where(
        ~held_out & col("toxic").isin(0, 1)
    )
    prior = train_labels_df.agg(avg("toxic")).first()[0] or 0.0
    toxic_df = docs_df.join(
        broadcast_if_small(train_labels_df.where("toxic = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity_model(toxic_df, docs_df.where(~held_out), prior),
        threshold=0.7,
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=200
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents using three-word shingles and group those linked by a Hamming distance of at most 3."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter is ``held_out``; the models are trained on the rest."""
    held_out = _in_fold(2, 4)
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, fit_language_models(docs_df.where(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one.

    This balancing policy (``law``) lets full shards overflow, so ``grown_shard`` cannot be derived from the ID alone.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded_df = assign_shards(docs_df, SHARDS, spread_by=["text_crc32"])
    balancing_policy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        *docs_df.columns, balancing_policy, "shard", "slot", grown_shard, "home_shard"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``RECIPE`` samples from each document and their destination shards."""
    mixed_df = mix_sources(read_table(spark, data_dir, "documents"), RECIPE)
    shards = array_join(
        sort_array(array_distinct("pieces.shard")).cast("array<string>"), ","
    )
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        shards.alias("shards"),
    )
