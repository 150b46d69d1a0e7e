"""Read and write vocabularies as two JSON Lines stores, for single-valued and multi-valued features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill.features import KINDS, FeatureSpec
from clickmill.operators.vocabulary import configured
from clickmill.runtime import run_concurrently

SCHEMA = "feature string, raw_value string, value_id bigint"


def save_vocabulary(vocabulary: DataFrame, spec: FeatureSpec, folder: str) -> None:
    """Overwrite both vocabulary stores, raising if either write fails."""

    def write_store(kind: str) -> None:
        # Unlike a slot filter or NOT IN, these predicates let Parquet skip the pages of the other store's features.
        predicate = " AND ".join(
            f"feature != '{feature.name}'" for feature in spec if feature.kind != kind
        )
        filtered_df = vocabulary.where(predicate) if predicate else vocabulary
        entries_df = configured(filtered_df, spec.of_kind(kind)).select(
            "feature", "raw_value", "value_id"
        )
        entries_df.write.mode("overwrite").json(f"{folder}/{kind}")

    run_concurrently(
        vocabulary.sparkSession, *(partial(write_store, kind) for kind in KINDS)
    )


def load_vocabulary(
    spark: SparkSession, folder: str, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Read the entries of one or both stores and add a ``kind`` column. A malformed line fails the read."""
    reader = spark.read.schema(SCHEMA).option("mode", "FAILFAST")
    store_dfs = (
        reader.json(f"{folder}/{kind}").withColumn("kind", lit(kind)) for kind in kinds
    )
    return reduce(DataFrame.unionByName, store_dfs)
