"""Validate exported records against their manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clickmill.features import SPLITS, TRAIN, FeatureSpec
from clickmill.operators.lookup import lookup_join
from clickmill.operators.wide import feature_lists_sql
from clickmill.runtime import spread
from clickmill.scratch import materialize
from clickmill.sources import tfrecord
from clickmill.sources.manifest import manifest_files, parse_manifests


def _is_out_of_range(ids: Column, max_id: Column) -> Column:
    return (array_min(ids) < 0) | (array_max(ids) > max_id)


def check_exports(files_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Validate record counts and ID ranges against the manifest for each ``export_id`` and split.

    ``files_df`` has one row per file, with its ``export_id``, ``split``, ``file_path`` and ``content``.
    """
    max_ids = transform(
        split(lit(" ".join(spec.names)), " "),
        lambda name: coalesce(
            try_element_at("single_ids", name),
            try_element_at("multi_ids", name),
            lit(0),
        ),
    )
    manifests_df = parse_manifests(manifest_files(files_df)).where("is_readable")
    declared_df = materialize(
        manifests_df.select(
            "export_id", "train_rows", "valid_rows", max_ids.alias("max_ids")
        )
    )

    contents_df = spread(
        tfrecord.record_files(files_df).select("export_id", "split", "content")
    )
    records_df = tfrecord.read_examples(contents_df, spec.record_types)
    has_out_of_range_id = array_max(
        zip_with(expr(feature_lists_sql(spec)), "max_ids", _is_out_of_range)
    )
    counts_df = (
        lookup_join(
            records_df,
            declared_df.select("export_id", "max_ids"),
            ["export_id"],
            width=1 + len(spec),
        )
        .select("export_id", "split", has_out_of_range_id.alias("is_out"))
        .groupBy("export_id", "split")
        .agg(count("*").alias("n_records"), count_if("is_out").alias("n_out_of_range"))
    )

    declared_rows = when(col("split") == TRAIN, col("train_rows")).otherwise(
        col("valid_rows")
    )
    status = (
        when(declared_rows.isNull(), "no_manifest")
        .when(col("n_records") != declared_rows, "count_differs")
        .when(col("n_out_of_range") > 0, "id_out_of_range")
        .otherwise("ok")
    )
    return (
        files_df.select("export_id")
        .distinct()
        .join(declared_df, "export_id", "left")
        .withColumn("split", explode(lit(list(SPLITS))))
        .join(counts_df, ["export_id", "split"], "left")
        .fillna(0, ["n_records", "n_out_of_range"])
        .select(
            "export_id",
            "split",
            "n_records",
            declared_rows.alias("declared_rows"),
            when(declared_rows.isNotNull(), col("n_out_of_range")).alias(
                "n_out_of_range"
            ),
            status.alias("status"),
        )
    )
