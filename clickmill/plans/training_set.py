"""Preprocessing job that converts raw click logs to encoded TFRecord shards, two vocabularies and a manifest."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from clickmill.features import SPLITS, TRAIN, VALID, FeatureSpec
from clickmill.functions.tokens import unpack_value
from clickmill.operators.blocks import separate_into_blocks
from clickmill.operators.encoding import Encoder
from clickmill.operators.parsing import explode_tokens, is_first_token_row
from clickmill.operators.vocabulary import build_vocabulary, get_max_ids
from clickmill.runtime import run_concurrently
from clickmill.scratch import materialize, scratch_scope
from clickmill.sources import manifest, tfrecord
from clickmill.sources.literal import literal_table
from clickmill.sources.storage import Storage
from clickmill.sources.text import read_logs
from clickmill.sources.vocabulary_store import load_vocabulary, save_vocabulary

SHARDS = 20

_logger = logging.getLogger(__name__)

# Placeholder manifest content while the other outputs are being overwritten.
_UNFINISHED = '"unfinished"'


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


@dataclass(frozen=True)
class RawLogs:
    """Text log folders for both splits. If ``numbered``, each line starts with its id and a tab."""

    train: str
    valid: str
    numbered: bool = False


@dataclass(frozen=True)
class TrainingSet:
    """Training set paths: one shard folder per split and a metadata folder."""

    train: str
    valid: str
    metadata: str

    @classmethod
    def under(cls, folder: str) -> TrainingSet:
        return cls(f"{folder}/{TRAIN}", f"{folder}/{VALID}", folder)

    @property
    def shard_folders(self) -> dict[str, str]:
        return {TRAIN: self.train, VALID: self.valid}

    @property
    def manifest(self) -> str:
        return f"{self.metadata}/{manifest.FILE_NAME}"

    @property
    def vocabulary(self) -> str:
        return f"{self.metadata}/vocabulary"

    @property
    def quarantine(self) -> str:
        return f"{self.metadata}/quarantine"

    @property
    def origin(self) -> str:
        return f"{self.metadata}/origin.json"

    def is_complete(self, spark: SparkSession) -> bool:
        """Return whether the last run of the job completed."""
        storage = Storage.of(spark)
        return (
            storage.exists(self.manifest)
            and storage.read_text(self.manifest) != _UNFINISHED
        )

    def is_made_from(
        self, spark: SparkSession, logs: RawLogs, spec: FeatureSpec
    ) -> bool:
        """Return whether the training set is complete and was built from the current log files with this spec."""
        storage = Storage.of(spark)
        has_lineage = self.is_complete(spark) and storage.exists(self.origin)
        return has_lineage and storage.read_text(self.origin) == _build_lineage_json(
            spark, logs, spec
        )

    def files(self, spark: SparkSession) -> DataFrame:
        return list_split_files(spark, self.train, self.valid)

    def records(self, spark: SparkSession, column_types: dict[str, str]) -> DataFrame:
        """Read the ``split`` and the declared columns of every record, failing on corrupt records."""
        return tfrecord.read_examples(
            self.files(spark), column_types, on_fault="fail"
        ).drop("file_path", "record_no")


def _build_lineage_json(spark: SparkSession, logs: RawLogs, spec: FeatureSpec) -> str:
    """Serialize the job arguments and a digest of the log files' paths, sizes and modification times as JSON."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([logs.train, logs.valid])
    )
    (digest,) = listing.selectExpr(
        "string(sum(cast(xxhash64(path, length, modificationTime) AS decimal(20))))"
    ).first()
    return json.dumps(
        {
            "logs": asdict(logs),
            "files": digest,
            "features": [astuple(feature) for feature in spec],
        }
    )


def list_split_files(
    spark: SparkSession, train_pattern: str, valid_pattern: str
) -> DataFrame:
    """List the ``file_path`` and ``split`` of the TFRecord files matching each split's pattern."""
    train_files, valid_files = (
        tfrecord.list_files(spark, pattern).withColumn("split", lit(split))
        for split, pattern in zip(SPLITS, (train_pattern, valid_pattern))
    )
    return train_files.unionByName(valid_files)


def build_training_set(
    spark: SparkSession,
    logs: RawLogs,
    output: TrainingSet,
    spec: FeatureSpec,
    train_shards: int = SHARDS,
    valid_shards: int = SHARDS,
    strict: bool = False,
    on_progress: Callable[[str], None] = _logger.info,
) -> None:
    """Build a training set from raw logs, overwriting any complete or partial output of a previous run.

    The logs are read and parsed once. Vocabularies cover both splits, so no value is out of vocabulary.
    Malformed lines go to the quarantine table; if ``strict``, they fail the job before any output is
    modified. The manifest is invalidated first and written last, so a valid manifest marks a complete set.
    Records from numbered logs keep their ``line_id`` and are not deduplicated by it.
    """
    storage = Storage.of(spark)
    output_paths = [output.train, output.valid, output.vocabulary, output.quarantine]
    storage.require_separate(
        output_paths, kept=[logs.train, logs.valid, output.manifest]
    )
    with scratch_scope(spark, "training-set"):
        lines = read_logs(spark, {TRAIN: logs.train, VALID: logs.valid}, logs.numbered)
        lineage, (samples, malformed) = run_concurrently(
            spark,
            partial(_build_lineage_json, spark, logs, spec),
            partial(separate_into_blocks, lines),
        )
        if strict and (first_error := malformed.first()):
            raise MalformedLineError(
                f"{first_error.reason} in {first_error.source_file}: {first_error.line!r}"
            )
        storage.write_text(output.manifest, _UNFINISHED)
        vocabulary, _ = run_concurrently(
            spark,
            lambda: materialize(build_vocabulary(samples.rows, spec)),
            partial(malformed.write.mode("overwrite").parquet, output.quarantine),
        )
        on_progress("built the vocabularies")
        max_ids = get_max_ids(vocabulary, spec)

        def write_split(records: DataFrame, split: str, n_shards: int) -> int:
            on_progress(f"writing the {split} shards")
            return tfrecord.write_samples(
                records, spec, output.shard_folders[split], n_shards, mode="overwrite"
            )

        def write_shards() -> dict[str, int]:
            projected = samples.select(
                *["line_id"] * logs.numbered, "split", "label", "tokens"
            )
            # Ids are contiguous from 0, so the vocabulary size can be derived from the maximum ids.
            encoder = Encoder(
                vocabulary, spec, most_rows=sum(max_ids.values()) + len(spec)
            )
            records = encoder.encode_splits(projected)
            shard_counts = {TRAIN: train_shards, VALID: valid_shards}
            writes = (
                partial(write_split, records[split], split, shard_counts[split])
                for split in SPLITS
            )
            return dict(zip(SPLITS, run_concurrently(spark, *writes)))

        row_counts, _ = run_concurrently(
            spark,
            write_shards,
            partial(save_vocabulary, vocabulary, spec, output.vocabulary),
        )
    storage.write_text(output.origin, lineage)
    manifest.write_manifest(spark, output.manifest, spec, max_ids, row_counts)
    on_progress("wrote the manifest")


def audit_training_set(
    spark: SparkSession, dataset: TrainingSet, spec: FeatureSpec
) -> DataFrame:
    """Build a reconciliation report of the shards, manifest and vocabularies, per split and feature.

    In a consistent set ``n_records`` equals ``manifest_rows``, ``vocabulary_rows`` equals
    ``manifest_max_id + 1`` and ``stray_files`` is 0. ``id_sum`` is a checksum for comparing two sets.
    """
    storage = Storage.of(spark)
    extra_file_counts = {
        split: sum(not name.endswith(tfrecord.SUFFIX) for name in storage.names(folder))
        for split, folder in dataset.shard_folders.items()
    }
    rows = [
        (split, feature.name, feature.slot, extra_file_counts[split])
        for split, feature in product(SPLITS, spec)
    ]
    shard_stats = (
        explode_tokens(
            tfrecord.read_samples(dataset.files(spark), spec, on_fault="fail")
        )
        .groupBy("split", "slot")
        .agg(
            count_if(is_first_token_row()).alias("n_begun"),
            F.sum(unpack_value(col("token"))).alias("id_sum"),
        )
        .groupBy("split")
        .agg(
            F.sum("n_begun").alias("n_records"),
            expr("map_from_entries(collect_list((slot, id_sum))) AS id_sums"),
        )
    )
    return (
        literal_table(
            spark, rows, "split string, feature string, slot int, stray_files bigint"
        )
        .join(shard_stats, "split", "left")
        .join(
            manifest.manifest_entries(manifest.read_manifests(spark, dataset.manifest)),
            "feature",
            "left",
        )
        .join(
            load_vocabulary(spark, dataset.vocabulary).groupBy("feature").count(),
            "feature",
            "left",
        )
        .selectExpr(
            "split",
            "feature",
            "coalesce(n_records, 0) AS n_records",
            "coalesce(try_element_at(id_sums, slot), 0) AS id_sum",
            f"if(split = '{TRAIN}', train_rows, valid_rows) AS manifest_rows",
            "max_id AS manifest_max_id",
            "coalesce(count, 0) AS vocabulary_rows",
            "stray_files",
        )
    )
