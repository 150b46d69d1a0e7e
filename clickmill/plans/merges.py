"""Incrementally loaded tables. Merges are atomic: an interrupted merge leaves the table unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.features import FeatureSpec
from clickmill.operators.history import latest_entries, run_name
from clickmill.operators.vocabulary import build_new_entries
from clickmill.sources import vocabulary_store
from clickmill.sources.tables import SCHEMAS
from clickmill.sources.versions import MergedTable, VersionedTable


class VocabularyTable(VersionedTable):
    """An append-only vocabulary. Each version stores only its new entries, and existing ids never change."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, vocabulary_store.SCHEMA)

    def start_from(self, vocabulary: DataFrame) -> None:
        """Commit ``vocabulary`` as the initial version, unless the table already has one."""
        if self.newest() is None:
            self.commit(vocabulary)

    def merge(self, samples: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Append the samples' out-of-vocabulary values and return the new entries."""
        self.commit(build_new_entries(samples, self.read_all(), spec))
        return self.read_newest()


class RunTable:
    """Run history deduplicated to the latest entry per run, epoch and metric, with the run name added."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergedTable(
            spark, folder, f"{SCHEMAS['run_history']}, run_name string", latest_entries
        )

    def merge(self, entries: DataFrame) -> None:
        """Upsert a batch of history entries. Merges are idempotent and order-independent."""
        self._table.merge(entries.withColumn("run_name", run_name()))

    def read(self) -> DataFrame:
        return self._table.current().to(StructType.fromDDL(self._table.schema))
