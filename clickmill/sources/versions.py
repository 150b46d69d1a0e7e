"""Versioned directories that become visible only once they are committed.

Models, checkpoints and merged tables are all stored this way. A job that fails mid-write
leaves earlier versions intact, and the next attempt overwrites its partial output.
Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from clickmill.sources.literal import literal_table
from clickmill.sources.storage import Storage

# Number of versions in one tier that are compacted into a single version of the next tier.
_TIER_SIZE = 4


class VersionedFolder:
    """Stores version ``n`` in ``root/n``. It is committed once the marker ``root/_committed/n`` exists."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.storage = Storage.of(spark)
        self.root = root.rstrip("/")
        self._markers = f"{self.root}/_committed"

    def path(self, version: int) -> str:
        return f"{self.root}/{version}"

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            int(name) for name in self.storage.names(self._markers) if name.isdecimal()
        )

    def newest(self) -> int | None:
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        return (self.newest() or 0) + 1

    def has(self, version: int) -> bool:
        return self.storage.exists(f"{self._markers}/{version}")

    def note(self, version: int) -> str:
        return self.storage.read_text(f"{self._markers}/{version}")

    @contextmanager
    def writing(self, version: int, metadata: str = "") -> Iterator[str]:
        """Yield the path of a new version, and commit it with ``metadata`` if the block exits without an error."""
        if self.has(version):
            raise FileExistsError(
                f"version {version} of {self.root} exists and cannot be changed"
            )
        yield self.path(version)
        self.storage.write_text(f"{self._markers}/{version}", metadata)


class VersionedTable(VersionedFolder):
    """A versioned Parquet table. Versions are either full snapshots or increments that are read together."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        super().__init__(spark, root)
        self.schema = schema

    def commit(
        self, df: DataFrame, version: int | None = None, metadata: str = ""
    ) -> None:
        with self.writing(
            self.next_version() if version is None else version, metadata
        ) as path:
            df.to(StructType.fromDDL(self.schema)).write.mode("overwrite").parquet(path)

    def read_newest(self) -> DataFrame:
        return self.read(self.versions()[-1:])

    def read_all(self) -> DataFrame:
        return self.read(self.versions())

    def read(self, versions: list[int]) -> DataFrame:
        if not versions:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path, versions))


def get_covering_versions(version: int, tier_size: int = _TIER_SIZE) -> list[int]:
    """Return the minimal list of versions that together contain loads 1 through ``version``.

    The number of loads in a version is the largest power of the tier size that divides its version number.
    """
    n_loads = 1
    while version and version % (n_loads * tier_size) == 0:
        n_loads *= tier_size
    return (
        [*get_covering_versions(version - n_loads, tier_size), version]
        if version
        else []
    )


def get_versions_to_compact(version: int, tier_size: int = _TIER_SIZE) -> list[int]:
    """Return the earlier versions whose rows are compacted into ``version``."""
    return sorted(
        set(get_covering_versions(version - 1, tier_size))
        - set(get_covering_versions(version, tier_size))
    )


class MergedTable(VersionedTable):
    """An incrementally loaded table that uses tiered compaction to avoid a full rewrite on each load.

    ``combine`` reduces the rows of each key to one row and must be associative. A load writes only its
    own rows. Every 4th load also compacts the previous three, every 16th the three compacted versions
    before those, and so on. After ``n`` loads, a row has been written at most ``1 + log4(n)`` times,
    and the table spans at most three times that many directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, root, schema)
        self._combine = combine

    def merge(self, df: DataFrame, metadata: str = "") -> None:
        version = self.next_version()
        self.commit(
            self._combine(self.read(get_versions_to_compact(version)).unionByName(df)),
            version,
            metadata,
        )

    def current(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered by a semi join on all columns of ``keys_df``."""
        versions = get_covering_versions(self.newest() or 0)
        df = (
            self.read(versions)
            if keys_df is None
            else self.read(versions).join(keys_df, keys_df.columns, "left_semi")
        )
        return self._combine(df) if len(versions) > 1 else df


class UpsertTable(MergedTable):
    """A ``MergedTable`` that upserts by ``key``, keeping the row from the latest load."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: Sequence[str]
    ) -> None:
        def get_latest_records(df: DataFrame) -> DataFrame:
            value_struct = struct(*(name for name in df.columns if name not in key))
            return (
                df.groupBy(*key)
                .agg(max_by(value_struct, "load_no").alias("row"))
                .select(*key, "row.*")
            )

        super().__init__(spark, root, f"{schema}, load_no bigint", get_latest_records)

    def merge(self, df: DataFrame, metadata: str = "") -> None:
        super().merge(df.withColumn("load_no", lit(self.next_version())), metadata)

    def current(self, keys_df: DataFrame | None = None) -> DataFrame:
        return super().current(keys_df).drop("load_no")
