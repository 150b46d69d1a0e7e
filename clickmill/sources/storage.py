"""File-level I/O for formats that Spark has no reader or writer for.

Paths resolve as they do in Spark: those without a scheme use the default file system,
and ``s3a://`` paths use the session's object store settings.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import permutations, product

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?=/)(?://(?P<host>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
_S3_SCHEMES = ("s3", "s3a")
# Decoding a list column uses several times as much memory as the batch being decoded.
_ROWS_PER_BATCH = 1024

# Hadoop config key for each ``ObjectStoreConfig`` field, without the ``fs.s3a.`` prefix.
_S3A_SETTINGS = {
    "endpoint": "endpoint",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "path_style": "path.style.access",
    "region": "endpoint.region",
    "session_token": "session.token",
    "ssl": "connection.ssl.enabled",
}


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Connection settings for an S3-compatible store. Without keys, the machine's default credentials are used."""

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True
    region: str | None = None
    session_token: str | None = field(default=None, repr=False)
    ssl: bool | None = None

    @classmethod
    def of_bucket(cls, settings: Mapping[str, str], bucket: str) -> ObjectStoreConfig:
        """Build a config from Hadoop settings without the ``fs.s3a.`` prefix. Per-bucket settings take precedence."""
        prefix = f"bucket.{bucket}."
        values = {
            key: settings.get(prefix + name, settings.get(name))
            for key, name in _S3A_SETTINGS.items()
        }
        path_style, ssl = (
            str(values[key]).strip().lower() for key in ("path_style", "ssl")
        )
        return cls(
            **values | {"path_style": path_style == "true", "ssl": ssl != "false"}
        )

    def hadoop_options(self) -> dict[str, str]:
        """Return the settings as Spark reader or writer options."""
        values = {
            f"fs.s3a.{name}": getattr(self, key) for key, name in _S3A_SETTINGS.items()
        }
        options = {
            name: str(value).lower() if isinstance(value, bool) else value
            for name, value in values.items()
        }
        return {name: value for name, value in options.items() if value}

    def arrow_options(self) -> dict[str, str | bool | None]:
        """Return the settings as keyword arguments for PyArrow's ``S3FileSystem``."""
        return {
            "endpoint_override": self.endpoint,
            "scheme": "http" if self.ssl is False else "https",
            "region": self.region,
            "access_key": self.access_key,
            "secret_key": self.secret_key,
            "session_token": self.session_token,
            "force_virtual_addressing": not self.path_style,
        }


@cache
def _s3_file_system(store_config: ObjectStoreConfig) -> pafs.FileSystem:
    return pafs.S3FileSystem(**store_config.arrow_options())


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by the session's readers, including session-level overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path for ``uri``. Unlike ``Storage``, these cannot be serialized to tasks."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(_hadoop_conf(spark)), path


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a pattern, using Spark's glob rules."""
    file_system, path = hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    if not matches:
        raise FileNotFoundError(f"nothing matches {pattern}")
    return [match.getPath().toString() for match in matches]


@dataclass(frozen=True)
class Storage:
    """A serializable handle to a session's file systems, for use in tasks."""

    default_uri: str = "file:///"
    s3_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> Storage:
        conf = _hadoop_conf(spark)
        key_pattern = "|".join(map(re.escape, _S3A_SETTINGS.values()))
        matches = conf.getValByRegex(rf"^fs\.s3a\.(bucket\..+\.)?({key_pattern})$")
        settings = {
            name.removeprefix("fs.s3a."): matches[name]
            for name in matches.keySet().toArray()
        }
        return cls(conf.get("fs.defaultFS"), settings)

    def locate(self, uri: str) -> tuple[str, str, str]:
        """Split a URI into its scheme, host or bucket, and normalized absolute path."""
        scheme, host, path = _URI.fullmatch(uri).groups()
        if scheme is None:
            scheme, host, _ = _URI.fullmatch(self.default_uri).groups()
            if scheme != "file" and not path.startswith("/"):
                raise ValueError(f"{uri!r} must be an absolute path")
        return scheme, host or "", posixpath.abspath(path or "/")

    def resolve(self, uri: str) -> tuple[pafs.FileSystem, str]:
        scheme, host, path = self.locate(uri)
        if scheme == "file":
            return pafs.LocalFileSystem(), path
        if scheme in _S3_SCHEMES:
            return (
                _s3_file_system(ObjectStoreConfig.of_bucket(self.s3_settings, host)),
                host + path,
            )
        file_system, base = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
        return file_system, base.rstrip("/") + path

    def contains(self, directory: str, uri: str) -> bool:
        """Return whether ``uri`` is ``directory`` or a path under it."""
        *parent_fs, parent_path = self.locate(directory)
        *child_fs, child_path = self.locate(uri)
        return (
            parent_fs == child_fs
            and posixpath.commonpath([parent_path, child_path]) == parent_path
        )

    def require_separate(
        self, output_paths: Sequence[str], kept: Sequence[str]
    ) -> None:
        """Raise ``ValueError`` if overwriting an output would delete another output or an input in ``kept``."""
        for output_path, other_path in [
            *permutations(output_paths, 2),
            *product(output_paths, kept),
        ]:
            if self.contains(output_path, other_path):
                raise ValueError(
                    f"the job replaces {output_path}, so that must not hold {other_path}"
                )

    def exists(self, uri: str) -> bool:
        file_system, path = self.resolve(uri)
        return file_system.get_file_info(path).type != pafs.FileType.NotFound

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
        file_system, path = self.resolve(directory)
        entries = file_system.get_file_info(
            pafs.FileSelector(path, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)

    def files(self, uri: str) -> list[tuple[str, int]]:
        """List the path and size of a file, or recursively of every file in a directory."""
        file_system, path = self.resolve(uri)
        info = file_system.get_file_info(path)
        entries = (
            [info]
            if info.is_file
            else file_system.get_file_info(pafs.FileSelector(path, recursive=True))
        )
        return [
            (uri.rstrip("/") + entry.path.removeprefix(path), entry.size)
            for entry in entries
            if entry.is_file
        ]

    def open(self, uri: str) -> pa.NativeFile:
        file_system, path = self.resolve(uri)
        return file_system.open_input_file(path)

    def create(self, uri: str) -> pa.NativeFile:
        file_system, path = self.resolve(uri)
        file_system.create_dir(posixpath.dirname(path))
        return file_system.open_output_stream(path, compression=None)

    def rename(self, source: str, target: str) -> None:
        file_system, path = self.resolve(source)
        file_system.move(path, self.resolve(target)[1])

    def read_text(self, uri: str) -> str:
        with self.open(uri) as file:
            return file.read().decode()

    def write_text(self, uri: str, text: str) -> None:
        """Write a small text file atomically, so that readers never see a partial write."""
        directory, name = posixpath.split(uri)
        temp_uri = posixpath.join(directory, f".{name}.{uuid.uuid4().hex}")
        with self.create(temp_uri) as file:
            file.write(text.encode())
        self.rename(temp_uri, uri)

    def read_parquet(self, uri: str) -> pa.Table:
        file_system, path = self.resolve(uri)
        dataset = ds.dataset(path, filesystem=file_system)
        batches = []
        for file_path in dataset.files:
            with file_system.open_input_file(file_path) as file:
                batches += pq.ParquetFile(file).iter_batches(
                    _ROWS_PER_BATCH, use_threads=False
                )
        return pa.Table.from_batches(batches, dataset.schema)

    def scan_parquet(
        self, uri: str, columns: list[str], predicate: pc.Expression
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of rows that match ``predicate``, file by file. A missing table yields nothing."""
        if self.exists(uri):
            file_system, path = self.resolve(uri)
            for fragment in ds.dataset(path, filesystem=file_system).get_fragments():
                yield from fragment.to_batches(
                    columns=columns,
                    filter=predicate,
                    batch_readahead=1,
                    use_threads=False,
                )

    def write_parquet(self, uri: str, table: pa.Table) -> None:
        with self.create(uri) as file:
            pq.write_table(table, file, use_dictionary=False)


class TempFolder:
    """A randomly named temporary directory. This library only deletes directories whose random names it generated."""

    def __init__(self, storage: Storage, parent: str, prefix: str) -> None:
        self._storage = storage
        self.key = uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{prefix}{self.key}"

    def delete(self) -> None:
        if self._storage.exists(self.path):
            file_system, path = self._storage.resolve(self.path)
            file_system.delete_dir(path)
