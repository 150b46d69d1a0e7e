"""Read and write TFRecord files of ``Example`` messages in Spark tasks, without a connector JAR."""

from clickmill.sources.tfrecord.framing import SUFFIX
from clickmill.sources.tfrecord.reader import (
    RecordError,
    check_files,
    list_every_file,
    list_files,
    read_examples,
    read_payloads,
    read_tfrecords,
    record_files,
    unfit_records,
    watch_files,
)
from clickmill.sources.tfrecord.samples import read_samples, write_samples
from clickmill.sources.tfrecord.types import type_names
from clickmill.sources.tfrecord.writer import (
    is_storable,
    write_payloads,
    write_tfrecords,
)

__all__ = [
    "SUFFIX",
    "RecordError",
    "check_files",
    "is_storable",
    "list_every_file",
    "list_files",
    "read_examples",
    "read_payloads",
    "read_samples",
    "read_tfrecords",
    "record_files",
    "type_names",
    "unfit_records",
    "watch_files",
    "write_payloads",
    "write_samples",
    "write_tfrecords",
]
