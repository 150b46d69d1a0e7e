"""Python worker peak memory stays bounded regardless of input size. All test rows are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickmill.features import FeatureSpec
from clickmill.models import images
from clickmill.models.bags import WeightRows
from clickmill.operators import encoding
from clickmill.plans import image_classifier
from clickmill.queries import inputs
from clickmill.sources.storage import Storage
from clickmill.sources.tfrecord import reader
from clickmill.streaming.predictions import RecordScorer
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import token
from tests.support.plain_records import encode_example, frame


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encode_block_peak_memory_is_close_to_output_size():
    values = token(51, 0) + np.arange(50_000 * 20) % 100
    block = pa.table(
        {"tokens": pa.ListArray.from_arrays(np.arange(0, len(values) + 1, 20), values)}
    )
    entries = WeightRows.of(values[:100], values[:100, None] + 1)
    encoded, peak_bytes = measure_peak_memory(
        lambda: encoding._encode_block(FeatureSpec.of(multi={51: 2}), block, entries)
    )
    assert encoded["tokens"].to_pylist() == (values + 1).reshape(-1, 20).tolist()
    assert peak_bytes < 1.5 * values.nbytes


@pytest.fixture
def few_files_at_once(monkeypatch):
    """Patch the TFRecord reader to raise MemoryError if an input batch exceeds 4 MB."""
    original_map_batches = reader.map_batches

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_batches_with_size_check(df, func, schema):
        return original_map_batches(
            df, lambda batches: func(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(reader, "map_batches", map_batches_with_size_check)


def replicate_file_rows(spark, content, n_files):
    file_df = spark.createDataFrame([(content,)], "content binary").coalesce(1)
    replicated_df = file_df.selectExpr(
        f"explode(sequence(1, {n_files})) AS no", "content"
    )
    return replicated_df.selectExpr("no || '.tfrecords' AS file_path", "content")


@pytest.mark.usefixtures("few_files_at_once")
def test_record_scorer_reads_files_in_bounded_batches(spark, tables, tmp_path):
    model = inputs.load_click_model(spark, tables, "deepfm")
    record = encode_example(dict.fromkeys(["label", *model.spec.names], [1]))
    files_df = replicate_file_rows(spark, frame(record) + 256 * frame(bytes(1024)), 120)
    files_df.write.parquet(f"{tmp_path}/files")
    job = RecordScorer(spark, f"{tmp_path}/job")
    job.start(
        spark.readStream.schema(files_df.schema).parquet(f"{tmp_path}/files"), model
    ).awaitTermination()
    assert job.read().count() == 120


def test_image_evaluation_does_not_materialize_full_block_as_floats():
    pixels = np.ones(8192 * 784, np.int16)
    tensors = images.init_tensors(784, 10, seed=0)
    block = pa.table(
        {
            "features": pa.ListArray.from_arrays(784 * np.arange(8193), pixels),
            "label": [3] * 8192,
        }
    )
    sums, peak_bytes = measure_peak_memory(
        lambda: image_classifier._evaluate_block(tensors, block)
    )
    assert sums["loss"] == pytest.approx(
        8192 * image_classifier._evaluate_block(tensors, block[:1])["loss"]
    )
    assert peak_bytes < pixels.nbytes


def test_small_records_are_decoded_in_bounded_batches():
    files = pa.record_batch(
        {"file_path": ["a", "b"], "content": [50_000 * frame(b"x"), frame(b"y")]}
    )
    batches = list(reader._iter_frame_batches(files, Storage()))
    assert pa.Table.from_batches(batches)["record_no"].to_pylist() == [
        *range(50_000),
        0,
    ]
    assert max(map(len, batches)) < 15_000


@pytest.mark.usefixtures("few_files_at_once")
def test_files_are_validated_in_bounded_batches(spark):
    status_df = reader.check_files(
        replicate_file_rows(spark, 256 * frame(bytes(1024)), 40)
    )
    assert_rows_equal(status_df.select("status", "n_frames"), [("ok", 256)] * 40)
