"""Versioned model storage: ``root/NAME/VERSION`` holds a model's tensors and, for a click model, its tables."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickmill.features import Feature, FeatureSpec
from clickmill.models.click import ClickNetwork
from clickmill.models.tensors import Tensors
from clickmill.operators.scoring import ClickModel
from clickmill.runtime import run_concurrently
from clickmill.sources.storage import Storage
from clickmill.sources.versions import VersionedFolder


def _table_to_tensors(table: pa.Table) -> Tensors:
    rows = zip(
        table["tensor_name"].to_pylist(), table["shape"].to_pylist(), table["cells"]
    )
    return {
        name: np.array(elements.values).reshape(shape) for name, shape, elements in rows
    }


def write_tensors(storage: Storage, directory: str, tensors: Tensors) -> None:
    """Write one Parquet row per tensor with its shape and flattened values, preserving their precision."""
    columns = {
        "tensor_name": list(tensors),
        "shape": pa.array(
            [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
        ),
        "cells": [tensor.ravel() for tensor in tensors.values()],
    }
    storage.write_parquet(f"{directory}/tensors.parquet", pa.table(columns))


def read_tensors(storage: Storage, directory: str) -> Tensors:
    return _table_to_tensors(storage.read_parquet(f"{directory}/tensors.parquet"))


def stored_tensors(dense_weights: DataFrame, name: str, version: int) -> Tensors:
    """Load the tensors of one model version from a table with one row per model, version and tensor."""
    table = dense_weights.where(
        (col("model_name") == name) & (col("model_version") == version)
    ).toArrow()
    if not len(table):
        raise KeyError(f"there is no version {version} of model {name!r}")
    return _table_to_tensors(table)


class TensorsByVersion(Mapping[int, Tensors]):
    """A mapping from model version to tensors, loaded lazily with ``stored_tensors``."""

    def __init__(self, dense_weights: DataFrame, name: str) -> None:
        self._read = partial(stored_tensors, dense_weights, name)
        versions_df = (
            dense_weights.where(col("model_name") == name)
            .select("model_version")
            .distinct()
        )
        self._versions = sorted(row.model_version for row in versions_df.collect())

    def __getitem__(self, version: int) -> Tensors:
        return self._read(version)

    def __iter__(self) -> Iterator[int]:
        return iter(self._versions)

    def __len__(self) -> int:
        return len(self._versions)


@dataclass(frozen=True)
class SavedModel:
    """The contents of a model version. Leave ``version`` as ``None`` to save it as the next version."""

    name: str
    tensors: Tensors
    version: int | None = None
    settings: dict = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_click_model(
        cls, model: ClickModel, version: int | None = None
    ) -> SavedModel:
        settings = {
            "features": [astuple(feature) for feature in model.spec],
            "embedding_size": model.embedding_size,
            "attention_heads": model.network.attention_heads,
        }
        tables = {"embeddings": model.embeddings}
        if model.vocabulary is not None:
            tables["vocabulary"] = model.vocabulary.select(
                "feature", "raw_value", "value_id"
            )
        return cls(model.network.name, model.network.tensors, version, settings, tables)

    def as_click_model(self) -> ClickModel:
        return ClickModel(
            ClickNetwork(self.name, self.tensors, self.settings["attention_heads"]),
            FeatureSpec(Feature(*feature) for feature in self.settings["features"]),
            self.tables["embeddings"],
            self.tables.get("vocabulary"),
            self.settings["embedding_size"],
        )


class ModelStore:
    """A store of immutable model versions. Incomplete versions are never loaded."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def versions(self, name: str) -> list[int]:
        return self._folder(name).versions()

    def save(self, model: SavedModel) -> int:
        """Save a model and return its version."""
        folder = self._folder(model.name)
        version = folder.next_version() if model.version is None else model.version
        schemas = {name: df.schema.jsonValue() for name, df in model.tables.items()}
        with folder.writing(version) as path:
            writers = {
                f"{path}/{name}": df.write.mode("overwrite")
                for name, df in model.tables.items()
            }
            run_concurrently(
                self.spark,
                *(
                    partial(writer.parquet, target)
                    for target, writer in writers.items()
                ),
            )
            write_tensors(folder.storage, path, model.tensors)
            folder.storage.write_text(
                f"{path}/model.json",
                json.dumps({"settings": model.settings, "tables": schemas}),
            )
        return version

    def load(self, name: str, version: int | None = None) -> SavedModel:
        """Load a model version, defaulting to the highest version number."""
        folder = self._folder(name)
        version = folder.newest() if version is None else version
        if version is None or not folder.has(version):
            raise FileNotFoundError(
                f"{folder.root} has no such complete version, only {folder.versions()}"
            )
        path = folder.path(version)
        metadata = json.loads(folder.storage.read_text(f"{path}/model.json"))
        tables = {
            table_name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{table_name}"
            )
            for table_name, schema in metadata["tables"].items()
        }
        return SavedModel(
            name,
            read_tensors(folder.storage, path),
            version,
            metadata["settings"],
            tables,
        )

    def save_and_reload(self, model: SavedModel) -> SavedModel:
        """Save and reload a model, so that evaluation uses the same artifact that will be served."""
        return self.load(model.name, self.save(model))
