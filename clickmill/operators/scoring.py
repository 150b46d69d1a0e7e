"""Predict click probabilities with a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from clickmill.features import FeatureSpec
from clickmill.models.bags import EmbeddingBags, WeightRows
from clickmill.models.click import ClickNetwork
from clickmill.models.tensors import cast, sigmoid, balanced_slices
from clickmill.operators.blocks import Block, TokenLookupTable, Samples, map_with_tables
from clickmill.operators.embeddings import EMBEDDING_SIZE, key_by_id, key_by_value

_SAMPLES_PER_BATCH = 2048


class Scorer:
    """Scores the ``tokens`` of each sample using a network and its weight lookup table."""

    def __init__(
        self,
        network: ClickNetwork,
        weights: TokenLookupTable,
        spec: FeatureSpec,
        unknown_is_missing: bool = False,
    ) -> None:
        self._weights = weights
        self._spec = spec
        self._unknown_is_missing = unknown_is_missing
        float64_network = network.with_tensors(cast(network.tensors, np.float64))
        self._network = weights.context.broadcast(
            replace(float64_network, scores_only=True)
        )

    def _evaluator(self) -> Callable[[Block, WeightRows], dict[str, np.ndarray]]:
        """Build the executor-side function that computes the network's terms for each sample in a block."""
        # Capture only these in the closure: the scorer itself holds a DataFrame and cannot be serialized.
        network = self._network
        spec = self._spec
        unknown_is_missing = self._unknown_is_missing

        def evaluate(block: Block, rows: WeightRows) -> dict[str, np.ndarray]:
            batches = (
                block["tokens"][batch_slice]
                for batch_slice in balanced_slices(len(block), _SAMPLES_PER_BATCH)
            )
            outputs = [
                network.value.terms(
                    EmbeddingBags.of(batch, spec, rows, unknown_is_missing), rows.cells
                )
                for batch in batches
            ]
            return {
                term: np.concatenate([output[term] for output in outputs])
                for term in outputs[0]
            }

        return evaluate

    def score(self, samples: Samples, terms: Sequence[str] = ()) -> DataFrame:
        """Replace ``tokens`` with a ``NAME_term`` column for each of ``terms``, then the click ``probability``."""
        output_cols = [*(f"{term}_term" for term in terms), "probability"]
        evaluate = self._evaluator()

        def score_block(block: Block, rows: WeightRows) -> Block:
            values = evaluate(block, rows)
            return _with_scores(
                block,
                output_cols,
                [*(values[term] for term in terms), sigmoid(values["logit"])],
            )

        return self._weights.map(
            samples, score_block, _scored_schema(samples, output_cols)
        )

    @staticmethod
    def side_by_side(samples: Samples, scorers: Mapping[str, Scorer]) -> DataFrame:
        """Replace ``tokens`` with a probability column named after each scorer, in a single pass over the samples."""
        output_cols = list(scorers)
        evaluators = [scorer._evaluator() for scorer in scorers.values()]

        def score_block(block: Block, *rows_per_scorer: WeightRows) -> Block:
            logits = (
                evaluate(block, rows)["logit"]
                for evaluate, rows in zip(evaluators, rows_per_scorer)
            )
            return _with_scores(block, output_cols, list(map(sigmoid, logits)))

        tables = [scorer._weights for scorer in scorers.values()]
        return map_with_tables(
            samples, tables, score_block, _scored_schema(samples, output_cols)
        )


def _scored_schema(samples: Samples, names: Sequence[str]) -> StructType:
    return StructType(
        [
            *samples.drop("tokens").schema,
            *(StructField(name, DoubleType()) for name in names),
        ]
    )


def _with_scores(
    block: Block, names: Sequence[str], columns: Sequence[np.ndarray]
) -> Block:
    scored_block = block.drop_columns("tokens")
    for name, column in zip(names, columns):
        scored_block = scored_block.append_column(name, pa.array(column))
    return scored_block


@dataclass(frozen=True)
class ClickModel:
    """A network with its feature spec, embedding table and an optional vocabulary for scoring raw logs."""

    network: ClickNetwork
    spec: FeatureSpec
    embeddings: DataFrame
    vocabulary: DataFrame | None = None
    embedding_size: int = EMBEDDING_SIZE

    @property
    def weights(self) -> DataFrame:
        return key_by_id(self.embeddings, self.spec, self.embedding_size)

    def without_deep_layers(self) -> ClickModel:
        """Return a factorization machine built from this model's bias and embeddings."""
        return replace(
            self, network=ClickNetwork("fm", {"bias": self.network.tensors["bias"]})
        )

    def id_scorer(self) -> Scorer:
        """Create a scorer for encoded samples."""
        return Scorer(
            self.network,
            TokenLookupTable(self.weights, self.spec, np.float64),
            self.spec,
        )

    def value_scorer(self) -> Scorer:
        """Create a scorer for raw samples. Out-of-vocabulary values are treated as missing."""
        if self.vocabulary is None:
            raise ValueError(
                f"model {self.network.name!r} has no vocabulary and can score only encoded samples"
            )
        weights_df = key_by_value(self.weights, self.vocabulary, self.spec).drop(
            "value_id"
        )
        table = TokenLookupTable(
            weights_df,
            self.spec,
            np.float64,
            most_rows=self.vocabulary.count() + len(self.spec),
        )
        return Scorer(self.network, table, self.spec, unknown_is_missing=True)
