"""Mix sources to target weights in fixed-size token blocks, using Sainte-Lague apportionment.

Each source's documents are put in a seeded random order and repeated for each epoch, forming a token
stream that is split into blocks. The highest-quotient method allocates the number of blocks per
source, and how many of those go to each shard. Blocks are taken from the start of the stream, which
gives a random sample of documents in which none repeats until all have appeared, and at most one is
truncated. A seeded permutation then assigns the blocks to shards according to their quotas.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    explode,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clickmill.llm.apportionment import allocate_capped_shares, sainte_lague
from clickmill.llm.arrays import lists
from clickmill.llm.frames import (
    AliasedFrame,
    broadcast_if_small,
    map_text_blocks,
    shuffle_partitions,
)
from clickmill.llm.texts import count_words
from clickmill.runtime import max_broadcast_rows
from clickmill.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    function that takes all sources (sorted by code point, nulls last) and returns their weights.
    ``budget`` is the size of the mix as a multiple of the corpus token count, and no token is used more
    than ``max_epochs`` times. The block size is ``block_tokens``, reduced if a source below its epoch cap
    would otherwise have a target of fewer than ``min_blocks`` blocks.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 16
    block_tokens: int = 2048
    min_blocks: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.shards, self.block_tokens, self.min_blocks) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and epochs, shards and blocks must be positive"
            )

    def weights_of(self, sources: list[str | None]) -> list[Fraction]:
        weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        if len(weights) != len(sources) or any(weight < 0 for weight in weights):
            raise ValueError("every source needs a weight that is not negative")
        return list(map(Fraction, weights))


@dataclass(frozen=True)
class Allocation:
    """Token ``targets`` per source, and block ``quotas`` indexed by source and shard."""

    targets: list[Fraction]
    block_tokens: int
    quotas: np.ndarray

    @classmethod
    def of(
        cls, recipe: Recipe, sources: list[str | None], sizes: list[int]
    ) -> Allocation:
        caps = [recipe.max_epochs * size for size in sizes]
        targets = allocate_capped_shares(
            Fraction(recipe.budget) * sum(sizes), recipe.weights_of(sources), caps
        )
        # A capped source contributes its whole stream, including a final partial block. The others share the rest.
        uncapped_targets = [
            target if target < cap else 0 for target, cap in zip(targets, caps)
        ]
        block_tokens = max(
            1,
            min(
                [
                    recipe.block_tokens,
                    *(
                        target // recipe.min_blocks
                        for target in uncapped_targets
                        if target
                    ),
                ]
            ),
        )
        apportioned = sainte_lague(
            uncapped_targets, round(Fraction(sum(uncapped_targets), block_tokens))
        )
        requested = (
            count if target < cap else math.inf
            for count, target, cap in zip(apportioned, targets, caps)
        )
        totals = [
            min(count, math.ceil(Fraction(cap, block_tokens)))
            for count, cap in zip(requested, caps)
        ]
        # No allocation shrinks as the total grows (house monotonicity), so successive differences are the shard quotas.
        cumulative = [
            sainte_lague(totals, sum(totals) * shard // recipe.shards)
            for shard in range(recipe.shards + 1)
        ]
        return cls(
            targets, block_tokens, np.diff(np.array(cumulative, np.int64), axis=0).T
        )


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    size_column: str | None = None,
) -> DataFrame:
    """Select the tokens each document contributes to the mix, and assign them to blocks and shards.

    ``size_column`` holds token counts. If omitted, tokens are counted by splitting on ASCII whitespace.

    Adds ``size``, ``source_size``, the source's ``target``, ``taken`` (selected tokens, including
    repeats) and ``pieces``. Each piece is a range of ``tokens`` tokens, beginning at document offset
    ``start``, that falls in one ``block`` of its source, along with that block's ``shard``.

    Null is treated as a separate source. Null or empty texts, and null or negative counts, have size 0
    and contribute nothing. Rows with null or duplicate ids are treated as ordinary documents. Empty
    input returns an empty DataFrame. The result is deterministic for the same rows and seed, regardless
    of partitioning. The quota table (sources times shards) must fit within the session's broadcast
    limit. Long texts span multiple blocks. Other columns are preserved unless an output column has the
    same name.
    """
    aliased = AliasedFrame(docs)
    if size_column:
        sized = aliased.rows.withColumn(
            "size", greatest(aliased[size_column].cast("long"), lit(0))
        )
    else:
        sized = map_text_blocks(
            aliased.rows,
            lambda texts: (count_words(texts),),
            "size long",
            aliased.text(text_column),
        )
    source = make_valid_utf8(aliased[source_column].cast("string"))
    keyed = sized.withColumns(
        {
            "source": struct(source.alias("name")),
            "draw": xxhash64(
                lit(recipe.seed),
                aliased[id_column],
                aliased[size_column or text_column],
            ),
        }
    )
    # Compute each source's running total in slices of the sort key range, so that large sources do not cause skew.
    sliced = keyed.withColumn(
        "slice",
        shiftright("draw", 62 - shuffle_partitions(docs.sparkSession).bit_length()),
    )
    slice_sizes = materialize(
        sliced.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    slice_starts = slice_sizes.select(
        "source",
        "slice",
        _cumulative_size_before(["source"], col("slice")).alias("slice_start"),
    )
    offset_in_slice = _cumulative_size_before(
        ["source", "slice"], col("draw"), aliased.tie_break(text_column)
    )
    offsets = sliced.withColumn("offset", offset_in_slice).join(
        broadcast_if_small(slice_starts), ["source", "slice"]
    )
    offsets = offsets.withColumn("offset", col("slice_start") + col("offset"))

    plan, block_tokens = _build_mix_plan(slice_sizes, recipe)
    mixed = offsets.join(broadcast(plan), "source").withColumn(
        "pieces", _split_into_blocks(recipe.max_epochs, block_tokens)
    )
    selected_tokens = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, piece: acc + piece["tokens"]
    )
    return aliased.restore(
        mixed.withColumn("taken", selected_tokens),
        "size",
        "source_size",
        "target",
        "taken",
        "pieces",
    )


def mixed_documents(
    docs: DataFrame,
    recipe: Recipe,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as many times as ``mix_sources`` selects it.

    A source's final, truncated document is included in full if at least half of its tokens are selected.
    """
    aliased = AliasedFrame(docs)
    input_columns = {
        "source": aliased[source_column],
        "doc_id": aliased[id_column],
        "text": aliased[text_column],
    }
    mixed = mix_sources(aliased.rows.withColumns(input_columns), recipe)
    n_copies = F.round(try_divide("taken", "size")).cast("int")
    return aliased.restore(
        mixed.withColumn("copy", explode(array_repeat(lit(0), n_copies)))
    )


def _cumulative_size_before(partition_by: list[str], *order_by: Column) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _build_mix_plan(slice_sizes: DataFrame, recipe: Recipe) -> tuple[DataFrame, int]:
    """Return a DataFrame of shard quotas and block permutation parameters per source, and the block size."""
    limit = max_broadcast_rows(slice_sizes, width=recipe.shards + 6)
    totals = slice_sizes.groupBy("source.name").sum("size").limit(limit + 1).collect()
    if len(totals) > limit:
        raise ValueError(
            f"the quotas of over {limit} sources in {recipe.shards} shards exceed the broadcast limit"
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    sources = [row[0] for row in totals]
    sizes = [row[1] for row in totals]
    allocation = Allocation.of(recipe, sources, sizes)
    block_counts = allocation.quotas.sum(axis=1)
    permutations = [
        _permutation_params(int(count), f"{recipe.seed}:{name!r}")
        for name, count in zip(sources, block_counts)
    ]
    strides, rotations = np.array(permutations, np.int64).reshape(-1, 2).T
    plan = {
        "source": pa.StructArray.from_arrays(
            [pa.array(sources, pa.string())], ["name"]
        ),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(allocation.targets, np.float64),
        "blocks": block_counts,
        "stride": strides,
        "rotation": rotations,
        "quota_ends": lists(
            np.arange(len(sources) + 1) * recipe.shards,
            allocation.quotas.cumsum(axis=1).ravel(),
        ),
    }
    return (
        slice_sizes.sparkSession.createDataFrame(pa.table(plan)),
        allocation.block_tokens,
    )


def _permutation_params(n: int, seed: str) -> tuple[int, int]:
    """Return parameters such that ``(i * stride + rotation) % n`` permutes ``range(n)`` without 64-bit overflow."""
    rng, n = random.Random(seed), max(n, 1)
    stride = rng.randint(1, min(n, 2**62 // n))
    while math.gcd(stride, n) > 1:
        stride -= 1
    return stride, rng.randrange(n)


def _split_into_blocks(max_epochs: int, block_tokens: int) -> Column:
    def get_block_index(position: Column) -> Column:
        return call_function("div", position, lit(block_tokens))

    def build_epoch_pieces(epoch: Column) -> Column:
        start = epoch * col("source_size") + col("offset")
        end = least(start + col("size"), col("blocks") * block_tokens)

        def build_piece(block: Column) -> Column:
            permuted_index = (block * col("stride") + col("rotation")) % col("blocks")
            piece_start = greatest(start, block * block_tokens)
            return struct(
                F.size(
                    F.filter(
                        "quota_ends", lambda quota_end: quota_end <= permuted_index
                    )
                ).alias("shard"),
                block.alias("block"),
                (piece_start - start).alias("start"),
                (least(end, (block + 1) * block_tokens) - piece_start).alias("tokens"),
            )

        blocks = when(
            start < end, sequence(get_block_index(start), get_block_index(end - 1))
        ).otherwise(array())
        return transform(blocks, build_piece)

    return flatten(transform(sequence(lit(0), lit(max_epochs - 1)), build_epoch_pieces))
