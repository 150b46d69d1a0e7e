"""Approximate nearest neighbour search with multiprobe p-stable LSH, reranked by exact Euclidean distance.

Buckets are hash-partitioned into cells. Each vector is sent to the cell of its bucket in every table,
and each query to the cells of the buckets it probes. A task merges a query's candidates from the
buckets in its cell, scores them and emits only the top k, so the candidate pairs are never shuffled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from clickmill.llm.arrays import changes, lists
from clickmill.llm.frames import (
    AliasedFrame,
    bounded_sample,
    broadcast_if_small,
    choose_group_count,
    apply_per_group,
)
from clickmill.llm.pstable import tune_search_plan
from clickmill.models.tensors import balanced_slices
from clickmill.runtime import map_batches
from clickmill.scratch import materialize
from clickmill.sources.literal import literal_table

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
# Per-task limits on the number of indexed vector elements and the number of queries.
_TILE_VALUES, _TILE_QUERIES = 1 << 21, 2048
_CELL_VALUES = _TILE_VALUES // 2
_ROWS_PER_STEP, _PAIRS_PER_STEP = 4096, 1 << 18

_logger = logging.getLogger(__name__)


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 2048,
    sample_queries: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the distance).

    The index is tuned to the target ``recall`` against brute-force results for at most ``sample_queries``
    queries, and its cost is estimated from at most ``sample_rows`` vectors. The fraction of the corpus
    scanned per query depends on the data: it is small when neighbours are much closer than other rows,
    and large otherwise. A query whose buckets hold fewer than ``k`` rows falls back to brute force.

    Ids are integers. A query never matches a row with its own id, and ties are broken by the smaller
    id. Rows that share an id are deduplicated, keeping the minimum distance. A row is skipped if its id
    or vector is null, or if the vector is all zeros, contains a null or non-finite value, or does not
    have the most common length in the corpus. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if (
        min(k, tables) < 1
        or min(sample_rows, sample_queries) < 8
        or not 0 < recall <= 1
    ):
        raise ValueError(
            "k and the tables must be positive, the samples at least 8, and the recall a share above 0"
        )
    queries, corpus, dimensions = _prepare_search_inputs(
        queries, corpus, k, id_column, vector_column
    )
    n_rows = corpus.count()
    query_sample = _collect_sample(queries, sample_queries, seed)
    if not n_rows or not len(query_sample):
        return _rank_top_k(literal_table(corpus.sparkSession, [], _NEIGHBOUR_SCHEMA), k)

    n_tasks = n_rows * tables * dimensions / _CELL_VALUES
    corpus_sample = _to_matrix(_collect_sample(corpus, sample_rows, seed))
    plan = tune_search_plan(
        _to_matrix(query_sample),
        *_find_ground_truth(query_sample, corpus, k),
        corpus_sample,
        n_rows,
        n_tasks,
        tables,
        recall,
        seed,
    )
    _logger.info(
        "%d probes reach recall %.3f with %.0f candidates a query",
        plan.probes,
        plan.recall,
        plan.candidates,
    )

    n_cells = choose_group_count(
        corpus.sparkSession, n_rows * tables * dimensions, _CELL_VALUES
    )
    index = _assign_to_cells(corpus, plan.tables.buckets, tables * dimensions, n_cells)
    probes = _assign_to_cells(
        queries,
        partial(plan.tables.probes, count=plan.probes),
        plan.probes * dimensions,
        n_cells,
    )
    neighbours = materialize(
        _rank_top_k(_search_cells(probes, index, k, dimensions), k)
    )

    complete_ids = neighbours.where(col("rank") == k).select("query_id")
    incomplete_queries = queries.join(complete_ids.toDF("id"), "id", "left_anti")
    if incomplete_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_ids, "query_id", "left_semi").union(
        _rank_top_k(_brute_force_search(incomplete_queries, corpus, k, dimensions), k)
    )


def exact_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find exact neighbours by blockwise brute force, as ground truth for the recall of ``nearest_neighbours``."""
    queries, corpus, dimensions = _prepare_search_inputs(
        queries, corpus, k, id_column, vector_column
    )
    return _rank_top_k(_brute_force_search(queries, corpus, k, dimensions), k)


def _prepare_search_inputs(
    queries: DataFrame, corpus: DataFrame, k: int, id_column: str, vector_column: str
) -> tuple[DataFrame, DataFrame, int]:
    def select_valid_rows(df: DataFrame) -> DataFrame:
        aliased = AliasedFrame(df)
        rows = aliased.rows.select(
            aliased[id_column].cast("long").alias("id"),
            aliased[vector_column].alias("vector"),
        )
        is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
        return rows.where(
            col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
        )

    queries = select_valid_rows(queries)
    corpus = select_valid_rows(corpus)
    most_common = (
        corpus.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimensions = most_common["size"] if most_common else 1
    has_expected_size = F.size("vector") == dimensions
    # Among identical vectors, only the k + 1 smallest ids can be in a result. Tasks drop the rest before the shuffle.
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    corpus = (
        corpus.where(has_expected_size)
        .withColumn("place", id_rank)
        .where(col("place") <= k + 1)
        .drop("place")
    )
    return queries.where(has_expected_size), materialize(corpus), dimensions


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _collect_sample(rows: DataFrame, size: int, seed: int) -> pa.Table:
    return bounded_sample(rows, lit(1), size, size, seed).toArrow()


def _find_ground_truth(
    query_sample: pa.Table, corpus: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact neighbours of a small query sample as (query indices, vectors), without shuffling the corpus."""
    ids = query_sample["id"].to_numpy()
    queries = _to_matrix(query_sample)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that enter a query's running top k as the partition is scanned."""
        centre = np.median(queries, axis=0)
        top_scores = np.full((len(ids), k), math.inf)
        for batch in _slice_batches(batches, _ROWS_PER_STEP):
            centred = _to_matrix(batch) - centre
            scores = np.square(centred).sum(axis=1) - 2 * (queries - centre) @ centred.T
            scores[ids[:, None] == batch["id"].to_numpy()] = math.inf
            top_scores = np.partition(np.hstack([top_scores, scores]), k - 1, axis=1)[
                :, :k
            ]
            query_indices, row_indices = np.nonzero(
                (scores <= top_scores[:, -1:]) & np.isfinite(scores)
            )
            matches = batch.take(row_indices).append_column(
                "owner", pa.array(query_indices)
            )
            yield matches.append_column(
                "remoteness", pa.array(scores[query_indices, row_indices])
            )

    candidates = map_batches(
        corpus,
        search_partition,
        f"{corpus.schema.toDDL()}, owner long, remoteness double",
    )
    rank = row_number().over(Window.partitionBy("owner").orderBy("remoteness", "id"))
    ground_truth = (
        candidates.withColumn("place", rank).where(col("place") <= k).toArrow()
    )
    return ground_truth["owner"].to_numpy(), (
        _to_matrix(ground_truth) if len(ground_truth) else queries[:0]
    )


def _assign_to_cells(
    rows: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    values_per_row: int,
    n_cells: int,
) -> DataFrame:
    """Replicate each row to every ``cell`` that contains any of its ``buckets``.

    ``values_per_row`` is an upper bound on the number of vector elements across all copies of a row.
    """

    def replicate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(
            batches, min(_ROWS_PER_STEP, math.ceil(_TILE_VALUES / values_per_row))
        ):
            buckets = bucket_fn(_to_matrix(batch)).view(np.int64)
            buckets = np.take_along_axis(
                buckets, np.argsort(buckets % n_cells, axis=1, kind="stable"), 1
            )
            row_indices = np.repeat(np.arange(len(batch)), buckets.shape[1])
            cells = buckets.ravel() % n_cells
            group_starts = np.flatnonzero(changes(row_indices, cells))
            replicated = batch.take(row_indices[group_starts]).append_column(
                "cell", pa.array(cells[group_starts])
            )
            yield replicated.append_column(
                "buckets", lists(np.append(group_starts, len(cells)), buckets.ravel())
            )

    return map_batches(
        rows, replicate_rows, f"{rows.schema.toDDL()}, cell long, buckets array<long>"
    )


def _brute_force_search(
    queries: DataFrame, corpus: DataFrame, k: int, dimensions: int
) -> DataFrame:
    single_bucket = {"cell": lit(0).cast("long"), "buckets": array(lit(0).cast("long"))}
    return _search_cells(
        queries.withColumns(single_bucket),
        corpus.withColumns(single_bucket),
        k,
        dimensions,
    )


def _search_cells(
    probes: DataFrame, index: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Find each query's top k per cell. Oversized cells are split into tiles, one per row subset and query subset."""
    is_query = col("is_query")
    rows = probes.withColumn("is_query", lit(True)).unionByName(
        index.withColumn("is_query", lit(False))
    )
    split_counts = rows.groupBy("cell").agg(
        ceil(count_if(is_query) / _TILE_QUERIES).alias("query_parts"),
        ceil(count_if(~is_query) * dimensions / _TILE_VALUES).alias("row_parts"),
    )
    oversized_cells = broadcast_if_small(
        materialize(split_counts.where("query_parts > 1 or row_parts > 1"))
    )
    query_parts, row_parts = (
        coalesce(name, lit(1)) for name in ("query_parts", "row_parts")
    )
    rows = rows.join(oversized_cells, "cell", "left").where(query_parts * row_parts > 0)

    salt = pmod(
        xxhash64("id", "vector"), when(is_query, query_parts).otherwise(row_parts)
    )
    other_side_salts = sequence(
        lit(0), when(is_query, row_parts).otherwise(query_parts) - 1
    )
    tile = when(is_query, xxhash64("cell", salt, "other")).otherwise(
        xxhash64("cell", "other", salt)
    )
    replicated = rows.withColumn("other", explode(other_side_salts))
    tiled = replicated.select(tile.alias("tile"), "is_query", "id", "vector", "buckets")
    return apply_per_group(tiled, "tile", partial(_search_tile, k=k), _NEIGHBOUR_SCHEMA)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Merge each query's candidates across its buckets in the tile, and keep the top k by exact distance."""
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile)
    bucket_lists = tile["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    order = np.argsort(buckets)
    members = bucket_lists.value_parent_indices().to_numpy()[order]
    probed_buckets = np.unique(buckets[order][is_query[members]])
    # Increase k by the number of duplicate ids so that they cannot displace the k-th distinct id.
    k += np.count_nonzero(~is_query) - len(np.unique(ids[~is_query]))

    candidates = [(ids[:0], ids[:0], np.zeros(0))]
    for start, end in zip(
        *(
            np.searchsorted(buckets[order], probed_buckets, side)
            for side in ("left", "right")
        )
    ):
        bucket_members = members[start:end]
        queries = bucket_members[is_query[bucket_members]]
        rows = bucket_members[~is_query[bucket_members]]
        for query_slice in (
            balanced_slices(len(queries), max(1, _PAIRS_PER_STEP // len(rows)))
            if len(rows)
            else ()
        ):
            candidates.append(
                _find_candidates(vectors, ids, queries[query_slice], rows, k)
            )

    queries, rows, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((rows, ids[rows], scores, queries))
    order = order[changes(queries[order], rows[order])]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]
    return pa.table(
        {
            "query_id": ids[queries[top_k]],
            "vec_id": ids[rows[top_k]],
            "score": scores[top_k],
        }
    )


def _find_candidates(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, row) index pairs that may be in the query's top ``k``, with their exact distances.

    Computing pairwise distances with a matrix product is much faster than subtracting vectors, but
    introduces rounding error. A row is pruned only if it is too far even after allowing for that error.
    """
    query_vectors = vectors[queries] - vectors[rows[0]]
    row_vectors = vectors[rows] - vectors[rows[0]]
    sq_norms = np.square(row_vectors).sum(axis=1)
    tolerance = 16 * (vectors.shape[1] + 2) * np.finfo(float).eps
    ids_differ = ids[queries, None] != ids[rows]
    upper_bounds = np.where(
        ids_differ,
        (1 + tolerance) * sq_norms - 2 * query_vectors @ row_vectors.T,
        math.inf,
    )
    thresholds = (
        np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        if len(rows) > k
        else math.inf
    )
    thresholds = thresholds + 2 * tolerance * np.square(query_vectors).sum(axis=1)
    pair_queries, pair_rows = np.nonzero(
        ids_differ & ~(upper_bounds - 2 * tolerance * sq_norms > thresholds[:, None])
    )
    queries = queries[pair_queries]
    rows = rows[pair_rows]
    return (
        queries,
        rows,
        np.sqrt(np.square(vectors[queries] - vectors[rows]).sum(axis=1)),
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
