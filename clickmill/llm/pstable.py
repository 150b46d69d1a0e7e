"""P-stable LSH for Euclidean distance (Datar et al., SoCG 2004) with multiprobe search (Lv et al., VLDB 2007).

Each hash function projects a vector onto a Gaussian direction and quantises the result into slots. A
table's bucket key combines the slots of several hashes. A neighbour outside the query's bucket is most
likely in an adjacent slot for the hashes where the query is near a slot boundary, so those buckets are
probed next.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from clickmill.llm.arrays import SortedHashes, mix64

_PROBE_OFFSETS = np.array([0, -1, 1])
_MIN_HASHES, _MAX_HASHES = 4, 24
_MAX_PROBES = 1024
# Candidate slot widths, as multiples of the 90th-percentile neighbour distance.
_SLOT_WIDTHS = (1.5, 2.5, 4)
# Sending a query to one more task costs about as much as scoring this many candidates.
_VISIT_COST = 200
_Z_GRID = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _Z_GRID])


@dataclass(frozen=True)
class HashTables:
    """LSH parameters indexed by table and hash. ``spread`` is the typical neighbour distance, in slot widths."""

    directions: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    spread: float

    @classmethod
    def draw(
        cls,
        tables: int,
        hashes: int,
        dimensions: int,
        width: float,
        distance: float,
        seed: int,
    ) -> HashTables:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((tables, hashes, dimensions)) / width
        factors = rng.integers(-(2**63), 2**63, (tables, hashes)) | 1
        return cls(directions, rng.random((tables, hashes)), factors, distance / width)

    def first_hashes(self, count: int) -> HashTables:
        return HashTables(
            self.directions[:, :count],
            self.offsets[:, :count],
            self.factors[:, :count],
            self.spread,
        )

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's slot indices and its fractional position within each slot."""
        projections = np.tensordot(vectors, self.directions, (1, 2)) + self.offsets
        slots, fractions = np.divmod(
            np.clip(np.nan_to_num(projections), -(2.0**62), 2.0**62), 1
        )
        return slots.astype(np.int64), fractions

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. The table index is hashed in to keep tables distinct."""
        return mix64(
            (self._slots(vectors)[0] * self.factors).sum(axis=2)
            + np.arange(len(self.factors))
        )

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return each query's top ``count`` buckets across all tables, most likely to contain a neighbour first."""
        return _select_best_probes(
            *deque(self._perturbations(queries, count), maxlen=1)[0], count
        )

    def probes_by_hashes(self, queries: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """Yield the result of ``probes`` using the first hash, then the first two, and so on."""
        return (
            _select_best_probes(keys, costs, count)
            for keys, costs in self._perturbations(queries, count)
        )

    def _perturbations(
        self, queries: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each table's best bucket keys and their negative log-probabilities after adding each hash.

        Costs are additive across hashes, so only the best ``count`` buckets of the previous step need extending.
        """
        slots, fractions = self._slots(queries)
        edges = _PROBE_OFFSETS - fractions[..., None]
        lower_cdf, upper_cdf = (
            np.interp(edge / self.spread, _Z_GRID, _NORMAL_CDF)
            for edge in (edges, edges + 1)
        )
        step_costs = -np.log(np.maximum(upper_cdf - lower_cdf, 1e-12))
        step_keys = (slots[..., None] + _PROBE_OFFSETS) * self.factors[..., None]

        shape = (len(queries), len(self.factors), -1)
        costs = np.zeros((*shape[:2], 1))
        keys = costs.astype(np.int64) + np.arange(len(self.factors))[:, None]
        for hash_index in range(self.factors.shape[1]):
            keys = (keys[..., None] + step_keys[:, :, hash_index, None]).reshape(shape)
            costs = (costs[..., None] + step_costs[:, :, hash_index, None]).reshape(
                shape
            )
            if costs.shape[2] > count:
                best = np.argpartition(costs, count, axis=2)[..., :count]
                keys = np.take_along_axis(keys, best, 2)
                costs = np.take_along_axis(costs, best, 2)
            yield keys, costs


def _select_best_probes(keys: np.ndarray, costs: np.ndarray, count: int) -> np.ndarray:
    order = np.argsort(costs.reshape(len(costs), -1), axis=1)[:, :count]
    return mix64(np.take_along_axis(keys.reshape(len(keys), -1), order, 1))


@dataclass(frozen=True)
class SearchPlan:
    """Hash tables and probes per query, with the ``recall`` and ``candidates`` per query estimated from a sample."""

    tables: HashTables
    probes: int
    recall: float
    candidates: float


def tune_search_plan(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    corpus_sample: np.ndarray,
    n_rows: int,
    n_tasks: float,
    n_tables: int,
    recall: float,
    seed: int,
) -> SearchPlan:
    """Choose the lowest-cost slot width, hash count and probe count that reach the target ``recall``.

    ``neighbours[i]`` is a ground-truth neighbour of ``queries[query_indices[i]]``. ``corpus_sample``
    represents the ``n_rows`` indexed vectors, whose buckets fill ``n_tasks`` tasks. If no plan reaches the
    target, even with slots much wider than the maximum neighbour distance, the one with the highest
    recall is returned.
    """
    distances = np.linalg.norm(neighbours - queries[query_indices], axis=1)
    distances = distances[(distances > 0) & np.isfinite(distances)]
    p90_distance, max_distance = (
        np.quantile(distances, [0.9, 1]) if len(distances) else (1.0, 1.0)
    )

    def generate_plans(width: float) -> Iterator[SearchPlan]:
        tables = HashTables.draw(
            n_tables, _MAX_HASHES, queries.shape[1], width, p90_distance, seed
        )
        for n_hashes, probes in enumerate(
            tables.probes_by_hashes(queries, _MAX_PROBES), 1
        ):
            if n_hashes >= _MIN_HASHES:
                plan = _plan_min_probes(
                    tables.first_hashes(n_hashes),
                    probes,
                    query_indices,
                    neighbours,
                    recall,
                )
                yield replace(
                    plan,
                    candidates=n_rows
                    * _estimate_candidate_fraction(plan, probes, corpus_sample),
                )
                if plan.recall < recall:
                    return

    def sort_key(plan: SearchPlan) -> tuple[float, float]:
        return max(
            recall - plan.recall, 0
        ), plan.candidates + plan.probes + _VISIT_COST * min(plan.probes, n_tasks)

    best = min(
        (
            plan
            for factor in _SLOT_WIDTHS
            for plan in generate_plans(factor * p90_distance)
        ),
        key=sort_key,
    )
    return (
        best
        if best.recall >= recall
        else min([best, *generate_plans(8 * max_distance)], key=sort_key)
    )


def _plan_min_probes(
    tables: HashTables,
    probes: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
) -> SearchPlan:
    hits = np.logical_or.reduce(
        [
            probes[query_indices] == bucket[:, None]
            for bucket in tables.buckets(neighbours).T
        ]
    )
    cumulative_hits = np.cumsum(
        np.bincount(hits.argmax(axis=1)[hits.any(axis=1)], minlength=probes.shape[1])
    )
    recalls = cumulative_hits / len(neighbours) if len(neighbours) else np.ones(1)
    n_probes = min(int(np.searchsorted(recalls, recall)) + 1, len(recalls))
    return SearchPlan(tables, n_probes, float(recalls[n_probes - 1]), math.nan)


def _estimate_candidate_fraction(
    plan: SearchPlan, probes: np.ndarray, corpus_sample: np.ndarray
) -> float:
    buckets, sizes = np.unique(plan.tables.buckets(corpus_sample), return_counts=True)
    candidate_counts = np.append(sizes, 0)[
        SortedHashes(buckets).find(probes[:, : plan.probes].ravel())
    ]
    return float(candidate_counts.sum() / len(probes) / len(corpus_sample))
