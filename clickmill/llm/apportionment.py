"""Weighted allocation of a budget across sources, as exact fractions or integer counts."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess to sources below their caps."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[i] = min(Fraction(caps[i]), budget * weights[i] / remaining_weight)
        budget -= shares[i]
        remaining_weight -= weights[i]
    return shares


def sainte_lague(votes: Sequence[Fraction | int], seats: int) -> list[int]:
    """Apportion seats using the Sainte-Laguë method.

    Each seat goes to the party with the highest quotient ``votes / (2 * allocated + 1)``, with ties
    broken by lowest index. Rounding the exact shares of a slightly smaller seat count matches
    sequential allocation, so only the last few seats are assigned individually, regardless of the total.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    initial_seats = max(0, seats - (len(votes) + 1) // 2)
    allocated = [
        int((2 * vote * initial_seats + total_votes) // (2 * total_votes))
        for vote in votes
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocated[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocated)):
        party = heap[0][1]
        allocated[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return allocated
