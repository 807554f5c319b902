"""Compute a bin packing plan for training sequences from a histogram of piece lengths.

Each step repeats one pattern until one of its lengths is exhausted, so the running time and plan size
depend on the sequence capacity rather than the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class Pattern(NamedTuple):
    """A layout repeated ``sequences`` times, with ``lengths[n]`` pieces of length ``n`` and ``gap`` unused tokens."""

    lengths: Counter[int]
    sequences: int
    gap: int


class SubsetSumIndex:
    """Subset-sum index over the available piece lengths, for subsets of up to three pieces.

    ``_ways[k, s]`` is the number of ways to choose ``k`` pieces whose lengths sum to ``s``. Up to three pieces of
    each length are indexed, so a sum is found if and only if the available counts allow it.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in length_counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the number of available pieces of ``length`` by ``delta`` and update the index."""
        old_count = min(self.counts[length], _MAX_PARTS)
        self.counts[length] += delta
        new_count = min(self.counts[length], _MAX_PARTS)
        for _ in range(old_count, new_count):
            for n_parts in range(_MAX_PARTS, 0, -1):
                self._ways[n_parts, length:] += self._ways[n_parts - 1, :-length]
        for _ in range(new_count, old_count):
            for n_parts in range(1, _MAX_PARTS + 1):
                self._ways[n_parts, length:] -= self._ways[n_parts - 1, :-length]

    def complement(self, gap: int) -> list[int] | None:
        """Return the lengths of the fewest available pieces (at most three) that sum to ``gap``, or ``None``."""
        subset_sizes = np.flatnonzero(self._ways[:, gap])
        return self._combination(subset_sizes[0], gap) if len(subset_sizes) else None

    def _combination(self, n_parts: int, target: int) -> list[int] | None:
        """Return ``n_parts`` available lengths that sum to ``target``, or ``None``.

        Prefers similar lengths, reserving short pieces for gaps that only they can fill.
        """
        if not self._ways[n_parts, target]:
            return None
        if n_parts == 0:
            return []
        is_candidate = (self.counts[: target + 1] > 0) & (
            self._ways[n_parts - 1, target::-1] > 0
        )
        for shortest in np.flatnonzero(is_candidate[: target // n_parts + 1])[
            ::-1
        ].tolist():
            self.change(shortest, -1)
            other_lengths = self._combination(n_parts - 1, target - shortest)
            self.change(shortest, 1)
            if other_lengths is not None:
                return [*other_lengths, shortest]
        return None


def plan_patterns(length_counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that use every piece once: exact fills, longest first, then best-fit decreasing for the rest."""
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    available = SubsetSumIndex(length_counts, capacity)
    patterns = []
    for length in sorted(length_counts, reverse=True):
        while lengths := _exact_fill(available, length, capacity):
            n_sequences = int(
                min(
                    available.counts[piece_length] // copies
                    for piece_length, copies in lengths.items()
                )
            )
            for piece_length, copies in lengths.items():
                available.change(piece_length, -copies * n_sequences)
            patterns.append(Pattern(lengths, n_sequences, 0))
    remaining_counts = {
        length: int(available.counts[length])
        for length in length_counts
        if available.counts[length]
    }
    return patterns + list(_best_fit(remaining_counts, capacity))


def _exact_fill(
    available: SubsetSumIndex, length: int, capacity: int
) -> Counter[int] | None:
    """Return an exact fill using the fewest pieces of ``length`` (at least one) plus their complement, or ``None``."""
    for copies in range(1, min(available.counts[length], capacity // length) + 1):
        available.change(length, -copies)
        complement = available.complement(capacity - copies * length)
        available.change(length, copies)
        if complement is not None:
            return Counter({length: copies}) + Counter(complement)
    return None


def _best_fit(length_counts: Mapping[int, int], capacity: int) -> Iterator[Pattern]:
    """Pack pieces using best-fit decreasing, updating sequences that share a pattern in bulk."""
    by_gap = attrgetter("gap")
    patterns = [Pattern(Counter(), sum(length_counts.values()), capacity)]
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect.bisect_left(patterns, length, key=by_gap))
            copies = min(best_fit.gap // length, remaining)
            n_sequences = min(best_fit.sequences, remaining // copies)
            remaining -= copies * n_sequences
            updated = Pattern(
                best_fit.lengths + Counter({length: copies}),
                n_sequences,
                best_fit.gap - copies * length,
            )
            bisect.insort(patterns, updated, key=by_gap)
            if n_sequences < best_fit.sequences:
                bisect.insort(
                    patterns,
                    best_fit._replace(sequences=best_fit.sequences - n_sequences),
                    key=by_gap,
                )
    return (pattern for pattern in patterns if pattern.lengths)
