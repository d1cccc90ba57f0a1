"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Pieces of equal length are interchangeable, so a plan is a list of patterns whose size depends
only on the capacity, regardless of corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILL_PIECES = 3


class PackingPattern(NamedTuple):
    """An ordered layout of piece lengths, and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[length]`` pieces of each length into sequences of at most ``capacity``.

    First, pair up pieces that fill a sequence exactly, which is always optimal. Then repeatedly
    combine the longest remaining piece with a pair or triple that fits exactly. Pack the remainder
    with best-fit decreasing. The last combinations may consume short pieces that are better used
    on the remainder, so they are rolled back if that reduces the sequence count.
    """
    exact_pairs, unmatched = _pack_exact_fits(counts, capacity, _fill_with_one)
    combinations, residual = _pack_exact_fits(unmatched, capacity, _fill_with_several)

    def build_plan(keep_fraction: float) -> list[PackingPattern]:
        cutoff = round(keep_fraction * len(combinations))
        remaining = Counter(residual)
        for lengths, n_sequences in combinations[cutoff:]:
            for length in lengths:
                remaining[length] += n_sequences
        return exact_pairs + combinations[:cutoff] + best_fit(remaining, capacity)

    return min(map(build_plan, (1, 0.75, 0.5, 0.25, 0.125, 0)), key=sequence_count)


def sequence_count(plan: list[PackingPattern]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(pattern.sequences for pattern in plan)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, filling identical sequences in bulk."""
    by_free_space = defaultdict(
        list, {capacity: [PackingPattern((), sum(counts.values()))]}
    )
    for length in sorted(counts, reverse=True):
        remaining, free_space = counts[length], length
        while remaining:
            while not by_free_space.get(free_space):
                free_space += 1
            pattern = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(pattern.sequences, remaining // per_sequence)
            if n_filled < pattern.sequences:
                by_free_space[free_space].append(
                    PackingPattern(pattern.lengths, pattern.sequences - n_filled)
                )
            extended = PackingPattern(
                pattern.lengths + (length,) * per_sequence, n_filled
            )
            by_free_space[free_space - length * per_sequence].append(extended)
            remaining -= per_sequence * n_filled
    return [
        pattern
        for patterns in by_free_space.values()
        for pattern in patterns
        if pattern.lengths
    ]


def _pack_exact_fits(
    counts: Mapping[int, int], capacity: int, find_fit: Callable[..., tuple[int, ...]]
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Apply each exact fit as often as counts allow; return the patterns and residual counts."""
    stock = _Stock(counts, capacity)
    patterns = []
    residual = {}
    while longest := stock.longest(capacity):
        if lengths := find_fit(stock, longest, capacity):
            required = Counter(lengths)
            n_sequences = min(
                stock.count(length) // count for length, count in required.items()
            )
            for length, count in required.items():
                stock.change(length, -count * n_sequences)
            patterns.append(PackingPattern(lengths, n_sequences))
        else:
            residual[longest] = stock.count(longest)
            stock.change(longest, -residual[longest])
    return patterns, residual


def _fill_with_one(stock: "_Stock", first: int, capacity: int) -> tuple[int, ...]:
    gap = capacity - first
    return (first, gap) if stock.count(gap) > (gap == first) else ()


def _fill_with_several(stock: "_Stock", first: int, capacity: int) -> tuple[int, ...]:
    """Greedily add the longest piece that fits until at most three more fill the gap exactly."""
    selected = []
    gap = capacity
    length = first
    complement = None
    while length and complement is None:
        stock.change(length, -1)
        selected.append(length)
        gap -= length
        complement = stock.complement(gap)
        length = stock.longest(gap)
    for length in selected:
        stock.change(length, 1)
    return (
        ()
        if complement is None
        else tuple(sorted([*selected, *complement], reverse=True))
    )


class _Stock:
    """Counts of unassigned pieces by length, with an incrementally updated subset-sum table.

    ``_ways[n, total]`` is the number of subsets of ``n`` pieces whose lengths sum to ``total``.
    Subsets have at most three pieces, so at most three of each length are indexed.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_FILL_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self._counts[: limit + 1]).max(initial=0))

    def change(self, length: int, delta: int) -> None:
        old_count = min(self.count(length), _MAX_FILL_PIECES)
        self._counts[length] += delta
        new_count = min(self.count(length), _MAX_FILL_PIECES)
        for _ in range(old_count, new_count):
            for n_pieces in range(_MAX_FILL_PIECES, 0, -1):
                self._ways[n_pieces, length:] += self._ways[n_pieces - 1, :-length]
        for _ in range(new_count, old_count):
            for n_pieces in range(1, _MAX_FILL_PIECES + 1):
                self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest piece lengths (at most three) that sum to ``gap``, or None."""
        subset_sizes = np.flatnonzero(self._ways[:, gap])
        return (
            self._combination(gap, int(subset_sizes[0])) if len(subset_sizes) else None
        )

    def _combination(self, gap: int, n_pieces: int) -> tuple[int, ...] | None:
        """Find ``n_pieces`` lengths that sum to ``gap``.

        Prefers common lengths, saving rare ones for the gaps that need them.
        """
        if not self._ways[n_pieces, gap]:
            return None
        if n_pieces <= 1:
            return (gap,) * n_pieces
        lengths = np.arange(-(-gap // n_pieces), gap)
        lengths = lengths[
            (self._counts[lengths] > 0) & (self._ways[n_pieces - 1, gap - lengths] > 0)
        ]
        paired_lengths = gap - lengths if n_pieces == 2 else lengths
        availability = np.minimum(self._counts[lengths], self._counts[paired_lengths])
        for length in lengths[np.argsort(-availability, stable=True)].tolist():
            self.change(length, -1)
            rest = self._combination(gap - length, n_pieces - 1)
            self.change(length, 1)
            if rest is not None:
                return (*rest, length)
        return None
