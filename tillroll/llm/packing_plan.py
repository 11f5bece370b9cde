"""Build a sequence packing plan from a histogram of piece lengths.

Sequences with identical layouts share one pattern, so planning time and plan size are bounded by
the sequence length, regardless of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class Pattern(NamedTuple):
    """A sequence layout: its ``pieces`` (count by length) and how many ``sequences`` use it."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Fill as many sequences as possible exactly, and pack the remaining pieces by best fit."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    index = _SubsetSumIndex(counts, capacity)
    exact_patterns, residual_counts = [], {}
    for length in sorted(counts, reverse=True):
        while index.counts[length]:
            if pieces := index.exact_sequence(length):
                num_sequences = min(
                    index.counts[piece_length] // per_sequence
                    for piece_length, per_sequence in pieces.items()
                )
                exact_patterns.append(Pattern(pieces, num_sequences))
                for piece_length, per_sequence in pieces.items():
                    index.change(piece_length, -per_sequence * num_sequences)
            else:
                residual_counts[length] = index.counts[length]
                index.change(length, -residual_counts[length])
    return exact_patterns + pack_best_fit_decreasing(residual_counts, capacity)


def pack_best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space."""
    bins = [(capacity, Pattern(Counter(), sum(counts.values())))]

    def get_free_space(entry: tuple[int, Pattern]) -> int:
        return entry[0]

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern = bins.pop(
                bisect_left(bins, length, key=get_free_space)
            )
            per_sequence = min(free_space // length, remaining)
            num_updated = min(pattern.sequences, remaining // per_sequence)
            updated_pattern = Pattern(
                pattern.pieces + Counter({length: per_sequence}), num_updated
            )
            insort(
                bins,
                (free_space - per_sequence * length, updated_pattern),
                key=get_free_space,
            )
            if num_unchanged := pattern.sequences - num_updated:
                insort(
                    bins,
                    (free_space, Pattern(pattern.pieces, num_unchanged)),
                    key=get_free_space,
                )
            remaining -= per_sequence * num_updated
    return [pattern for _, pattern in bins if pattern.pieces]


class _SubsetSumIndex:
    """A subset-sum index over the unassigned pieces, for subsets of up to three pieces.

    ``_ways[k][s]`` counts the combinations of ``k`` available pieces whose lengths sum to ``s``.
    Sums index the table directly, so one lookup tells whether a gap can be filled exactly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = [0] * (capacity + 1)
        self._capacity = capacity
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust a length's count by ``delta``. At most three pieces per length are indexed."""
        old_count = min(self.counts[length], _MAX_COMBINATION_SIZE)
        self.counts[length] += delta
        new_count = min(self.counts[length], _MAX_COMBINATION_SIZE)
        for _ in range(old_count, new_count):
            for size in range(_MAX_COMBINATION_SIZE, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(new_count, old_count):
            for size in range(1, _MAX_COMBINATION_SIZE + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def exact_sequence(self, first_length: int) -> Counter[int] | None:
        """Find an exact fit starting with ``first_length``, or None. The index is left unchanged.

        Greedily adds the longest piece that fits until an indexed combination fills the gap.
        """
        selected = []
        gap = self._capacity
        length = first_length
        complement = None
        while length and complement is None:
            self.change(length, -1)
            selected.append(length)
            gap -= length
            sizes = np.flatnonzero(self._ways[:, gap])
            complement = self._combination(gap, sizes[0]) if len(sizes) else None
            length = int(np.flatnonzero(self._ways[1, :gap]).max(initial=0))
        for length in selected:
            self.change(length, 1)
        return None if complement is None else Counter(selected + complement)

    def _combination(self, total: int, size: int) -> list[int] | None:
        """Find the most balanced combination for ``total``, saving short pieces for small gaps."""
        if size == 0:
            return []
        is_feasible = (self._ways[1, : total + 1] > 0) & (
            self._ways[size - 1, total::-1] > 0
        )
        lengths = np.flatnonzero(is_feasible)
        for length in lengths[
            np.argsort(np.abs(lengths * size - total), kind="stable")
        ].tolist():
            self.change(length, -1)
            complement = self._combination(total - length, size - 1)
            self.change(length, 1)
            if complement is not None:
                return [length, *complement]
        return None
