"""Batched internal pattern matching: find the previous and next occurrences of blocks within a sequence.

Suffixes that start with a given block form a contiguous range of the suffix array. A wavelet tree over that array
answers predecessor and successor queries on the positions in a range (Keller, Kopelowitz, Landau Feibish and
Lewenstein, 2014). Memory usage is linear in the sequence length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NONE = -1


class _WaveletLevel:
    """A packed bit vector holding one bit per value, with prefix counts for mapping indices to the next level."""

    def __init__(self, is_zero: np.ndarray):
        self._words = np.packbits(
            np.pad(is_zero, (0, 64 - len(is_zero) % 64)), bitorder="little"
        ).view("<u8")
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=np.int64) - counts
        self._zeros = int(self._before[-1] + counts[-1])

    def zeros_before(self, indices: np.ndarray) -> np.ndarray:
        prefix_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & prefix_mask
        )

    def descend(
        self, indices: np.ndarray, zeros_before: np.ndarray, is_one: np.ndarray
    ) -> np.ndarray:
        return np.where(is_one, self._zeros + indices - zeros_before, zeros_before)


class WaveletTree:
    """A wavelet tree over distinct non-negative integers, stored as a wavelet matrix (Claude and Navarro, 2012).

    Queries take ``ranges``, a two-row array of start (inclusive) and end (exclusive) indices.
    """

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, _WaveletLevel]] = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_zero = values & (1 << bit) == 0
            self._levels.append((1 << bit, _WaveletLevel(is_zero)))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def _count_below(self, ranges: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(upper_bounds), np.int64)
        for bit_mask, level in self._levels:
            zeros = level.zeros_before(ranges)
            is_one = upper_bounds & bit_mask != 0
            counts += (zeros[1] - zeros[0]) * is_one
            ranges = level.descend(ranges, zeros, is_one)
        return counts

    def _smallest(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the k-th smallest value per range for the zero-based k in ``ranks``, or ``NONE`` if out of bounds."""
        in_bounds = (ranks >= 0) & (ranks < ranges[1] - ranges[0])
        result = np.full(len(ranks), NONE)
        ranges = ranges[:, in_bounds]
        ranks = ranks[in_bounds]
        values = 0
        for bit_mask, level in self._levels:
            zeros = level.zeros_before(ranges)
            is_one = ranks >= zeros[1] - zeros[0]
            ranks = ranks - (zeros[1] - zeros[0]) * is_one
            values = values + bit_mask * is_one
            ranges = level.descend(ranges, zeros, is_one)
        result[in_bounds] = values
        return result

    def neighbours(
        self, ranges: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's predecessor and successor within its range, or ``NONE`` where there is none.

        Each value must occur in its range.
        """
        ranks = self._count_below(ranges, values)
        return self._smallest(ranges, ranks - 1), self._smallest(ranges, ranks + 1)


class RepeatedBlocks(NamedTuple):
    """Repeated dyadic blocks of a given ``width``, with their ``starts`` and suffix array ``ranges``."""

    width: int
    starts: np.ndarray
    ranges: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[RepeatedBlocks]]:
    """Return the suffix array and the repeated blocks of width 1, 2, 4 and so on. The last symbol must be unique.

    Uses prefix doubling: each round doubles the comparison length and sorts only the suffixes that are still tied. A
    suffix's rank is the start index of its group, so each round's groups remain ranges of the final array.
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    blocks = []
    active_indices = suffix_array.copy()
    keys = symbols
    width = 1
    while len(active_indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[active_indices] = suffix_array[active_indices][
            sort_order
        ]
        group_starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
        sizes = np.diff(group_starts, append=len(keys))
        lower = np.repeat(active_indices[group_starts], sizes)
        sizes = np.repeat(sizes, sizes)
        ranks[suffixes] = lower
        tied = np.flatnonzero(sizes > 1)
        dyadic = tied[suffixes[tied] & (width - 1) == 0]
        blocks.append(
            RepeatedBlocks(
                width,
                suffixes[dyadic],
                np.array([lower[dyadic], lower[dyadic] + sizes[dyadic]]),
            )
        )
        active_indices = active_indices[tied]
        keys = lower[tied] * len(symbols) + ranks[suffixes[tied] + width]
        width *= 2
    return suffix_array, blocks
