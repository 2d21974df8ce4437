"""Task-local helpers for near-duplicate detection: shingling, similarity sketches and exact intersection sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

# The increment and multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_VALUE_BITS = 48
_EMPTY = np.uint64((1 << 64) - 1)
_COLUMN_BATCH_SIZE = 2048


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle, and an empty text produces none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (shingles ^ (shingles >> 32)) * _STEP + word_hashes[
            offset : offset + num_shingles
        ]
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def compute_similarity_sketch(shingles: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of a non-empty set.

    Each round hashes every element to a bin and a value. Bins keep their minimum value, and earlier rounds take
    precedence, so hashing stops once all bins are filled: after about ``len + num_bins * log(num_bins)`` hashes.
    From round ``num_bins`` on, each round maps all elements to one bin, so no bin stays empty. Two sketches match in a
    bin with probability equal to the sets' Jaccard similarity, and the number of matching bins obeys Chernoff bounds.
    """

    def hash_rounds(rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rounds = rounds.astype(np.uint64)[:, None]
        hashes = mix_hash64(shingles + (rounds + 1) * _STEP)
        return (
            (hashes & 0xFFFFFFFF) * num_bins
        ) >> 32, rounds << _VALUE_BITS | hashes >> (64 - _VALUE_BITS)

    sketch = np.full(num_bins, _EMPTY)
    rounds_per_batch = math.ceil(num_bins * (math.log(num_bins) + 1) / len(shingles))
    for start in range(0, num_bins, rounds_per_batch):
        bin_indices, values = hash_rounds(
            np.arange(start, min(start + rounds_per_batch, num_bins))
        )
        np.minimum.at(sketch, bin_indices.ravel().view(np.int64), values.ravel())
        if sketch.max() != _EMPTY:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY)
    sketch[empty_bins] = hash_rounds(num_bins + empty_bins)[1].min(axis=1)
    return sketch


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection with locality-sensitive hashing (LSH).

    Two texts are near duplicates if their ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    Sketches are split into bands of ``band_rows`` bins, with enough bands that a pair exactly at the threshold shares
    none with probability at most ``miss_chance``. The false negative rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.width >= 1
            and self.band_rows >= 1
        ):
            raise ValueError(
                "threshold and miss_chance must be within 0 and 1, width and band_rows at least 1"
            )
        if 2 * self.bands * self.band_rows >= 1 << (64 - _VALUE_BITS):
            raise ValueError("so low a threshold needs fewer band_rows")

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of the set's sketch, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        sketch = compute_similarity_sketch(shingles, self.bands * self.band_rows)
        return mix_hash64(sketch).reshape(-1, self.band_rows).sum(axis=1).view(np.int64)

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that floating-point error cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def classes(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Label each set with the lowest index in its connected component, linking sets by exact Jaccard similarity."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        overlaps = _intersection_sizes(shingle_sets, sizes)
        adjacency = self.ratio.denominator * overlaps >= self.ratio.numerator * (
            sizes[:, None] + sizes - overlaps
        )
        labels = np.full(len(shingle_sets), -1)
        for root in range(len(shingle_sets)):
            frontier = [root] if labels[root] < 0 else []
            while len(frontier):
                labels[frontier] = root
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (labels < 0)
                )
        return labels


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose.

    Shingles that occur in just one set are skipped, so only off-diagonal entries are valid.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    is_boundary = np.concatenate(([True], np.diff(shingles[order]) != 0, [True]))
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, (start, start + _COLUMN_BATCH_SIZE)))
        incidence = np.zeros(
            (len(shingle_sets), columns[batch][-1] - start + 1), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
