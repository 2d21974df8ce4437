"""Next-byte counts for each context, stored as sorted arrays within a single task.

From the most significant bit, a key packs a 3-bit predictor ID, a 53-bit context hash, and the next byte. A context
on its own is represented by its key with the byte set to zero.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PREDICTOR_SHIFT = 61
CONTEXT_MASK = ~np.uint64(255)

_KEYS_PER_CHUNK = 1 << 13
_MERGED_AT_ONCE = 1 << 18
_ZSTD_LEVEL = 3
_COMMON_PREFIX_BITS = np.array([8 - xor.bit_length() for xor in range(256)])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.Codec("zstd", _ZSTD_LEVEL).compress(
        data, asbytes=True
    )


def decompress(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)


def iter_chunk_slices(
    num_keys: int, chunk_size: int = _KEYS_PER_CHUNK
) -> Iterator[slice]:
    """Yield slices that split ``num_keys`` keys into chunks small enough to fit in the CPU cache."""
    return (
        slice(start, start + chunk_size) for start in range(0, num_keys, chunk_size)
    )


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress non-negative integer columns one byte plane at a time, omitting all-zero high-order planes."""
    packed = []
    for column in columns:
        width = max(int(column.max(initial=0)).bit_length() + 7 >> 3, 1)
        packed.append(bytes([width]))
        for plane in (
            np.ascontiguousarray(column, "<u8").view(np.uint8).reshape(-1, 8).T[:width]
        ):
            data = compress(plane.copy().tobytes())
            packed += len(data).to_bytes(4), data
    return b"".join(packed)


def _decompress_columns(packed: bytes) -> Iterator[np.ndarray]:
    source = io.BytesIO(packed)
    while width := source.read(1):
        planes = [
            decompress(source.read(int.from_bytes(source.read(4))))
            for _ in range(width[0])
        ]
        column = np.zeros((len(planes[0]), 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            column[:, byte_index] = np.frombuffer(plane, np.uint8)
        yield column.view("<u8").ravel()


def _delta_encode_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode sorted keys as deltas between contexts, the number of keys per context, and each key's next byte."""
    contexts = (keys >> 8).view(np.int64)
    starts = run_starts(contexts)
    return (
        np.diff(contexts.take(starts), prepend=0),
        np.diff(starts, append=len(keys)),
        keys & 255,
    )


def _delta_decode_keys(
    deltas: np.ndarray, run_lengths: np.ndarray, next_bytes: np.ndarray
) -> np.ndarray:
    return (deltas.cumsum() << 8).repeat(run_lengths.view(np.int64)) | next_bytes


class ContextStats(NamedTuple):
    """Next-byte statistics for sorted ``keys``, which may include unseen keys.

    For each key, ``agreement`` counts how often its context was followed by a byte sharing exactly 0, 1, ... 8 leading
    bits with the key's byte. The last entry is therefore the count of the key itself.
    """

    keys: np.ndarray = np.empty(0, np.uint64)
    agreement: np.ndarray = np.empty((0, 9), np.float32)

    @classmethod
    def chain(cls, parts: Iterable[ContextStats]) -> ContextStats:
        """Concatenate ``parts`` into growable buffers to avoid holding all the inputs in memory at once."""
        keys, agreement = bytearray(), bytearray()
        for part in parts:
            keys += part.keys.tobytes()
            agreement += part.agreement.tobytes()
        return cls(
            np.frombuffer(keys, np.uint64),
            np.frombuffer(agreement, np.float32).reshape(-1, 9),
        )

    @classmethod
    def unpack(cls, packed: bytes) -> ContextStats:
        *encoded_keys, match_counts, nonzero_mask, nonzero_counts = _decompress_columns(
            packed
        )
        mismatch_counts = np.zeros(8 * len(match_counts), np.float32)
        mismatch_counts[
            np.flatnonzero(np.unpackbits(nonzero_mask.astype(np.uint8)).view(bool))
        ] = nonzero_counts
        return cls(
            _delta_decode_keys(*encoded_keys),
            np.column_stack(
                [mismatch_counts.reshape(-1, 8), match_counts.astype(np.float32)]
            ),
        )

    def pack(self) -> bytes:
        mismatch_counts = self.agreement[:, :8].ravel()
        nonzero_mask = mismatch_counts != 0
        nonzero_counts = mismatch_counts.take(np.flatnonzero(nonzero_mask))
        return _compress_columns(
            *_delta_encode_keys(self.keys),
            self.agreement[:, 8],
            np.packbits(nonzero_mask),
            nonzero_counts,
        )

    def at(self, indices: np.ndarray | slice) -> ContextStats:
        return ContextStats(self.keys[indices], self.agreement[indices])

    def take(self, indices: np.ndarray) -> ContextStats:
        """Select rows like ``at``, but faster. Only accepts an integer index array."""
        return ContextStats(
            self.keys.take(indices), self.agreement.take(indices, axis=0)
        )


class Counts(NamedTuple):
    """Distinct ``keys`` in ascending order, with their occurrence counts in ``times``."""

    keys: np.ndarray = np.empty(0, np.uint64)
    times: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, *, in_runs: bool = False
    ) -> Counts:
        """Sum ``counts`` by key. ``keys`` may be in any order; set ``in_runs`` to merge runs that are already sorted."""
        order = np.argsort(keys, stable=in_runs)
        keys = keys.take(order)
        starts = run_starts(keys)
        prefix_sums = np.zeros(len(keys) + 1, np.int64)
        counts.take(order, mode="wrap", out=prefix_sums[1:])
        prefix_sums.cumsum(out=prefix_sums)
        return cls(
            keys.take(starts), np.diff(prefix_sums.take(starts), append=prefix_sums[-1])
        )

    @classmethod
    def total(cls, parts: Iterable[Counts]) -> Counts:
        """Merge ``parts`` one key range at a time to keep intermediate arrays small."""
        parts = [cls(), *parts]
        longest_keys = max((part.keys for part in parts), key=len)
        num_keys = sum(len(part.keys) for part in parts)
        step = len(longest_keys) * _MERGED_AT_ONCE // max(num_keys, 1) + 1
        splits = [part.split(longest_keys[step::step]) for part in parts]
        merged = (
            cls.of(*map(np.concatenate, zip(*range_parts)), in_runs=True)
            for range_parts in zip(*splits)
        )
        return cls(*map(np.concatenate, zip(*merged)))

    @classmethod
    def total_and_places(
        cls, parts: Sequence[Counts]
    ) -> tuple[Counts, list[np.ndarray]]:
        """Return the merged counts and each part's key indices in them, reusing the merge order to avoid a search."""
        keys = np.concatenate([part.keys for part in parts])
        order = keys.argsort(stable=True)
        keys = keys.take(order)
        starts = run_starts(keys)
        indices = np.empty(len(keys), np.intp)
        merged = cls(keys := keys.take(starts), np.zeros(len(keys), np.int64))
        indices[order] = np.arange(len(keys)).repeat(np.diff(starts, append=len(order)))
        indices_by_part = np.split(
            indices, np.cumsum([len(part.keys) for part in parts])[:-1]
        )
        for part, part_indices in zip(parts, indices_by_part):
            np.add.at(merged.times, part_indices, part.times)
        return merged, indices_by_part

    @classmethod
    def unpack(cls, packed: bytes) -> Counts:
        *encoded_keys, counts = _decompress_columns(packed)
        return cls(_delta_decode_keys(*encoded_keys), counts.view(np.int64))

    def pack(self) -> bytes:
        return _compress_columns(*_delta_encode_keys(self.keys), self.times)

    def at(self, indices: np.ndarray | slice) -> Counts:
        return Counts(self.keys[indices], self.times[indices])

    def split(self, bounds: np.ndarray) -> Iterator[Counts]:
        """Split the counts into consecutive key ranges at the sorted ``bounds``, each of which starts a new range."""
        return map(
            self.at,
            starmap(slice, pairwise([0, *self.keys.searchsorted(bounds), None])),
        )

    def evidence(self, keys: np.ndarray) -> ContextStats:
        """Compute context statistics for the sorted ``keys`` from these counts."""
        return ContextStats.chain(
            ContextStats(keys[chunk], self._agreement(keys[chunk]))
            for chunk in iter_chunk_slices(len(keys))
        )

    def _agreement(self, keys: np.ndarray) -> np.ndarray:
        starts = run_starts(keys >> 8)
        contexts = keys.take(starts) & CONTEXT_MASK
        run_lengths = np.diff(starts, append=len(keys))
        offset = self.keys.searchsorted(contexts[0])
        candidate_keys = self.keys[
            offset : self.keys.searchsorted(contexts[-1] | 255, "right")
        ]
        context_starts = candidate_keys.searchsorted(contexts)
        context_ends = candidate_keys.searchsorted(contexts | 255, "right")
        range_starts = (offset + context_starts).repeat(run_lengths)
        range_sizes = (context_ends - context_starts).repeat(run_lengths)
        indices = np.arange(range_sizes.sum()) + (
            range_starts + range_sizes - range_sizes.cumsum()
        ).repeat(range_sizes)
        prefix_bins = _COMMON_PREFIX_BITS.take(
            (self.keys.take(indices) ^ keys.repeat(range_sizes)).view(np.int64)
        )
        prefix_bins += np.arange(0, 9 * len(keys), 9).repeat(range_sizes)
        return (
            np.bincount(prefix_bins, self.times.take(indices), 9 * len(keys))
            .reshape(-1, 9)
            .astype(np.float32)
        )
