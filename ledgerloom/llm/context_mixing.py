"""Bit-level logistic context mixing (Mahoney, 2005), vectorized with NumPy to run inside a single task.

Each of five predictors maps a hashed context to next-byte counts and estimates the log-odds of every bit. These are
scaled by a weight, which a gate selects from the predictor's observation count for that bit. A second set of weights,
updated online while a text is read, mixes the predictors. A final table calibrates the result by the previous byte.

Counts are kept separately for each context. A gate depends only on those counts, so the weighted log-odds are computed
once per key rather than once per occurrence. All log-odds refer to the observed bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, groupby, islice, pairwise, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.context_counts import (
    PREDICTOR_SHIFT,
    Counts,
    ContextStats,
    run_starts,
    iter_chunk_slices,
)


class Context(NamedTuple):
    """A context of the last ``order`` bytes, optionally truncated at the start of the word.

    ``with_script`` adds the last byte of the most recent non-ASCII character as a language hint.
    """

    order: int
    within_word: bool = False
    with_script: bool = False


CONTEXTS = (
    Context(2, with_script=True),
    Context(5),
    Context(3, within_word=True, with_script=True),
    Context(5, within_word=True),
    Context(8, within_word=True),
)

_END_MARKER = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_NON_CONTINUATION_BYTES = bytes(byte for byte in range(256) if byte >> 6 != 2)
_NO_SCRIPT = b"\0"
_HISTORY_BYTES = 16
_PREFIX_BYTES = len(_NO_SCRIPT) + _HISTORY_BYTES
_PART_BYTES = 4096
_WORD_MASKS = np.array(
    [(1 << 64) - (1 << max(56 - 8 * offset, 0)) for offset in range(_HISTORY_BYTES)],
    np.uint64,
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_SALT = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_SALT = np.uint64(0xD6E8FEB86659F801)
_PREDICTOR_BITS = 64 - PREDICTOR_SHIFT
_HASH_MASK = ~np.uint64((256 << _PREDICTOR_BITS) - 1)
_NO_KEY = ~np.uint64(0)
_PARTS_AT_ONCE = 64
_CELL_PARTS_PER_BATCH = 12
_SORTED_AT_ONCE = 1 << 18
_TALLY_SLOTS = 1 << 20
_PACKED_CONTEXTS_PER_CHUNK = 1 << 15
_GROWTH_PER_MERGE = 3
_MAX_SHORT_ORDER = 5
_LONG_PREDICTORS = [
    predictor
    for predictor, context in enumerate(CONTEXTS)
    if context.order > _MAX_SHORT_ORDER
]

_NUM_GATES = 16
_PSEUDO_COUNT = 0.3
_LOG_ODDS_STEP = 1 / 12
_VOTE_STEP = 1 / 20
_MAX_QUANTIZED_VALUE = 127
_LEARNING_RATE = 0.05
_TRAINING_BATCH_BITS = 4096
_WEIGHT_UNIT = 2.0**-20
_TRUST_RATE = 3.0
_TRUST_BLOCK_BITS = (1024, 8192)
_CALIBRATION_PRIOR = 100.0
_QUANTIZATION_LIMITS = np.float32(-_MAX_QUANTIZED_VALUE), np.float32(
    _MAX_QUANTIZED_VALUE
)
_ROW_CENTER_OFFSETS = (
    np.arange(256, dtype=np.uint16) * (2 * _MAX_QUANTIZED_VALUE + 1)
    + _MAX_QUANTIZED_VALUE
)[:, None].repeat(8, axis=1)

NUM_WEIGHTS = len(CONTEXTS) * _NUM_GATES
NUM_CELLS = 256 * (2 * _MAX_QUANTIZED_VALUE + 1)
_GATE_PAIRS = np.column_stack(np.tril_indices(_NUM_GATES))
_WEIGHT_PAIRS = np.add.outer(np.arange(0, NUM_WEIGHTS, _NUM_GATES), _GATE_PAIRS).ravel()


def to_token_stream(text: bytes) -> bytes:
    """Normalize a text for modelling: lowercase A-Z, follow each word with one space, and append the end marker."""
    normalized = text.translate(_NORMALIZATION_TABLE) + b" "
    while len(collapsed := normalized.replace(b"  ", b" ")) < len(normalized):
        normalized = collapsed
    return normalized.lstrip() + _END_MARKER


class _ByteHistory(NamedTuple):
    """Per-byte history: the ``last_eight`` bytes, the offset within the word (``depth``), and the ``script`` hint."""

    last_eight: np.ndarray
    depth: np.ndarray
    script: np.ndarray

    def hashes(
        self, predictors: Sequence[int] = range(len(CONTEXTS))
    ) -> Iterator[np.ndarray]:
        """Yield each predictor's context hashes, stored in the top 53 bits."""
        contexts = [CONTEXTS[predictor] for predictor in predictors]
        if any(context.within_word for context in contexts):
            word_offsets = self.depth.astype(np.uint64)
            word_bytes = _WORD_MASKS.take(word_offsets.view(np.int64), mode="wrap")
            word_bytes &= self.last_eight
            word_offsets *= _POSITION_SALT
        if any(context.with_script for context in contexts):
            script = self.script.astype(np.uint64)
            script <<= 48
        for context in contexts:
            values = (
                word_bytes if context.within_word else self.last_eight
            ) >> 64 - 8 * context.order
            if context.within_word:
                values += word_offsets
            if context.with_script:
                values += script
            values *= _GOLDEN_RATIO
            values &= _HASH_MASK
            yield values

    def contexts(
        self, predictors: Sequence[int] = range(len(CONTEXTS))
    ) -> Iterator[np.ndarray]:
        """Yield each predictor's context hashes in key layout, with the predictor index in the top bits."""
        for predictor, values in zip(predictors, self.hashes(predictors)):
            values >>= _PREDICTOR_BITS
            values |= predictor << PREDICTOR_SHIFT
            yield values


class ByteBatch(NamedTuple):
    """A batch of stream bytes, with the history (``past``), ``current`` byte and ``previous`` byte at each position.

    ``parts`` holds ``(stream index, slice)`` pairs that map positions back to their streams.
    """

    past: _ByteHistory
    current: np.ndarray
    previous: np.ndarray
    parts: list[tuple[int, slice]]

    @property
    def contexts(self) -> np.ndarray:
        """The hashed contexts, indexed by predictor and byte position."""
        return np.array(list(self.past.contexts()))


def _split_streams(
    streams: Iterable[bytes], part_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(stream index, part)``, prefixing each part with the last UTF-8 continuation byte and the byte history."""
    for stream_idx, stream in enumerate(streams):
        window = _END_MARKER * _HISTORY_BYTES
        for start in range(0, len(stream), part_bytes):
            script = window.translate(None, _NON_CONTINUATION_BYTES)[-1:] or _NO_SCRIPT
            window = (
                script + window[-_HISTORY_BYTES:] + stream[start : start + part_bytes]
            )
            yield stream_idx, window


def _compute_word_offsets(data: np.ndarray) -> np.ndarray:
    """Return each byte's distance from the last separator, capped at ``_HISTORY_BYTES - 1``."""
    offsets = (data > 32) * np.uint8(_HISTORY_BYTES - 1)
    stride = 1
    while stride < _HISTORY_BYTES:
        np.minimum(offsets[stride:], offsets[:-stride] + stride, out=offsets[stride:])
        stride *= 2
    return offsets


def iter_byte_batches(
    streams: Iterable[bytes], part_bytes: int = _PART_BYTES
) -> Iterator[ByteBatch]:
    """Yield batches of parts with the history of every byte. History carries across parts but never across streams."""
    indexed_parts = _split_streams(streams, part_bytes)
    while group := list(islice(indexed_parts, _PARTS_AT_ONCE)):
        stream_indices, windows = zip(*group)
        data = np.frombuffer(b"".join(windows), np.uint8)
        prefix_starts = np.fromiter(
            accumulate(map(len, windows[:-1]), initial=0), np.intp
        )
        is_text = np.ones(len(data), bool)
        sets_script = data & 0xC0 == 0x80
        (
            is_text[prefix_starts[:, None] + np.arange(_PREFIX_BYTES)],
            sets_script[prefix_starts],
        ) = (False, True)

        script_starts = np.flatnonzero(sets_script)
        precedes_text = np.append(is_text[1:], False)
        scripts = data.take(script_starts).repeat(
            np.append(script_starts[1:], len(data)) - script_starts
        )[precedes_text]
        last_eight = np.ndarray(len(data) - 8, "<u8", data, 0, (1,))[is_text[8:]]
        history = _ByteHistory(
            last_eight, _compute_word_offsets(data)[precedes_text], scripts
        )
        bounds = accumulate(
            (len(window) - _PREFIX_BYTES for window in windows), initial=0
        )
        yield ByteBatch(
            history,
            data[is_text],
            data[precedes_text],
            list(zip(stream_indices, starmap(slice, pairwise(bounds)))),
        )


def _iter_context_keys(batch: ByteBatch) -> Iterator[np.ndarray]:
    """Yield the packed context of every byte, then the keys for each long-context predictor.

    A packed context is one integer from which all short-context keys can be derived. It holds the previous five bytes,
    the word offset, the script hint and the current byte.
    """
    history, current = batch.past, batch.current
    low_bits = (
        current.astype(np.uint32) << 16
        | history.depth.astype(np.uint32) << 8
        | history.script
    )
    yield history.last_eight & _WORD_MASKS[_MAX_SHORT_ORDER - 1] | low_bits
    for contexts in history.contexts(_LONG_PREDICTORS):
        contexts |= current
        yield contexts


class _BatchCounter:
    """Sort-based value counter that works in batches.

    Values from a full batch are assigned to free hash table slots, and the more frequent value wins a collision. Their
    later occurrences are counted in the table without sorting. All other values are still sorted, so counts stay exact.
    """

    def __init__(self):
        # Interleave each slot's value and count so that a single memory read fetches both.
        table = np.tile(np.array([_NO_KEY, 0], np.uint64), _TALLY_SLOTS + 1)
        self._owners = table
        self._later = table[1:].view(np.int64)
        self._waiting, self._runs = [], []

    @staticmethod
    def _places(values: np.ndarray) -> np.ndarray:
        offsets = _hash_to_slots(values, _TALLY_SLOTS)
        offsets += offsets
        return offsets

    def add(self, values: np.ndarray, increment: int) -> None:
        """Add ``increment`` to the count of each of ``values``. Call ``flush`` before changing the increment."""
        for chunk in (
            values[chunk_slice] for chunk_slice in iter_chunk_slices(len(values))
        ):
            offsets = self._places(chunk)
            (misses,) = (self._owners.take(offsets, mode="wrap") != chunk).nonzero()
            offsets[misses] = 2 * _TALLY_SLOTS
            np.add.at(self._later, offsets, increment)
            self._waiting.append(chunk.take(misses))
        if sum(map(len, self._waiting)) >= _SORTED_AT_ONCE:
            self._give_slots(self.flush(increment))

    def _give_slots(self, run: Counts) -> None:
        keys_by_count = run.keys.take(
            np.minimum(run.times, 255).astype(np.uint8).argsort(stable=True),
            mode="wrap",
        )
        for chunk in reversed(
            [
                keys_by_count[chunk_slice]
                for chunk_slice in iter_chunk_slices(len(keys_by_count))
            ]
        ):
            offsets = self._places(chunk)
            slot_keys = self._owners.take(offsets, mode="wrap")
            self._owners[offsets] = np.where(slot_keys == _NO_KEY, chunk, slot_keys)

    def flush(self, increment: int) -> Counts:
        """Sort and count the buffered values."""
        values, self._waiting = np.concatenate([Counts().keys, *self._waiting]), []
        values.sort()
        starts = run_starts(values)
        self._runs.append(
            new_run := Counts(
                values.take(starts), increment * np.diff(starts, append=len(values))
            )
        )
        if sum(len(run.keys) for run in self._runs) > _GROWTH_PER_MERGE * max(
            len(self._runs[0].keys), _TALLY_SLOTS
        ):
            self._runs = [Counts.total(self._runs)]
        return new_run

    def total(self) -> Counts:
        total, self._runs = Counts.total(self._runs), []
        for keys, counts in map(total.at, iter_chunk_slices(len(total.keys))):
            offsets = self._places(keys)
            counts += self._later.take(offsets, mode="wrap") * (
                self._owners.take(offsets, mode="wrap") == keys
            )
        return total


def _preaggregate_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``counts`` by key without sorting. Keys that lose a hash collision pass through unaggregated."""
    table = np.empty(4 << len(keys).bit_length(), np.intp)
    indices = np.arange(len(keys))
    slots = _hash_to_slots(keys, len(table))
    table[slots] = indices
    group_indices = table.take(slots)
    (collisions,) = (keys.take(group_indices) != keys).nonzero()
    group_indices[collisions] = collisions
    np.add.at(sums := np.zeros_like(counts), group_indices, counts)
    (output_indices,) = (group_indices == indices).nonzero()
    return keys.take(output_indices), sums.take(output_indices)


def _count_short_context_keys(packed_contexts: Counts, predictor: int) -> Counts:
    """Count a short-context predictor's keys. Nearby packed contexts often share a key, so they are pre-aggregated."""
    partial_counts = []
    for values, counts in map(
        packed_contexts.at,
        iter_chunk_slices(len(packed_contexts.keys), _PACKED_CONTEXTS_PER_CHUNK),
    ):
        (contexts,) = _ByteHistory(values, values >> 8 & 255, values & 255).contexts(
            [predictor]
        )
        partial_counts.append(
            _preaggregate_counts(contexts | values >> 16 & 255, counts)
        )
    return Counts.of(*map(np.concatenate, zip(Counts(), *partial_counts)))


def _build_counters(
    streams: Sequence[bytes], copies: Sequence[int]
) -> list[_BatchCounter]:
    """Build and populate one counter for each array yielded by ``_iter_context_keys``."""
    counters = [_BatchCounter() for _ in range(1 + len(_LONG_PREDICTORS))]
    for num_copies, group in groupby(
        sorted(zip(copies, streams), key=itemgetter(0)), itemgetter(0)
    ):
        for batch in iter_byte_batches(stream for _, stream in group):
            for counter, values in zip(counters, _iter_context_keys(batch)):
                counter.add(values, num_copies)
        for counter in counters:
            counter.flush(num_copies)
    return counters


def count_keys(streams: Sequence[bytes], copies: Sequence[int]) -> Iterator[Counts]:
    """Yield each predictor's counts for all keys in ``streams``, weighted by ``copies``. A count may be zero."""
    counters = _build_counters(streams, copies)
    packed_contexts = counters.pop(0).total()
    long_counts = {predictor: counters.pop(0).total() for predictor in _LONG_PREDICTORS}
    for predictor in range(len(CONTEXTS)):
        yield (
            long_counts.pop(predictor)
            if predictor in _LONG_PREDICTORS
            else _count_short_context_keys(packed_contexts, predictor)
        )


def _hash_to_slots(keys: np.ndarray, size: int, level: int = 0) -> np.ndarray:
    """Hash keys to slots in a table whose ``size`` is a power of two. Each ``level`` uses a different hash function."""
    hashes = keys * np.uint64(pow(int(_GOLDEN_RATIO), level + 1, 1 << 64))
    hashes >>= 65 - size.bit_length()
    return hashes.view(np.int64)


def _keys_to_tags(keys: np.ndarray) -> np.ndarray:
    """Convert a predictor's keys to tags for fast lookup: the context hash plus a multiple of the byte.

    The top bits can serve as a slot index. The lowest eleven depend only on the byte, so distinct keys get distinct tags.
    """
    return (keys << _PREDICTOR_BITS & _HASH_MASK) + (keys & 255) * _BYTE_SALT


def _put_rows(rows: np.ndarray, indices: np.ndarray, new_rows: np.ndarray) -> None:
    """Assign ``rows[indices] = new_rows``, treating each row as a single item, which is several times faster."""
    row_dtype = np.dtype((np.void, rows.shape[1] * rows.itemsize))
    rows.view(row_dtype).put(indices, new_rows.view(row_dtype))


class _RowHashTable:
    """Multi-level hash table of rows keyed by their leading tag. Colliding rows overflow into a sparser table."""

    def __init__(self, rows: np.ndarray):
        self._rows, self._tables = rows, []
        tags = rows[:, 0].copy()
        pending = np.arange(len(rows), dtype=np.uint32)
        while len(pending):
            self._tables.append(
                table := np.zeros(
                    (8 if self._tables else 2) << len(pending).bit_length(), np.uint32
                )
            )
            slots = _hash_to_slots(tags, len(table), len(self._tables))
            table[slots] = pending
            collisions = np.flatnonzero(table.take(slots) != pending)
            tags = tags.take(collisions)
            pending = pending.take(collisions)

    def find(self, tags: np.ndarray, level: int = 1) -> np.ndarray:
        """Return the row for each of ``tags``. Every tag must be present in the table."""
        table = self._tables[level - 1]
        found = self._rows.take(
            table.take(_hash_to_slots(tags, len(table), level), mode="wrap"),
            axis=0,
            mode="wrap",
        )
        (misses,) = (found[:, 0] != tags).nonzero()
        if len(misses):
            _put_rows(found, misses, self.find(tags.take(misses), level + 1))
        return found


class _DirectMappedCache(NamedTuple):
    """Row cache with each slot's tag and first entry in ``heads``, and one array per remaining entry in ``further``.

    Rows are split because NumPy has a fast path for gathering 8- or 16-byte items, but not 24-byte ones.
    """

    heads: np.ndarray
    further: np.ndarray

    def slots(self, tags: np.ndarray) -> np.ndarray:
        return (tags >> 65 - len(self.heads).bit_length()).view(np.int64)

    def fill(self, rows: np.ndarray) -> np.ndarray:
        """Insert ``rows`` and return the evicted ones. On a collision, the later row evicts the earlier one."""
        slots = self.slots(rows[:, 0])
        _put_rows(self.heads, slots, rows[:, :2].copy())
        is_cached = self.heads[slots, 0] == rows[:, 0]
        self.further[:, slots[is_cached]] = rows[is_cached, 2:].T
        return rows[~is_cached]

    def fetch(
        self, tags: np.ndarray, fallback_table: _RowHashTable, entries: np.ndarray
    ) -> None:
        """Write the values for ``tags`` into ``entries``, resolving cache misses from ``fallback_table``."""
        slots = self.slots(tags)
        found = self.heads.take(slots, axis=0, mode="wrap")
        (misses,), entries[0] = (found[:, 0] != tags).nonzero(), found[:, 1]
        for cached, entry in zip(self.further, entries[1:]):
            cached.take(slots, mode="wrap", out=entry)
        if len(misses):
            for values, entry in zip(
                fallback_table.find(tags.take(misses))[:, 1:].T, entries
            ):
                entry[misses] = values


class BitTable:
    """Lookup table with one byte per bit for each ``entry_fn(predictor, observed bit count, opposite bit count)``.

    A key's row holds its tag and, for each entry, the values of its eight bits. Each predictor caches the rows of its
    ``common`` keys, and the more frequent key wins a collision. All other keys are resolved from a fallback table, so
    caching does not affect results.
    """

    def __init__(
        self,
        common: ContextStats,
        *entry_fns: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    ):
        self._entries = entry_fns
        self._caches = []
        self._crowded_out = []
        for predictor, stats in _split_by_predictor(common):
            size = 1 << max(len(stats.keys).bit_length(), 1)
            cache = _DirectMappedCache(
                np.full((size, 2), _NO_KEY),
                np.zeros((len(entry_fns) - 1, size), np.uint64),
            )
            rows_by_count = self._work_out(predictor, stats).take(
                np.argsort(stats.agreement[:, 8]), axis=0
            )
            self._caches.append(cache)
            self._crowded_out.append(cache.fill(rows_by_count))

    def __setstate__(self, state: dict) -> None:
        # Copy the caches: NumPy puts large arrays that it allocates itself on huge pages, which speeds up random lookups.
        vars(self).update(
            state,
            _caches=[
                _DirectMappedCache(*map(np.copy, cache)) for cache in state["_caches"]
            ],
        )

    def _work_out(self, predictor: int, stats: ContextStats) -> np.ndarray:
        rows = np.empty((len(stats.keys), 1 + len(self._entries)), np.uint64)
        for chunk_slice in iter_chunk_slices(len(rows)):
            rows[chunk_slice, 0], agreement = (
                _keys_to_tags(stats.keys[chunk_slice]),
                stats.agreement[chunk_slice].T.copy(),
            )
            own, other = (
                np.array(list(accumulate(agreement[:0:-1]))[::-1]),
                agreement[:-1],
            )
            values = (
                bit_values
                for entry_fn in self._entries
                for bit_values in entry_fn(predictor, own, other)
            )
            for column, bit_values in zip(
                rows[chunk_slice, 1:].view(np.int8).T, values
            ):
                column[:] = bit_values
        return rows

    def _uncached(self, rare: Iterable[ContextStats]) -> list[_RowHashTable]:
        rows = [[evicted] for evicted in self._crowded_out]
        for rare_stats in rare:
            for predictor, stats in _split_by_predictor(rare_stats):
                rows[predictor].append(self._work_out(predictor, stats))
        return [_RowHashTable(np.concatenate(rows.pop(0))) for _ in CONTEXTS]

    def _look_up(
        self, batch: ByteBatch, fallback_tables: list[_RowHashTable], buffer: np.ndarray
    ) -> np.ndarray:
        salted = batch.current.astype(np.uint64)
        salted *= _BYTE_SALT
        entries = buffer[: len(salted)].reshape(len(self._entries), len(CONTEXTS), -1)
        for predictor, (tags, cache) in enumerate(
            zip(batch.past.hashes(), self._caches)
        ):
            tags += salted
            cache.fetch(tags, fallback_tables[predictor], entries[:, predictor])
        return entries.view(np.int8)

    def read(
        self, streams: Iterable[bytes], rare: Iterable[ContextStats]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(stream index, previous bytes, values)`` per part, with values indexed by entry, predictor and bit.

        ``rare`` holds the statistics for the streams' keys that are not common. The values are views of a reused
        buffer, so advancing the iterator overwrites them.
        """
        fallback_tables = self._uncached(rare)
        buffer = np.empty(
            (_PARTS_AT_ONCE * _PART_BYTES, len(self._entries) * len(CONTEXTS)),
            np.uint64,
        )
        for batch in iter_byte_batches(streams):
            values = self._look_up(batch, fallback_tables, buffer)
            for stream_idx, part in batch.parts:
                yield stream_idx, batch.previous[part], values[
                    ..., 8 * part.start : 8 * part.stop
                ]


def _split_by_predictor(stats: ContextStats) -> Iterator[tuple[int, ContextStats]]:
    bounds = stats.keys.searchsorted(
        np.arange(len(CONTEXTS) + 1, dtype=np.uint64) << PREDICTOR_SHIFT
    )
    return enumerate(map(stats.at, starmap(slice, pairwise(bounds))))


def _quantize(values: np.ndarray) -> np.ndarray:
    return (
        np.rint(values)
        .clip(-_MAX_QUANTIZED_VALUE, _MAX_QUANTIZED_VALUE)
        .astype(np.int8)
    )


def _log_odds(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.log((own + _PSEUDO_COUNT) / (other + _PSEUDO_COUNT))


def _gate_index(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(own + other)[1], _NUM_GATES - 1)


def _error_probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 - 0.5 * np.tanh(0.5 * log_odds)


def _twice_error_probability(half_log_odds: np.ndarray) -> np.ndarray:
    """Return twice the error probability. Hot loops fold both 0.5 factors into their weights; rounding is unaffected."""
    result = np.tanh(half_log_odds)
    return np.subtract(1, result, out=result)


def _weighted_log_odds(
    weights: np.ndarray, predictor: int, own: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return _quantize(
        weights[predictor * _NUM_GATES :].take(_gate_index(own, other))
        * _log_odds(own, other)
        / _VOTE_STEP
    )


def _leave_one_out(own: np.ndarray) -> np.ndarray:
    """Exclude the occurrence being trained on from its count. Otherwise the rarest contexts would never appear wrong."""
    return np.maximum(own - 1, 0)


def _training_log_odds(
    predictor: int, own: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return _quantize(_log_odds(_leave_one_out(own), other) / _LOG_ODDS_STEP)


def _training_gates(predictor: int, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Encode the gates of every two bits as the little-endian 16-bit index of their pair in ``_WEIGHT_PAIRS``.

    Within a counted byte, a later bit never has more observations than an earlier one, so only those pairs are indexed.
    """
    gates = _gate_index(_leave_one_out(own), other).astype(np.uint16)
    first, second = gates[::2], gates[1::2]
    pair_indices = (
        predictor * len(_GATE_PAIRS)
        + (first * (first + 1) >> 1)
        + np.minimum(first, second)
    )
    first[:], second[:] = pair_indices, pair_indices >> 8
    return gates.astype(np.int8)


def _training_weighted_log_odds(
    weights: np.ndarray, predictor: int, own: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return _weighted_log_odds(weights, predictor, _leave_one_out(own), other)


def build_training_input_table(common: ContextStats) -> BitTable:
    """Build the table of per-bit leave-one-out log-odds and gate-selected weight pairs for training texts."""
    return BitTable(common, _training_log_odds, _training_gates)


def build_training_log_odds_table(
    common: ContextStats, weights: np.ndarray
) -> BitTable:
    """Build the table of per-bit weighted leave-one-out log-odds for training texts."""
    return BitTable(common, partial(_training_weighted_log_odds, weights))


def build_scoring_log_odds_table(common: ContextStats, weights: np.ndarray) -> BitTable:
    return BitTable(common, partial(_weighted_log_odds, weights))


class ContextMixer(NamedTuple):
    """Mixes the predictors' weighted log-odds (``votes``) and maps the result to calibrated ``costs`` in bits."""

    votes: BitTable
    costs: np.ndarray

    def cells(
        self, streams: Iterable[bytes], rare: Iterable[ContextStats]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(stream index, cells)`` per part. A bit's cell indexes ``costs`` by previous byte and mixed log-odds.

        The mixer weights take a gradient step after every block, so each bit is predicted only from earlier bits.
        Blocks start small and double in size. Weights and block size are reset for every stream.
        """
        for stream_idx, stream_parts in groupby(
            self.votes.read(streams, rare), itemgetter(0)
        ):
            half_weights = np.full(len(CONTEXTS), _VOTE_STEP / 2, np.float32)
            block_bits = _TRUST_BLOCK_BITS[0]
            for _, previous, (log_odds,) in stream_parts:
                mixed = np.empty(log_odds.shape[1], np.float32)
                start = 0
                while start < len(mixed):
                    block = log_odds[:, start : start + block_bits].astype(np.float32)
                    predicted = half_weights.dot(
                        block, out=mixed[start : start + block_bits]
                    )
                    if start + block_bits < len(mixed) or len(previous) == _PART_BYTES:
                        learning_rate = _TRUST_RATE * _VOTE_STEP**2 / block_bits
                        half_weights += block.dot(
                            _twice_error_probability(predicted)
                        ) * (learning_rate / 4)
                    start = start + block_bits
                    block_bits = min(2 * block_bits, _TRUST_BLOCK_BITS[1])
                mixed *= 2 / _LOG_ODDS_STEP
                cells = (
                    np.rint(mixed, out=mixed)
                    .clip(*_QUANTIZATION_LIMITS, out=mixed)
                    .astype(np.int16)
                    .view(np.uint16)
                )
                cells += _ROW_CENTER_OFFSETS.take(previous, axis=0, mode="wrap").ravel()
                yield stream_idx, cells

    def bits(
        self, streams: Sequence[bytes], rare: Iterable[ContextStats]
    ) -> np.ndarray:
        """Return each stream's code length in bits (its negative log2 probability)."""
        lengths = np.zeros(len(streams))
        for stream_idx, cells in self.cells(streams, rare):
            lengths[stream_idx] += self.costs.take(cells, mode="wrap").sum()
        return lengths


class _GradientStep:
    """Computes the gradient for a batch of ``num_bits`` bits. Its arrays are views of a ``buffer`` shared by all steps.

    Values for two adjacent bits are packed into one complex number, which halves the gather and scatter operations.
    """

    def __init__(self, buffer: np.ndarray, num_bits: int):
        size = len(CONTEXTS) * num_bits
        pair_indices = buffer[: size // 2].view(np.int64)
        inputs = buffer[size // 2 : size]
        terms = buffer[size : 2 * size]
        selected_weights = terms[: size // 2]
        self._pairs = pair_indices.reshape(len(CONTEXTS), -1)
        self._wide = terms.reshape(-1, num_bits)
        self._given, self._chosen = (
            values.view(np.float32).reshape(-1, num_bits)
            for values in (inputs, selected_weights)
        )
        self._by_pair = (
            pair_indices,
            selected_weights.view(np.complex64),
            terms.view(complex),
        )

    def gradient(
        self, log_odds: np.ndarray, gates: np.ndarray, half_weights: np.ndarray
    ) -> np.ndarray:
        """For each weight, sum its bits' ``log_odds``, each multiplied by twice the error probability."""
        (pair_indices, selected_weights, terms), sums = self._by_pair, np.zeros(
            len(_WEIGHT_PAIRS)
        )
        self._pairs[...] = gates
        half_weights.take(_WEIGHT_PAIRS, mode="wrap").view(np.complex64).take(
            pair_indices, mode="wrap", out=selected_weights
        )
        self._given[...] = log_odds
        self._given *= _twice_error_probability(
            np.einsum("pb,pb->b", self._given, self._chosen)
        )
        self._wide[...] = self._given
        np.add.at(sums.view(complex), pair_indices, terms)
        return np.bincount(_WEIGHT_PAIRS, sums)


def learn_weights(
    inputs: BitTable,
    streams: Sequence[bytes],
    copies: Sequence[int],
    rare: Iterable[ContextStats],
) -> np.ndarray:
    """Learn one weight per predictor and gate using online gradient descent (AdaGrad) on the code length.

    Returns partial sums for ``average_weights``: each weight multiplied by its update count, followed by the update
    counts. These are integers, so summing the results for many sets of streams is order-independent.
    """
    weights = np.full(NUM_WEIGHTS, 1 / len(CONTEXTS))
    squared_grad_sums = np.ones(NUM_WEIGHTS)
    update_counts = np.zeros(NUM_WEIGHTS)
    get_step = lru_cache(maxsize=None)(
        partial(_GradientStep, np.empty(2 * len(CONTEXTS) * _TRAINING_BATCH_BITS))
    )
    with np.errstate():
        # Keep the ufunc buffer small: if two rows of a step fit, NumPy copies them into it before multiplying.
        np.setbufsize(_TRAINING_BATCH_BITS // 8)
        for stream_idx, _, (log_odds, gates) in inputs.read(streams, rare):
            gates, scale = gates.view("<u2"), copies[stream_idx] * _LOG_ODDS_STEP / 2
            for start, end in pairwise(
                [*range(0, log_odds.shape[1], _TRAINING_BATCH_BITS), log_odds.shape[1]]
            ):
                step, half_weights = get_step(end - start), (
                    weights * (_LOG_ODDS_STEP / 2)
                ).astype(np.float32)
                gradient = scale * step.gradient(
                    log_odds[:, start:end],
                    gates[:, start // 2 : end // 2],
                    half_weights,
                )
                squared_grad_sums += gradient * gradient
                weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)
                update_counts += gradient != 0
    return np.rint(
        np.append(weights * update_counts / _WEIGHT_UNIT, update_counts)
    ).astype(np.int64)


def average_weights(sums: np.ndarray) -> np.ndarray:
    """Compute average weights from summed ``learn_weights`` results. A weight with no updates keeps its initial value."""
    totals, update_counts = sums.reshape(2, NUM_WEIGHTS)
    return np.where(
        update_counts,
        totals * _WEIGHT_UNIT / np.maximum(update_counts, 1),
        1 / len(CONTEXTS),
    ).astype(np.float32)


def count_cells(
    votes: BitTable,
    streams: Sequence[bytes],
    copies: Sequence[int],
    rare: Iterable[ContextStats],
) -> np.ndarray:
    """Count the bits that fall into each cell of the calibration table."""
    cell_counts = np.zeros(NUM_CELLS, np.int64)
    order = sorted(range(len(streams)), key=copies.__getitem__)
    parts = ContextMixer(votes, np.empty(0)).cells(
        (streams[stream_idx] for stream_idx in order), rare
    )
    for num_copies, group in groupby(parts, lambda part: copies[order[part[0]]]):
        while batch := [cells for _, cells in islice(group, _CELL_PARTS_PER_BATCH)]:
            batch_counts = np.bincount(np.concatenate(batch, dtype=np.intp))
            cell_counts[: len(batch_counts)] += batch_counts * num_copies
    return cell_counts


def compute_calibrated_costs(cell_counts: np.ndarray) -> np.ndarray:
    """Return each cell's cost in bits after adjusting its predicted probability towards the observed frequency."""
    predicted_probs = _error_probability(
        -_LOG_ODDS_STEP * np.arange(-_MAX_QUANTIZED_VALUE, _MAX_QUANTIZED_VALUE + 1)
    )
    smoothed_counts = (
        cell_counts.reshape(256, -1) + _CALIBRATION_PRIOR * predicted_probs
    )
    return -np.log2(smoothed_counts / (smoothed_counts + smoothed_counts[:, ::-1]))
