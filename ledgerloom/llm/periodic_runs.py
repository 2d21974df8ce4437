"""Detection of periodic word-for-word repetition in text, as produced by looping generators and broken scrapers.

A run is a maximal span whose words repeat at a fixed distance; the smallest such distance is its period. Round the
period up to a power of two. A run of four periods contains a full dyadic block of that width, and the block occurs
again in the window of the same width to its left or right. Occurrences in that window form an arithmetic progression
starting at the block, so the nearest one gives the period. A suffix index is queried for those two occurrences of
every block, and each candidate period is extended word by word. This finds every run, regardless of its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slice_by_bytes
from ledgerloom.llm.frames import unused_column_name, text_of
from ledgerloom.llm.suffix_index import (
    NONE,
    RepeatedBlocks,
    WaveletTree,
    build_suffix_array,
)

MIN_REPEATS = 4
"""Minimum number of periods that guarantees a run contains a block and its next occurrence."""

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_COLUMNS = {
    "n_words": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "n_repeated": "bigint",
    "collapsed_text": "binary",
}
_BYTES_AT_ONCE = 1 << 19


def _find_candidate_periods(
    blocks: RepeatedBlocks, positions: WaveletTree
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets at which a block-width span recurs one period later, and the periods, by period and offset.

    Each width covers the periods greater than half that width. The minimum width, 2, also covers period 1.
    """
    before, after = positions.neighbours(blocks.ranges, blocks.starts)
    offsets = np.concatenate([before, blocks.starts])
    next_offsets = np.concatenate([blocks.starts, after])
    periods = next_offsets - offsets
    min_period = blocks.width // 2 + 1 if blocks.width > 2 else 1
    in_range = (offsets != NONE) & (periods >= min_period) & (periods <= blocks.width)
    offsets = offsets[in_range]
    periods = periods[in_range]
    order = np.lexsort([offsets, periods])
    return offsets[order], periods[order]


def _extend_runs(
    symbols: np.ndarray, offsets: np.ndarray, periods: np.ndarray, width: int
) -> np.ndarray:
    """Extend each chain of adjacent blocks with the same period to its maximal run, less than a block further out."""
    is_first = (np.diff(periods, prepend=0) != 0) | (
        np.diff(offsets, prepend=0) > width
    )
    starts, ends, periods = (
        offsets[is_first],
        offsets[np.roll(is_first, -1)] + width,
        periods[is_first],
    )

    def count_leading_matches(indices: np.ndarray) -> np.ndarray:
        matches = symbols.take(indices, mode="clip") == symbols.take(
            indices + periods[:, None], mode="clip"
        )
        return np.logical_and.accumulate(matches, axis=1).sum(axis=1)

    starts = starts - count_leading_matches(starts[:, None] - 1 - np.arange(width))
    ends = ends + count_leading_matches(ends[:, None] + np.arange(width)) + periods
    return np.array([starts, ends - starts, periods])


def _find_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return run starts, lengths and periods, sorted by start and period. The first and last symbols must be unique."""
    suffixes, repeated_blocks = build_suffix_array(symbols)
    positions = WaveletTree(suffixes.astype(np.int32))
    runs_by_width = [np.empty((3, 0), np.int64)]
    for blocks in repeated_blocks[1:]:
        runs_by_width.append(
            _extend_runs(
                symbols, *_find_candidate_periods(blocks, positions), blocks.width
            )
        )
    starts, lengths, periods = runs = np.concatenate(runs_by_width, axis=1)
    order = np.lexsort([periods, starts])
    return runs[
        :, order[lengths[order] >= np.maximum(min_repeats * periods[order], min_length)]
    ]


def _analyze_texts(
    texts: pa.Array, min_repeats: int, min_length: int
) -> pa.StructArray:
    """Compute ``_RESULT_COLUMNS`` for a batch from one index. Texts get disjoint symbols and unique sentinels."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word)
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    sentinels = np.arange(len(texts) + 1)
    word_offsets = np.searchsorted(text_ids, sentinels)
    symbols = (
        len(sentinels)
        + text_ids * len(words)
        + words.dictionary_encode().indices.to_numpy()
    )
    starts, lengths, periods = _find_runs(
        np.insert(symbols, word_offsets, sentinels), min_repeats, min_length
    )

    run_offsets = np.searchsorted(starts, word_offsets + sentinels)
    run_text_ids = np.repeat(sentinels[:-1], np.diff(run_offsets))
    starts = starts - run_text_ids - 1
    n_opened, n_closed = (
        np.bincount(starts + offsets, minlength=len(words) + 1)
        for offsets in (periods, lengths)
    )
    is_kept = np.cumsum(n_opened - n_closed)[:-1] == 0
    kept_offsets = np.searchsorted(text_ids[is_kept], sentinels)

    runs = pa.StructArray.from_arrays(
        [starts - word_offsets[run_text_ids], lengths, periods], _RUN_FIELDS
    )
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(kept_offsets, words.filter(is_kept)), " "
    ).view(pa.binary())
    results = [
        np.diff(word_offsets),
        pa.ListArray.from_arrays(run_offsets, runs),
        np.diff(word_offsets - kept_offsets),
    ]
    return pa.StructArray.from_arrays([*results, collapsed], list(_RESULT_COLUMNS))


def find_periodic_runs(
    docs: DataFrame,
    *,
    min_repeats: int = MIN_REPEATS,
    min_length: int = 6,
    text: str = "text",
) -> DataFrame:
    """Add each text's ``runs`` of at least ``min_repeats`` periods and ``min_length`` words, and its collapsed text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0; ``n_words`` is their count. Each run has a
    ``start``, ``length`` and ``period``, in words. Runs may overlap and are sorted by start, then period.
    ``collapsed_text`` drops the ``n_repeated`` words that lie in any run after its first period and joins the rest
    with single spaces. A null or blank text has no words, no runs and an empty collapsed text.

    A text of n words takes O(n log n) time and O(n) memory in one task, however periodic it is. No shuffle is needed.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"min_repeats must be at least {MIN_REPEATS}")

    @F.arrow_udf(
        ", ".join(
            f"{field} {data_type}" for field, data_type in _RESULT_COLUMNS.items()
        )
    )
    def analyze_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _BYTES_AT_ONCE):
                yield _analyze_texts(chunk, min_repeats, min_length)

    temp_name = unused_column_name(docs, "runs")
    results = {field: F.col(temp_name)[field] for field in _RESULT_COLUMNS}
    results["collapsed_text"] = results["collapsed_text"].cast("string")
    analyzed = docs.withColumn(
        temp_name, analyze_batches.asNondeterministic()(text_of(text).cast("binary"))
    )
    return analyzed.withColumns(results).drop(temp_name)
