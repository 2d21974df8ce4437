"""Helpers for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield contiguous slices of about ``target_bytes``. Texts are never split, so a long one can exceed the target."""
    slice_ids = np.cumsum(pc.binary_length(texts)) // target_bytes
    return (
        texts[start:end]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        )
    )


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[list[pa.Array]]:
    """Regroup ``batches`` into lists of small slices totalling about ``target_bytes`` per list, preserving order."""
    buffer, buffered_bytes = [], 0
    for texts in (
        chunk
        for batch in batches
        for chunk in slice_by_bytes(batch, target_bytes // 8 + 1)
    ):
        buffer.append(texts)
        buffered_bytes += texts.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
