"""Incremental token counting with a segment tree over pre-token spans, so an edit only re-encodes nearby text.

A byte-level BPE first splits text into pre-tokens and never merges across them, so token counts are additive across
pre-token boundaries. Segments are split only where the two adjacent characters guarantee such a boundary.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate, pairwise

PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""Pre-tokenization pattern of the supported vocabularies."""

# A pre-token never spans from a non-whitespace character to whitespace, or from a letter or digit to punctuation.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!,./:;?、。，]")


def split_segments(text: str, segment_length: int) -> list[str]:
    """Split ``text`` at the first guaranteed pre-token boundary after every ``segment_length`` characters."""
    offsets = [0]
    while boundary := _SAFE_BOUNDARY.search(text, offsets[-1] + segment_length):
        offsets.append(boundary.start())
    return [text[start:end] for start, end in pairwise([*offsets, len(text)])]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a complete binary sum tree as a list: root at 1, children of n at 2n and 2n + 1, unused leaves zero."""
    width = 1 << (len(leaves) - 1).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


class SegmentTree:
    """Holds a text's segments, per-node ``chars`` and ``tokens`` sums, and the number of characters ``encoded``."""

    def __init__(
        self,
        text: str,
        chars: list[int],
        tokens: list[int],
        count: Callable[[str], int],
        segment_length: int,
    ):
        self.chars = chars
        self.tokens = tokens
        self.encoded = 0
        self._count, self._length = count, segment_length
        self._segments = [
            text[start:end]
            for start, end in pairwise([0, *accumulate(chars[len(chars) // 2 :])])
        ]

    @classmethod
    def of(
        cls, text: str, count: Callable[[str], int], segment_length: int
    ) -> SegmentTree:
        """Build a tree by encoding all of ``text`` in segments of about ``segment_length`` characters."""
        segments = split_segments(text, segment_length)
        tree = cls(
            text,
            _build_sum_tree(list(map(len, segments))),
            _build_sum_tree(list(map(count, segments))),
            count,
            segment_length,
        )
        tree.encoded = len(text)
        return tree

    @property
    def text(self) -> str:
        return "".join(self._segments)

    def _find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the segment containing ``position``, clamped to the text bounds."""
        node = 1
        start = 0
        position = max(min(position, self.chars[1] - 1), 0)
        while node < len(self._segments):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node - len(self._segments), start

    def _store(self, index: int, segment: str, tokens: int) -> None:
        node = index + len(self._segments)
        char_delta = len(segment) - self.chars[node]
        token_delta = tokens - self.tokens[node]
        self._segments[index] = segment
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def replace(self, start: int, n_deleted: int, replacement: str) -> None:
        """Replace ``n_deleted`` characters at ``start`` with ``replacement``, clamping the range to the text bounds.

        The re-encoded region extends one character past each end of the edit and then out to the segment boundaries.
        The characters on both sides of its outer boundaries are unchanged, so those boundaries remain valid.
        """
        start = max(min(start, self.chars[1]), 0)
        end = min(start + max(n_deleted, 0), self.chars[1])
        (first, offset), (last, _) = self._find(start - 1), self._find(end)
        region = "".join(self._segments[first : last + 1])
        region = region[: start - offset] + replacement + region[end - offset :]
        self.encoded += len(region)

        n_slots = last + 1 - first
        is_oversized = len(region) > 2 * n_slots * self._length
        segments = split_segments(
            region, self._length if is_oversized else len(region) // n_slots + 1
        )
        counts = list(map(self._count, segments))
        if len(segments) <= n_slots:
            for index, (segment, tokens) in enumerate(
                [*zip(segments, counts), *[("", 0)] * n_slots][:n_slots], first
            ):
                self._store(index, segment, tokens)
            return
        leaves = list(zip(self._segments, self.tokens[len(self._segments) :]))
        leaves[first : last + 1] = zip(segments, counts)
        segments, counts = map(list, zip(*(leaf for leaf in leaves if leaf[0])))
        self.chars, self.tokens = _build_sum_tree(
            list(map(len, segments))
        ), _build_sum_tree(counts)
        self._segments = segments + [""] * (len(self.chars) // 2 - len(segments))
