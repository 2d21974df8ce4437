"""Bitmap filters for key sets that are too large to broadcast directly.

A bitmap is a table of 64-bit words. Each key maps to a word index and a bit mask, and matches if all its bits are set.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

KEYS_PER_WORD, BITS_PER_KEY = 6, 4
"""Bloom filter settings that give a false positive rate of about 2%."""


class Bitmap(NamedTuple):
    """A materialized table of ``words``, with expressions for a key's word index (``word``) and bit mask (``bits``)."""

    words: DataFrame
    word: Column
    bits: Column

    @classmethod
    def _of(cls, keys: DataFrame, word_index: Column, bits: Column) -> Bitmap:
        words = keys.groupBy(word_index.alias("bitmap_word")).agg(
            F.bit_or(bits).alias("bitmap_bits")
        )
        return cls(materialize(words, "bitmap"), word_index, bits)

    @classmethod
    def of_ids(cls, keys: DataFrame, id_col: str) -> Bitmap:
        """Build an exact bitmap of the integers in ``id_col``. Up to 64 consecutive ids share a word."""
        return cls._of(keys, F.shiftright(id_col, 6), _bit_mask(F.col(id_col)))

    @classmethod
    def of_hashes(cls, keys: DataFrame, num_keys: int, max_words: int) -> Bitmap:
        """Build a Bloom filter for ``num_keys`` keys. A tighter ``max_words`` cap raises the false positive rate."""
        # Cast to the key schema, since equal values only hash the same if their types match.
        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
        )
        bits = reduce(
            lambda a, b: a.bitwiseOR(b),
            (_bit_mask(F.shiftright(key_hash, 6 * n)) for n in range(BITS_PER_KEY)),
        )
        num_words = min(math.ceil(num_keys / KEYS_PER_WORD), max_words)
        return cls._of(
            keys,
            F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(num_words)),
            bits,
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        is_match = (F.col("bitmap_word") == self.word) & (
            F.col("bitmap_bits").bitwiseAND(self.bits) == self.bits
        )
        return df.join(F.broadcast(self.words), is_match, how)

    def held(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the bitmap, without shuffling ``df``."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key does not match the bitmap (the complement of ``held``)."""
        return self._join(df, "left_anti")


def _bit_mask(value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
