"""Column expressions for tokenizing text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a token delimited by ASCII whitespace."""

# Listing the separators individually lets Java compile them to a bit set, which is three times as fast as range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
ALNUM_TOKEN_PATTERN = f"[^{_SEPARATORS}]+"
"""Matches a sequence of digits, letters and non-ASCII characters."""


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. ASCII-only text uses the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def find_words(text: Column, pattern: str = WHITESPACE_TOKEN_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_words(text: Column, pattern: str = WHITESPACE_TOKEN_PATTERN) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ngram_first_elements(items: Column, n: int) -> Column:
    """Return the first element of each n-gram in an array."""
    return F.slice(items, 1, F.greatest(F.size(items) - (n - 1), F.lit(0)))


def ngram_hash(words: Column, start: Column, n: int) -> Column:
    """Return a 64-bit hash of the n-gram beginning at the zero-based index ``start``."""
    return F.xxhash64(words[start], *(words[start + offset] for offset in range(1, n)))
