"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter, in any script, maps to a random vector of +1 and -1. A character n-gram is encoded as the product of its
letter vectors, each rotated by its distance from the end of the n-gram, which makes distinct n-grams nearly orthogonal.
A text's profile is the sum of its n-gram vectors, and a language's prototype is the sum of its texts' profiles. The sums
are order-independent, so each task aggregates its own partition. The model is trained on the full corpus and takes a
few kilobytes per language regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import shake_128
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slice_by_bytes
from ledgerloom.llm.frames import unused_column_name, text_of

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
"""Limits the number of prototypes, since every task holds them in memory. More distinct labels raise an error."""

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_NEXT_PROFILE, _NEXT_TEXT = "\n", "\t"

_BYTES_AT_ONCE = 2 << 20
_LETTERS_AT_ONCE = 1 << 19
_TEXTS_PER_BATCH = 64
_RUNS_AT_ONCE = 512


def letters_of(text: bytes) -> str:
    """Normalize text to lowercase words surrounded by spaces. Digits, symbols and punctuation act as separators."""
    words = _WORD.findall(text.decode(errors="replace").lower())
    return f" {' '.join(words)} " if words else ""


@dataclass(frozen=True)
class Encoder:
    """Encodes text as vectors of size ``dimensions``, using character n-grams of length ``order`` (spaces included)."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.order < 1 or self.dimensions < 8 * self.order or self.dimensions % 8:
            raise ValueError(
                "order must be at least 1, and dimensions a multiple of 8 and at least 8 times the order"
            )

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return a letter's bit-packed vector, where a set bit means -1. Hashing avoids storing a lookup table."""
        return np.frombuffer(
            shake_128(f"{self.seed}:{code_point}".encode()).digest(
                self.dimensions // 8
            ),
            np.uint8,
        )

    def profiles(self, texts: Sequence[str]) -> np.ndarray:
        """Sum the n-gram vectors of each text normalized by ``letters_of``. Short, non-empty texts are padded."""
        stream = _NEXT_PROFILE.join(text and text.rjust(self.order) for text in texts)
        sums = np.zeros((len(texts), self.dimensions))
        text_offset = 0
        for start in range(0, len(stream) - self.order + 1, _LETTERS_AT_ONCE):
            chunk = stream[start : start + _LETTERS_AT_ONCE + self.order - 1]
            self._bundle(
                np.frombuffer(chunk.encode("utf-32-le"), np.int32), sums[text_offset:]
            )
            text_offset += chunk.count(_NEXT_PROFILE, 0, _LETTERS_AT_ONCE)
        return sums

    def _bind(self, runs: np.ndarray, letter_vectors: np.ndarray) -> np.ndarray:
        """Encode each row of letter indices as an n-gram vector. XOR on the bits is equivalent to multiplying signs."""
        rotated = (
            np.roll(letter_vectors[runs[:, -1 - distance]], distance, axis=1)
            for distance in range(self.order)
        )
        return np.unpackbits(np.bitwise_xor.reduce(list(rotated)), axis=1)

    def _bundle(self, code_points: np.ndarray, sums: np.ndarray) -> None:
        """Add a chunk's n-grams to the per-text ``sums``. Each distinct n-gram is encoded once and weighted by count."""
        letter_ids, alphabet = pd.factorize(code_points)
        windows = np.lib.stride_tricks.sliding_window_view(letter_ids, self.order)
        ngram_ids = windows[:, 0]
        for offset in range(1, self.order):
            ngram_ids = pd.factorize(ngram_ids * len(alphabet) + windows[:, offset])[0]
        positions = np.empty(ngram_ids.max() + 1, np.int64)
        positions[ngram_ids] = np.arange(len(ngram_ids))
        ngrams = windows[positions]

        text_ids = np.cumsum(code_points[: len(ngram_ids)] == ord(_NEXT_PROFILE))
        pair_ids, counts = np.unique(
            ngram_ids * len(sums) + text_ids, return_counts=True
        )
        ngram_ids, text_ids = np.divmod(pair_ids, len(sums))
        counts *= ~np.isin(alphabet[ngrams], [ord(_NEXT_PROFILE), ord(_NEXT_TEXT)]).any(
            axis=1
        )[ngram_ids]

        letter_vectors = np.array(
            [self.letter_bits(code_point) for code_point in alphabet.tolist()]
        )
        for start, end in pairwise(
            [*range(0, len(ngrams), _RUNS_AT_ONCE), len(ngrams)]
        ):
            batch_slice = slice(*np.searchsorted(ngram_ids, [start, end]))
            weights = np.zeros((len(sums), end - start), np.float32)
            weights[text_ids[batch_slice], ngram_ids[batch_slice] - start] = counts[
                batch_slice
            ]
            negative_counts = weights @ self._bind(
                ngrams[start:end], letter_vectors
            ).astype(np.float32)
            sums += weights.sum(axis=1, keepdims=True) - 2 * negative_counts


class Prototypes(NamedTuple):
    """Trained prototypes: ``languages`` in ascending order, with one row of ``vectors`` per language."""

    languages: list[str]
    vectors: np.ndarray
    encoder: Encoder

    def nearest(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's nearest language and cosine similarity to its prototype, or ``UNDETERMINED`` and 0."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = self.encoder.profiles(texts)
        norm_products = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(self.vectors, axis=1)
        )
        cosines = profiles @ self.vectors.T / norm_products.clip(1)
        labels = [
            self.languages[best] if text else UNDETERMINED
            for text, best in zip(texts, cosines.argmax(axis=1))
        ]
        return labels, cosines.max(axis=1).clip(0, 1)


def _sum_by_language(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the text profiles in a partition into one vector per language."""
    sums = defaultdict(float)
    for batch in batches:
        labels = iter(batch["label"].to_pylist())
        for chunk in slice_by_bytes(batch["text"], _BYTES_AT_ONCE):
            texts_by_label = defaultdict(list)
            for normalized, label in zip(map(letters_of, chunk.to_pylist()), labels):
                if normalized:
                    texts_by_label[label].append(normalized.rjust(encoder.order))
            for label, texts in texts_by_label.items():
                sums[label] += encoder.profiles([_NEXT_TEXT.join(texts)])[0]
            _check_language_count(len(sums))
    if sums:
        yield pa.record_batch(
            {
                "label": list(sums),
                "vector": [vector.astype(np.int64) for vector in sums.values()],
            }
        )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")


def train_prototypes(
    docs: DataFrame,
    encoder: Encoder = Encoder(),
    *,
    text: str = "text",
    label: str = "lang",
) -> Prototypes:
    """Train one prototype per ``label`` value from all of its texts, without shuffling any text.

    Rows with a null label or no letters are ignored, and duplicate rows count every time. The sums are exact, so the
    result is independent of partitioning. An empty DataFrame yields a model with no languages.
    """
    labelled_docs = docs.select(
        F.col(label).cast("string").alias("label"),
        F.col(text).cast("binary").alias("text"),
    )
    partial_sums = labelled_docs.dropna().mapInArrow(
        lambda batches: _sum_by_language(encoder, batches),
        "label string, vector array<bigint>",
    )
    entries = partial_sums.selectExpr(
        "label", "posexplode(vector) AS (dimension, entry)"
    )
    totals = entries.groupBy("label", "dimension").agg(F.sum("entry").alias("total"))
    vectors = totals.groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("dimension", "total"))).total
    )
    prototype_rows = sorted(vectors.take(MAX_LANGUAGES + 1))
    _check_language_count(len(prototype_rows))
    matrix = np.array([vector for _, vector in prototype_rows], float).reshape(
        -1, encoder.dimensions
    )
    return Prototypes([language for language, _ in prototype_rows], matrix, encoder)


def identify_languages(
    docs: DataFrame, prototypes: Prototypes, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language whose prototype is nearest to the full text, and its cosine similarity ``score``.

    Negative similarities are clipped to 0, and ties resolve to the first language in sort order. Texts that are null or
    have no letters get ``und`` with score 0, as do all texts if the model has no languages. No shuffle is required.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _BYTES_AT_ONCE):
                for start in range(0, len(chunk), _TEXTS_PER_BATCH):
                    normalized = list(
                        map(
                            letters_of,
                            chunk[start : start + _TEXTS_PER_BATCH].to_pylist(),
                        )
                    )
                    yield pa.StructArray.from_arrays(
                        prototypes.nearest(normalized), ["lang_pred", "score"]
                    )

    temp_col = unused_column_name(docs, "language")
    predictions = docs.withColumn(
        temp_col, predict_language.asNondeterministic()(text_of(text).cast("binary"))
    )
    return predictions.withColumns(
        {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    ).drop(temp_col)
