"""Filter DataFrames to a subset of companies, months or KPIs."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.bitmaps import Bitmap
from ledgerloom.session import materialize

MAX_PUSHED_KEYS = 10
"""Maximum number of keys to also push down as an IN predicate, which enables data skipping in Parquet scans."""

MAX_BROADCAST_KEYS = 500_000
"""Maximum number of keys to broadcast directly."""

WORDS_PER_BROADCAST_KEY = 4
"""Bitmap words that fit in the memory of one key, including its strings. Larger key sets are broadcast as bitmaps."""


class Scope:
    """A set of keys whose cached count determines the filtering strategy.

    ``keys`` is read several times and should be cheap to scan; ``Scope.of`` materializes the keys of any DataFrame.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self._distinct_values: dict[tuple[str, ...], set[tuple]] = {}
        self._counting = threading.Lock()
        self._filters: dict[tuple[str, ...], Bitmap] = {}
        self._hashing = threading.Lock()

    @classmethod
    def of(cls, rows: DataFrame, key: list[str]) -> Scope:
        return cls(materialize(rows.select(*key).distinct(), "scope"))

    @classmethod
    def of_companies(cls, spark: SparkSession, company_ids: Iterable[str]) -> Scope:
        rows = spark.createDataFrame(
            [(company_id,) for company_id in company_ids], "company_id string"
        )
        return cls.of(rows, ["company_id"])

    @cached_property
    def size(self) -> int:
        """The number of rows in ``keys``, including duplicates."""
        return self.keys.count()

    @cached_property
    def companies(self) -> Scope:
        """This scope projected onto ``company_id``."""
        if self.keys.columns == ["company_id"]:
            return self
        return (
            Scope(self.keys.select("company_id"))
            if self.is_small
            else Scope.of(self.keys, ["company_id"])
        )

    def distinct_values(self, *expressions: str) -> set[tuple]:
        """Collect the distinct values of SQL expressions over the keys to the driver. Cardinality must be bounded."""
        with self._counting:
            if expressions not in self._distinct_values:
                projected = self.keys.selectExpr(*expressions)
                counts = projected.groupBy(*projected.columns).count().collect()
                self._distinct_values[expressions] = {tuple(row[:-1]) for row in counts}
                self.size = sum(row[-1] for row in counts)
        return self._distinct_values[expressions]

    @cached_property
    def _few_keys(self) -> list[Row]:
        return self.keys.take(MAX_PUSHED_KEYS)

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_KEYS

    @property
    def _max_words(self) -> int:
        return MAX_BROADCAST_KEYS * WORDS_PER_BROADCAST_KEY

    def bloom_filter(self, on: list[str]) -> Bitmap | None:
        """Return a size-bounded Bloom filter of the keys, or ``None`` if the scope is small or broadcasting is off."""
        if self.is_small or not self._max_words:
            return None
        with self._hashing:
            if tuple(on) not in self._filters:
                self._filters[tuple(on)] = Bitmap.of_hashes(
                    self.keys.select(*on), self.size, self._max_words
                )
        return self._filters[tuple(on)]

    def prune(self, rows: DataFrame, on: list[str] | None = None) -> DataFrame:
        """Drop as many out-of-scope rows as possible without a shuffle.

        The result is exact for a small scope; a large one uses a Bloom filter and may leave false positives. Intended
        for prefiltering ledger lines before an aggregation, where a shuffle just to filter would cost more than it
        saves; ``settle`` removes the false positives afterwards. ``on`` defaults to all key columns.
        """
        on = on or self.keys.columns
        if self.size <= MAX_PUSHED_KEYS:
            for name in on:
                rows = rows.where(
                    F.col(name).isin([key[name] for key in self._few_keys])
                )
        if self.is_small:
            return rows.join(F.broadcast(self.keys.select(*on)), on, "left_semi")
        bitmap = self.bloom_filter(on)
        return bitmap.held(rows) if bitmap else rows

    def settle(self, rows: DataFrame, on: list[str] | None = None) -> DataFrame:
        """Remove the false positives left by ``prune``, once the rows have been reduced to a few per key."""
        if self.is_small:
            return rows
        # Use an inner join: the optimizer would push a semi join below a top-k and shuffle its entire input.
        on = on or self.keys.columns
        return rows.join(self.keys.select(*on).distinct(), on)

    def keep(self, rows: DataFrame, on: list[str] | None = None) -> DataFrame:
        """Return the rows in scope, with no false positives."""
        on = on or self.keys.columns
        pruned = self.prune(rows, on)
        return (
            pruned
            if self.is_small
            else pruned.join(self.keys.select(*on), on, "left_semi")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those in scope, including a few false positives, and the rest, without a shuffle.

        Rows with equal keys end up on the same side. Key comparison is null-safe.
        """
        bitmap = Bitmap.of_hashes(self.keys, max(self.size, 1), max(self._max_words, 1))
        return bitmap.held(rows), bitmap.others(rows)

    def keep_ids(self, rows: DataFrame) -> DataFrame:
        """Like ``keep``, for integer IDs. Avoids a shuffle if their exact bitmap is small enough to broadcast."""
        if not self.is_small:
            bitmap = Bitmap.of_ids(self.keys, *self.keys.columns)
            if bitmap.words.count() <= self._max_words:
                return bitmap.held(rows)
        return self.keep(rows)
