"""Call an external service, such as a report API or a hosted text model, once per row."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.sources.journal import Journal

FIRST_CHUNK_SIZE = 100
MAX_CHUNK_GROWTH = 10
"""Maximum chunk size growth factor between batches. Limits the work at risk after a few fast responses."""


@dataclass(frozen=True)
class Service:
    """A caller-supplied text-to-text function with its concurrency and retry settings.

    Calls are made in chunks, at most ``concurrency`` chunks at a time. A chunk holds about ``chunk_size`` calls. If
    that is unset, chunks are sized to take ``chunk_seconds``, with a minimum of ``FIRST_CHUNK_SIZE`` calls. A call
    that raises is tried up to ``attempts`` times in total, with exponential backoff starting at ``pause_seconds``.
    """

    call: Callable[[str], str]
    concurrency: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0
    chunk_size: int | None = None
    chunk_seconds: float = 30.0

    def __post_init__(self) -> None:
        if min(self.concurrency, self.attempts) < 1 or (
            self.chunk_size is not None and self.chunk_size < 1
        ):
            raise ValueError("concurrency, attempts and chunk_size must be at least 1")

    def ask(self, requests: DataFrame, input_col: str, journal: Journal) -> DataFrame:
        """Call the service with the ``input_col`` value of each request that has no response in ``journal`` yet.

        The other columns form the request key. Chunks run in batches of ``concurrency`` and each is journaled on
        completion, so a restart or executor loss repeats only unfinished chunks. Returns the whole journal deduplicated
        by key, with a ``body`` or an ``error`` in place of ``input_col``. Reading the result triggers no further calls.
        """
        key_cols = requests.drop(input_col).columns
        schema = requests.selectExpr(
            *key_cols, "string(NULL) AS body", "string(NULL) AS error"
        ).schema
        for batch in self._waves(
            requests.join(journal.read(schema), key_cols, "left_anti")
        ):
            journal.append(self._answer(batch, input_col))
        return journal.read(schema).dropDuplicates(key_cols)

    def _waves(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield ``requests`` in batches of ``concurrency`` chunks, each sized from the previous batch's duration.

        Each batch is a Spark job, so with a fixed chunk size, job startup overhead would dominate for a fast service.
        Positions increase within each file, so Parquet statistics let each batch skip the rows of other batches.
        """
        indexed = requests.withColumns(
            {
                "part": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
        pending = materialize(indexed, "questions")
        partition_stats = sorted(
            pending.groupBy("part")
            .agg(F.min("position"), F.count("*"))
            .drop("part")
            .collect()
        )

        def offset_to_position(offset: int) -> int:
            for min_position, count in partition_stats:
                if offset < count:
                    break
                offset -= count
            return min_position + offset

        start = 0
        total = sum(count for _, count in partition_stats)
        chunk_size = self.chunk_size or FIRST_CHUNK_SIZE
        while start < total:
            end = min(start + chunk_size * self.concurrency, total)
            started_at = time.perf_counter()
            in_batch = F.col("position").between(
                offset_to_position(start), offset_to_position(end - 1)
            )
            yield pending.where(in_batch).drop("part", "position")
            start = end
            if self.chunk_size is None:
                growth_factor = min(
                    self.chunk_seconds / (time.perf_counter() - started_at),
                    MAX_CHUNK_GROWTH,
                )
                chunk_size = max(int(chunk_size * growth_factor), FIRST_CHUNK_SIZE)

    def _answer(self, requests: DataFrame, input_col: str) -> DataFrame:
        call = self.call
        max_attempts = self.attempts
        backoff_seconds = self.pause_seconds

        def call_with_retries(text: str) -> tuple[str | None, str | None]:
            for attempt in range(max_attempts):
                try:
                    body = call(text)
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                    if attempt + 1 < max_attempts:
                        time.sleep(backoff_seconds * 2**attempt)
                else:
                    if isinstance(body, str):
                        return body.encode(errors="replace").decode(), None
                    return None, f"Expected text but got {type(body).__name__}"
            return None, error

        def call_batch(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                [call_with_retries(text) for text in texts], columns=["body", "error"]
            )

        service_udf = F.pandas_udf(
            call_batch, "body string, error string"
        ).asNondeterministic()
        responses = requests.repartition(self.concurrency).withColumn(
            "answer", service_udf(input_col)
        )
        return responses.select(*requests.drop(input_col).columns, "answer.*")
