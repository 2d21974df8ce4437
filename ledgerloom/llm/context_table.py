"""Materialize the context counts of a corpus, and join texts to the context statistics they need.

Texts are partitioned into blocks and keys into ranges; the number of each grows with the corpus. Each block shuffles
its partial counts to the ranges, where they double as lookup requests: a range aggregates the counts and responds to
each block with the statistics for its keys. The most frequent keys are omitted from the responses and broadcast.

Texts and responses are stored as the small rows they are produced in, and are only combined in the task that processes
a block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.context_counts import (
    PREDICTOR_SHIFT,
    Counts,
    ContextStats,
    compress,
    decompress,
    run_starts,
)
from ledgerloom.llm.context_mixing import CONTEXTS, count_keys, to_token_stream
from ledgerloom.session import new_scratch_path

_TEXT_BYTES_PER_RANGE = 32 << 20
_BLOCK_BYTES = 16 << 20
_BYTES_AT_ONCE = 24 << 20
_ROW_OVERHEAD_BYTES = 64

_INT64_LIST = pa.list_(pa.int64())
_TEXT_FIELDS = {
    "highs": _INT64_LIST,
    "lows": _INT64_LIST,
    "lengths": _INT64_LIST,
    "streams": pa.binary(),
    "copies": _INT64_LIST,
}
_TEXT_BLOCK_SCHEMA = pa.schema({"block": pa.int64(), **_TEXT_FIELDS})
_REQUEST_SCHEMA = pa.schema(
    {"range": pa.int64(), "block": pa.int64(), "counts": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema(
    [*_REQUEST_SCHEMA, ("common", pa.binary()), ("rare", pa.binary())]
)

# A row can hold megabytes of already compressed data. Check the size after every row so readers never buffer many.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to use small Arrow batches and clean up the files of completed shuffles."""
    previous_conf = {
        name: spark.conf.get(name, None) for name in _LOW_FOOTPRINT_SETTINGS
    }
    for name, value in _LOW_FOOTPRINT_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _store(df: DataFrame, label: str) -> DataFrame:
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, so their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _leaving_nothing(result: pa.Table) -> pa.Table:
    """Release a completed step's working memory before the worker idles or is reused, and return ``result``."""
    _release_memory()
    return result


class ContextTable(NamedTuple):
    """All context counts as ``rows (range, counts)``, plus the statistics for the ``common`` keys.

    A key's range is ``key >> shift``. The common keys are the most frequent in each range, at most ``common_keys`` in total.
    """

    rows: DataFrame | None
    shift: int
    common_keys: int
    common: ContextStats

    def evidence(self, streams: Sequence[bytes]) -> ContextStats:
        """Fetch the statistics for all keys in a small number of in-memory streams."""
        keys = Counts.total(count_keys(streams, [0] * len(streams))).keys

        def filter_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, packed in _iter_rows(batches):
                counts = Counts.unpack(packed)
                yield pa.record_batch(
                    {"counts": [counts.at(np.isin(counts.keys >> 8, keys >> 8)).pack()]}
                )

        matched = self.rows.mapInArrow(filter_counts, "counts binary").toArrow()
        return Counts.total(map(Counts.unpack, matched["counts"].to_pylist())).evidence(
            keys
        )


class Block(NamedTuple):
    """The ``keys``, ``streams`` and ``copies`` of deduplicated texts, plus statistics for their ``rare`` context keys."""

    keys: list[dict[str, int]]
    streams: list[bytes]
    copies: list[int]
    rare: Iterator[ContextStats]


class Blocks(NamedTuple):
    """Materialized ``texts`` and their lookup responses (``answers``), both keyed by block ID."""

    texts: DataFrame
    answers: DataFrame

    def teaching(self) -> Blocks:
        """Return the training blocks, whose texts contributed to the counts."""
        return Blocks(*(df.where("block >= 0") for df in self))

    def apply(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows. A task holds one block in memory at a time."""

        def process_block(bundles: pa.Table, responses: pa.Table) -> pa.Table:
            texts, copies = zip(*sorted(_count_text_copies(bundles).items()))
            keys = [{"high": high, "low": low} for high, low, _ in texts]
            rare_stats = (
                ContextStats.unpack(packed.as_py()) for packed in responses["rare"]
            )
            _release_memory()
            return func(
                Block(keys, [stream for *_, stream in texts], list(copies), rare_stats)
            )

        responses_df = self.answers.where("block IS NOT NULL").select("block", "rare")
        cogrouped = self.texts.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda bundles, responses: _leaving_nothing(
                process_block(bundles, responses)
            ),
            schema,
        )


def _unpack_streams(lengths: list[int], packed: bytes) -> list[bytes]:
    concatenated = decompress(packed)
    return [
        concatenated[start:end]
        for start, end in pairwise(accumulate(lengths, initial=0))
    ]


def _bundle(copies: Mapping[tuple[int, int, bytes], int]) -> dict[str, object]:
    """Pack ``(high, low, stream)`` texts and their copy counts into one compressed row, sorted by key."""
    highs, lows, streams = zip(*(sorted_texts := sorted(copies)))
    packed = compress(b"".join(streams))
    copy_counts = [copies[text] for text in sorted_texts]
    return dict(
        zip(_TEXT_FIELDS, (highs, lows, list(map(len, streams)), packed, copy_counts))
    )


def _count_text_copies(bundles: pa.Table) -> Counter[tuple[int, int, bytes]]:
    copies = Counter()
    for highs, lows, lengths, packed, copy_counts in _iter_rows(
        bundles.select(list(_TEXT_FIELDS)).to_batches()
    ):
        for text, num_copies in zip(
            zip(highs, lows, _unpack_streams(lengths, packed)), copy_counts
        ):
            copies[text] += num_copies
    return copies


def _partition_into_blocks(texts_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign texts to blocks by key, materialize them, and choose a ``shift`` that bounds the size of each range.

    Duplicates are pre-aggregated within each task to avoid skewed blocks. Weights are learned per block, so
    scoring-only texts go to separate blocks with negative IDs.
    """
    size_expr = f"coalesce(sum(octet_length(text) + {_ROW_OVERHEAD_BYTES}) FILTER (WHERE copies {{}} 0), 0)"
    sizes = texts_df.selectExpr(size_expr.format(">"), size_expr.format("=")).first()
    num_training_blocks, num_scoring_blocks = (
        size // _BLOCK_BYTES + 1 for size in sizes
    )

    def preaggregate_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [
                    {"block": block_id, **_bundle(buffer)}
                    for block_id, buffer in buffers.items()
                ],
                _TEXT_BLOCK_SCHEMA,
            )

        buffers, buffered_bytes = defaultdict(Counter), 0
        for high, low, text, copies in _iter_rows(batches):
            buffer, stream = buffers[
                high % num_training_blocks if copies else ~(high % num_scoring_blocks)
            ], to_token_stream(text)
            if (high, low, stream) not in buffer:
                buffered_bytes += len(stream) + _ROW_OVERHEAD_BYTES
            buffer[high, low, stream] += copies
            if buffered_bytes > _BYTES_AT_ONCE:
                yield build_batch()
                buffers, buffered_bytes = defaultdict(Counter), 0
        yield build_batch()

    blocks_df = texts_df.select("key.*", "text", "copies").mapInArrow(
        preaggregate_texts, from_arrow_schema(_TEXT_BLOCK_SCHEMA)
    )
    return (
        _store(blocks_df, "texts"),
        PREDICTOR_SHIFT - (sum(sizes) // _TEXT_BYTES_PER_RANGE).bit_length(),
    )


def _build_lookup_requests(blocks_df: DataFrame, shift: int) -> DataFrame:
    """Compute each block's partial counts, with one row for each range it has keys in."""

    def count_block(bundles: pa.Table) -> pa.Table:
        block_id = bundles["block"][0].as_py()
        copies = _count_text_copies(bundles)
        rows = []
        _release_memory()
        for counts in count_keys(
            [stream for *_, stream in copies], list(copies.values())
        ):
            range_ids = (counts.keys >> shift).view(np.int64)
            for start, end in pairwise([*run_starts(range_ids), None]):
                rows.append(
                    {
                        "range": range_ids[start],
                        "block": block_id,
                        "counts": counts.at(slice(start, end)).pack(),
                    }
                )
        return pa.Table.from_pylist(rows, _REQUEST_SCHEMA)

    by_block = blocks_df.groupBy("block")
    return by_block.applyInArrow(
        lambda bundles: _leaving_nothing(count_block(bundles)),
        from_arrow_schema(_REQUEST_SCHEMA),
    )


def _common_key_quota(range_id: int, shift: int, max_common_keys: int) -> int:
    """Return a range's quota of common keys. Longer contexts have more keys, so they get a larger quota."""
    ranges_per_predictor = 1 << PREDICTOR_SHIFT - shift
    return (
        max_common_keys
        * CONTEXTS[range_id // ranges_per_predictor].order
        // (ranges_per_predictor * sum(context.order for context in CONTEXTS))
    )


def _build_lookup_responses(
    by_range: GroupedData, shift: int, max_common_keys: int
) -> DataFrame:
    """Aggregate each range and emit a response per block, plus a null-block row with its totals and common keys."""

    def aggregate_range(requests: pa.Table) -> pa.Table:
        range_id = requests["range"][0].as_py()
        total, requested_indices = Counts.total_and_places(
            [Counts.unpack(packed.as_py()) for packed in requests["counts"]]
        )
        stats = total.evidence(total.keys)
        is_rare = np.ones(len(total.keys), bool)
        num_common = min(
            _common_key_quota(range_id, shift, max_common_keys),
            np.count_nonzero(total.times),
        )
        is_rare[np.argsort(-total.times, kind="stable")[:num_common]] = False
        packed_common = stats.at(~is_rare).pack() if num_common else None
        rows = [
            {
                "range": range_id,
                "counts": total.at(total.times > 0).pack(),
                "common": packed_common,
            }
        ]
        for block_id, indices in zip(requests["block"].to_pylist(), requested_indices):
            if block_id is not None:
                rows.append(
                    {
                        "block": block_id,
                        "rare": stats.take(
                            indices.compress(is_rare.take(indices))
                        ).pack(),
                    }
                )
        return pa.Table.from_pylist(rows, _RESPONSE_SCHEMA)

    return by_range.applyInArrow(
        lambda requests: _leaving_nothing(aggregate_range(requests)),
        from_arrow_schema(_RESPONSE_SCHEMA),
    )


def count_contexts(
    texts_df: DataFrame, max_common_keys: int, *, keep_totals: bool = True
) -> tuple[ContextTable, Blocks]:
    """Count next bytes per context in ``texts_df (key, text, copies)``, and store the texts in blocks with statistics.

    ``key`` is a ``content_key``. It determines a text's block and its position there, so neither depends on the input
    partitioning. A text with zero ``copies`` does not contribute to the counts, and one that appears with both zero and
    nonzero ``copies`` is stored in two blocks. The table's ``rows`` are only needed to score additional texts later,
    and are ``None`` if ``keep_totals`` is false.
    """
    blocks_df, shift = _partition_into_blocks(texts_df)
    responses_df = _build_lookup_responses(
        _build_lookup_requests(blocks_df, shift).groupBy("range"),
        shift,
        max_common_keys,
    )
    responses_df = _store(
        responses_df if keep_totals else responses_df.drop("counts"), "answers"
    )
    common_rows = (
        responses_df.where("common IS NOT NULL")
        .select("range", "common")
        .toArrow()
        .sort_by("range")
    )
    common_stats = ContextStats.chain(
        ContextStats.unpack(packed.as_py()) for packed in common_rows["common"]
    )
    totals_df = (
        responses_df.where("counts IS NOT NULL").select("range", "counts")
        if keep_totals
        else None
    )
    return ContextTable(totals_df, shift, max_common_keys, common_stats), Blocks(
        blocks_df, responses_df
    )


def join_counts(texts_df: DataFrame, table: ContextTable) -> Blocks:
    """Store additional texts from ``texts_df (key, text)`` in blocks, joined to the statistics in ``table``.

    If the texts are larger than the counted corpus, each range is replicated so that no replica serves too many blocks.
    """
    blocks_df, shift = _partition_into_blocks(texts_df.withColumn("copies", F.lit(0)))
    num_replicas = 1 << max(table.shift - shift, 0)
    requests_df = _build_lookup_requests(blocks_df, table.shift).withColumn(
        "replica", F.expr(f"pmod(block, {num_replicas})")
    )
    totals_df = table.rows.withColumn(
        "replica", F.expr(f"explode(sequence(0L, {num_replicas - 1}))")
    )
    by_range = requests_df.unionByName(totals_df, allowMissingColumns=True).groupBy(
        "range", "replica"
    )
    responses_df = _build_lookup_responses(
        by_range, table.shift, table.common_keys
    ).where("block IS NOT NULL")
    return Blocks(blocks_df, _store(responses_df, "answers"))
