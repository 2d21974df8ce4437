"""Split a corpus into contiguous shards of nearly equal byte size using distributed prefix sums.

Documents are range-partitioned by sort key. Per-partition totals give each partition's starting offset, and a running
sum within the partition gives each document's global offset, so no single task scans the whole corpus. Shard boundaries
are evenly spaced in bytes, and each document is assigned to the shard containing its midpoint. Texts are shuffled once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerloom.functions.columns import bind_once
from ledgerloom.llm.frames import (
    Lookup,
    get_shuffle_partitions,
    unused_column_name,
    text_of,
)
from ledgerloom.session import materialize

MAX_PARTITIONS = 100_000
"""Caps the size of the partition totals table and the range boundary list. Larger inputs get larger partitions."""

_SAMPLES_PER_PARTITION = 30


def stored_size(text_col: str) -> Column:
    """Return the text's size in UTF-8 bytes, plus one byte for its separator."""
    return F.octet_length(text_of(text_col)).cast("long") + 1


class _RangePartitioner:
    """Split sort keys into ranges with roughly equal row counts, using boundaries taken from a sample.

    Boundaries are computed once, so retried tasks assign rows to the same partitions. They do not affect the result.
    """

    def __init__(self, keys_df: DataFrame, rows: int, num_partitions: int):
        sample = keys_df.select("key").sample(
            min(1.0, num_partitions * _SAMPLES_PER_PARTITION / max(rows, 1)), seed=0
        )
        ranked_df = sample.withColumn(
            "rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("key"))
        )
        boundary_keys_df = ranked_df.where(F.col("rank") % _SAMPLES_PER_PARTITION == 0)
        boundaries_df = boundary_keys_df.agg(
            F.sort_array(F.collect_list("key")).alias("keys")
        )
        boundaries_json, self._count, distinct_count = boundaries_df.selectExpr(
            "to_json(keys)",
            "size(keys)",
            "size(array_distinct(transform(keys, key -> xxhash64(key))))",
        ).first()
        self._limits = F.from_json(
            F.lit(boundaries_json), ArrayType(keys_df.schema["key"].dataType)
        )
        self.has_crowded_key = distinct_count < self._count

    def partition_of(self, key: Column) -> Column:
        """Return the partition index: the number of boundaries at or below ``key``, found by binary search."""
        strides = F.lit(
            [1 << bit for bit in reversed(range(max(self._count.bit_length(), 1)))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return F.when(
                    F.get(self._limits, index + stride - 1) <= target, index + stride
                ).otherwise(index)

            return F.aggregate(strides, F.lit(0), advance)

        return bind_once(key, binary_search)


def _compute_partition_offsets(entries_df: DataFrame) -> DataFrame:
    """Return the cumulative ``bytes`` and ``rows`` preceding each partition."""
    totals_df = entries_df.groupBy(F.col("entry.partition").alias("key")).agg(
        F.sum("entry.size").alias("own_bytes"), F.count("*").alias("own_rows")
    )
    window = Window.partitionBy(F.lit(0)).orderBy("key")
    return totals_df.select(
        "key",
        (F.sum("own_bytes").over(window) - F.col("own_bytes")).alias("bytes"),
        (F.sum("own_rows").over(window) - F.col("own_rows")).alias("rows"),
    )


def _with_prefix_sums(rows: DataFrame, name: str, offsets: Lookup) -> DataFrame:
    """Add the global byte ``offset`` and row ``rank`` to the struct column ``name (partition, key, size)``."""
    entry = F.col(name)
    start_col = unused_column_name(rows, "start")
    window = (
        Window.partitionBy(entry.partition)
        .orderBy(entry.key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_entry = entry.withField("offset", F.sum(entry.size).over(window) - entry.size)
    df = rows.withColumn(
        name, local_entry.withField("rank", F.count("*").over(window) - 1)
    )
    shifted = entry.withField("offset", entry.offset + F.col(start_col).bytes)
    shifted = shifted.withField("rank", entry.rank + F.col(start_col).rows)
    return (
        offsets.attach(df, entry.partition, start_col, entry.key, "inner")
        .withColumn(name, shifted)
        .drop(start_col)
    )


def _assign(
    docs: DataFrame,
    num_shards: int,
    order: list[Column],
    size: Column,
    partition_bytes: int,
) -> DataFrame:
    key = F.struct(
        *(column.alias(f"part_{i}") for i, column in enumerate([*order, size]))
    )
    sizes_df = materialize(docs.select(key.alias("key"), size.alias("size")), "sizes")
    row_count, total_size = sizes_df.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(1))
    ).first()
    num_partitions = min(
        max(math.ceil(total_size / partition_bytes), 4 * get_shuffle_partitions(docs)),
        MAX_PARTITIONS,
    )
    partitioner = _RangePartitioner(sizes_df, row_count, num_partitions)
    if partitioner.has_crowded_key:
        # A skewed key fills whole partitions. Add a materialized row ID as a tiebreaker so its rows can be split.
        row_id_col = unused_column_name(docs, "serial")
        numbered_df = materialize(
            docs.withColumn(row_id_col, F.monotonically_increasing_id()), "numbered"
        )
        return _assign(
            numbered_df, num_shards, [*order, F.col(row_id_col)], size, partition_bytes
        ).drop(row_id_col)

    def build_entry(key: Column, size: Column) -> Column:
        return F.struct(
            partitioner.partition_of(key).alias("partition"),
            key.alias("key"),
            size.alias("size"),
        )

    def get_shard_id(doubled_offset: Column) -> Column:
        return F.call_function(
            "div",
            doubled_offset.cast("decimal(20)") * num_shards,
            F.lit(2 * total_size),
        ).cast("int")

    entries_df = sizes_df.select(
        build_entry(F.col("key"), F.col("size")).alias("entry")
    )
    partition_offsets = Lookup(_compute_partition_offsets(entries_df))
    ranked_df = _with_prefix_sums(entries_df, "entry", partition_offsets).select(
        "entry.*"
    )
    shard_id = get_shard_id(2 * F.col("offset") + F.col("size")).alias("key")
    shard_starts = Lookup(ranked_df.groupBy(shard_id).agg(F.min("rank").alias("rank")))

    entry_col = unused_column_name(docs, "entry")
    start_col = unused_column_name(docs, "first")
    entry, start = F.col(entry_col), F.col(start_col)
    sharded_df = _with_prefix_sums(
        docs.withColumn(entry_col, build_entry(key, size)), entry_col, partition_offsets
    )
    sharded_df = shard_starts.attach(
        sharded_df, get_shard_id(2 * entry.offset + entry.size), start_col, entry.rank
    )
    output_cols = {
        "size": entry.size,
        "shard": start.key,
        "slot": entry.rank - start.rank,
        "byte_offset": entry.offset,
    }
    return sharded_df.withColumns(output_cols).drop(entry_col, start_col)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    order: list[Column] | None = None,
    size: Column | None = None,
    partition_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``size``, ``shard``, ``slot`` (consecutive from 0 within each shard) and the global ``byte_offset``.

    ``order`` defaults to ``doc_id`` (nulls first), then a hash of ``text``; tied rows get consecutive slots. ``size``
    defaults to the text's ``stored_size``; nulls and values below 1 are treated as 1. Each shard differs from the mean
    shard size by less than the largest document, so a shard can be empty only next to a document larger than that mean.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    order = [F.col("doc_id"), F.xxhash64("text")] if order is None else order
    size = (
        stored_size("text") if size is None else F.greatest(size.cast("long"), F.lit(1))
    )
    return _assign(docs, num_shards, order, size, partition_bytes)


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, *, seed: int = 0
) -> DataFrame:
    """Run ``assign_shards`` in a random order determined by ``seed``, placing duplicate rows independently.

    All rows are numbered first to distinguish duplicates, which costs a second shuffle. If rows already differ in some
    column, such as a mixture's ``epoch``, call ``assign_shards`` directly with a hash of that column in ``order``.
    """
    numbered_df = materialize(assign_shards(docs, 1), "numbered")
    return assign_shards(
        numbered_df, num_shards, order=[F.xxhash64(F.lit(seed), "slot")]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
