"""DataFrame helpers for collision-free column names, sampling, broadcasting and skew-aware lookup joins."""

from __future__ import annotations

import pickle
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

BROADCAST_SETTING = "spark.ledgerloom.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 64
_HOT_KEY_SHARE = 0.005


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def text_of(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def content_key(*names: str) -> Column:
    """Hash the named columns into a null-safe 128-bit join key. Null matches only null."""
    hash_inputs = [
        expr for name in names for expr in (F.col(name).isNull(), F.col(name))
    ]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        # Serialize arrays as out-of-band buffers to avoid an extra copy on both the driver and the executors.
        buffers = []
        payload = cloudpickle.dumps(self._value, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (payload,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value along with its class definitions, which a plain Spark broadcast omits."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def sample_distinct_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, added as ``draw``. The sample is independent of partitioning."""
    hashed_rows = rows.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("*"), 1) / float(1 << 63)
    )
    return (
        hashed_rows.where(F.col("draw") * rows.count() <= 2 * max_rows)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )


def sample_texts(rows: DataFrame, max_rows: int, max_bytes: int) -> list[Row]:
    """Collect rows from ``sample_distinct_rows``, up to ``max_bytes`` of ``text`` in total. No text is truncated."""
    text_bytes = F.octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy(F.lit(0)).orderBy("draw")
    )
    sample = (
        sample_distinct_rows(rows, max_rows)
        .where(text_bytes <= max_bytes)
        .withColumn("bytes", cumulative_bytes)
    )
    return (
        sample.where(F.col("bytes") <= max_bytes)
        .sortWithinPartitions("draw")
        .select(rows.columns)
        .collect()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table fits ``BROADCAST_SETTING``, estimating size from row count and JSON length."""
    budget_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    budget_bytes -= df.count() * _ROW_OVERHEAD_BYTES
    return (
        budget_bytes >= 0
        and (df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0)
        <= budget_bytes
    )


class Lookup:
    """Materialized lookup table with a ``key`` column, for joining to a much larger, skewed DataFrame.

    Small tables use a broadcast join. Larger ones use a sort-merge join with salting: up to 200 hot keys, which may
    each account for 0.5% of the other side's rows, are detected first and their rows spread across all partitions.
    """

    def __init__(
        self, table: DataFrame, *, is_stored: bool = False, may_broadcast: bool = True
    ):
        self.table = table if is_stored else materialize(table, "lookup")
        self.is_broadcast = may_broadcast and fits_broadcast(self.table)

    def attach(
        self,
        rows: DataFrame,
        join_key: Column,
        output_col: str,
        salt_by: Column,
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``rows`` on ``join_key``, adding each matching lookup row as the struct column ``output_col``.

        ``salt_by`` must vary among rows with the same key. ``where`` is an additional join condition and may reference
        ``output_col``.
        """
        entries = self.table.select(F.struct("*").alias(output_col))
        entry_key = F.col(output_col)["key"]
        condition = (
            join_key == entry_key if where is None else (join_key == entry_key) & where
        )
        if self.is_broadcast:
            return rows.join(F.broadcast(entries), condition, how)

        hot_keys = (
            rows.select(F.xxhash64(join_key).alias("key"))
            .freqItems(["key"], _HOT_KEY_SHARE)
            .first()[0]
        )
        num_salts = get_shuffle_partitions(rows)
        salt_col = unused_column_name(rows, "salt")
        entry_salts = F.sequence(
            F.lit(0),
            F.when(F.xxhash64(entry_key).isin(hot_keys), num_salts - 1).otherwise(0),
        )
        row_salt = F.when(
            F.xxhash64(join_key).isin(hot_keys),
            F.pmod(F.hash(salt_by), F.lit(num_salts)),
        ).otherwise(0)
        salted_entries = entries.withColumn(salt_col, F.explode(entry_salts))
        # Without the hint, Spark would estimate from the compressed file size and broadcast a much larger table.
        return rows.join(
            salted_entries.hint("merge"), condition & (row_salt == F.col(salt_col)), how
        ).drop(salt_col)
