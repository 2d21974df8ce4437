"""Salted joins for joining group aggregates back to their rows without sending a hot key to a single task.

Each row is salted, the aggregation records which salts occur in each group, and the aggregate is replicated only for
those salts. A two-row group needs at most two copies, while a group with a third of the table is spread over all salts.
Adaptive query execution (AQE) then splits any partition that is still too large.

    salted = with_salt(lines, "line_id")
    aggregates = salted.groupBy(*key).agg(F.min("line_id").alias("first"), salt_bitmask())
    join_salted(salted, aggregates, key)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.scope import Scope
from ledgerloom.session import materialize

NUM_SALTS = 64
"""Number of salt values, one per bit of the mask built by ``salt_bitmask``."""


def with_salt(rows: DataFrame, *hash_cols: Column | str) -> DataFrame:
    """Add ``salt`` by hashing columns that vary within a group. Hashing keeps it deterministic across task retries."""
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(*hash_cols), F.lit(NUM_SALTS)).cast("int")
    )


def salt_bitmask() -> Column:
    """Return the aggregate column ``salts``, a bitmask of the salt values present in a group."""
    return F.expr("bit_or(shiftleft(1L, salt)) AS salts")


def join_salted(
    rows: DataFrame, aggregates: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join salted ``rows`` to ``aggregates``, which must have one row per key with that key's ``salts`` bitmask."""
    replicated = aggregates.withColumn(
        "salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    ).where("getbit(salts, salt) = 1")
    return rows.join(replicated.drop("salts"), [*on, "salt"], how).drop("salt")


def join_salted_with_prefilter(
    rows: DataFrame, aggregates: DataFrame, on: list[str]
) -> DataFrame:
    """Like ``join_salted``, but drop most unmatched rows before the shuffle. Use when only a few groups remain."""
    aggregates = materialize(aggregates, "groups")
    return join_salted(Scope(aggregates.select(*on)).prune(rows), aggregates, on)


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Rebalance the aggregated side of a join to enable AQE skew handling where salting does not apply.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. A side that was just grouped
    by the join key would skip its shuffle, leaving the other side's hot key in a single task.
    """
    return aggregates.hint("rebalance")
