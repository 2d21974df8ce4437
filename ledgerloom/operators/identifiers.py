"""Surrogate key generation without a sequence, a global sort or a second pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_ID_BUCKETS = 4096


def with_id_bucket(df: DataFrame, key: list[str]) -> DataFrame:
    """Add the hash bucket column ``lane``. Data already partitioned by it is assigned ids without a shuffle."""
    return df.withColumn("lane", F.pmod(F.xxhash64(*key), F.lit(NUM_ID_BUCKETS)))


def assign_ids(
    df: DataFrame, id_col: str, key: list[str], after: int, count: Column | None = None
) -> DataFrame:
    """Add ``id_col`` with a unique id greater than ``after`` for each row.

    Rows are hashed into buckets by their unique ``key``, and each bucket uses its own residue class modulo
    ``NUM_ID_BUCKETS``. The ids depend only on the input rows, so task retries and reruns produce the same ones. With
    ``count``, each row reserves that many ids, which can be computed with ``reserved_id``.
    """
    count = F.lit(1) if count is None else count
    bucketed = df if "lane" in df.columns else with_id_bucket(df, key)
    running_window = (
        Window.partitionBy("lane")
        .orderBy(*key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.sum(count).over(running_window) - count
    return bucketed.withColumn(
        id_col, offset * NUM_ID_BUCKETS + F.col("lane") + (after + 1)
    ).drop("lane")


def fill_ids(df: DataFrame, id_col: str, key: list[str], after: int) -> DataFrame:
    """Assign ids like ``assign_ids``, but only to rows where ``id_col`` is null."""
    with_new_ids = assign_ids(
        df, "new_id", key, after, count=F.isnull(id_col).cast("int")
    )
    return with_new_ids.withColumn(id_col, F.coalesce(id_col, "new_id")).drop("new_id")


def reserved_id(first_id: Column, index: Column) -> Column:
    """Return the reserved id at zero-based ``index``, starting from ``first_id``. Ids increase with the index."""
    return first_id + index.cast("bigint") * NUM_ID_BUCKETS
