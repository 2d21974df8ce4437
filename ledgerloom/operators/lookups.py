"""Lookups that share a shuffle with the next transformation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_within_partitions(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    partition_by: list[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Add ``aggregates`` over the matching ``lookup_df`` rows to ``df``, like a left join with join key ``on``.

    A join would shuffle by all of ``on``. This shuffles by ``partition_by`` instead, which avoids a second shuffle for
    a downstream window or join on those columns. ``on`` must functionally determine ``partition_by``, the inputs must
    share no other columns, the aggregates must ignore nulls, and each ``partition_by`` group must be inherently small.
    """
    marked = df.withColumn("is_asking", F.lit(True))
    unioned = marked.unionByName(
        lookup_df.dropna(subset=on), allowMissingColumns=True
    ).repartition(*partition_by)
    key_window = Window.partitionBy(*partition_by, *on)
    enriched = unioned.withColumns(
        {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
    )
    return enriched.where("is_asking").select(*df.columns, *aggregates)
