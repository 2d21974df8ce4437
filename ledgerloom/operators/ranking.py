"""Rank rows within groups and collect each group's top rows into an ordered array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import to_column


def quantized_severity() -> Column:
    """Return severity in whole millionths, so that floating-point noise never breaks ties."""
    return F.expr("rint(severity_score * 1e6)")


def severity_desc() -> Column:
    return quantized_severity().desc()


def rank_within_groups(
    df: DataFrame,
    rank_column: str,
    partition_by: list[str],
    order_by: list[Column | str],
    limit: int | None = None,
) -> DataFrame:
    """Add each group's 1-based row number as ``rank_column``, keeping only the top ``limit`` rows if given.

    Spark applies the limit in every input partition before the shuffle, so groups of any size are safe with a limit.
    Without one, groups must be inherently small, such as the metrics of one month.
    """
    ranked = df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked if limit is None else ranked.where(F.col(rank_column) <= limit)


def collect_in_order(order_column: str, element: Column | str) -> Column:
    """Collect ``element`` into an array sorted by the unique ``order_column``. Groups must be of bounded size.

    Spark evaluates expressions inside this aggregate without codegen, so precompute an expensive ``element`` as a
    column.
    """
    return F.sort_array(
        F.collect_list(F.struct(order_column, to_column(element).alias("entry")))
    )["entry"]
