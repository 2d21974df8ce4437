"""Find the rows where a group's running total crosses a threshold, without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.scope import Scope

MAX_WINDOW_ROWS = 2**16
"""Maximum group size, in rows, for computing running totals with a single window."""


def _with_totals(
    rows: DataFrame, group_cols: list[str], measures: list[str]
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    group_window = Window.partitionBy(*group_cols)
    totals = {
        f"{measure}_total": F.sum(measure).over(group_window).cast(dtypes[measure])
        for measure in measures
    }
    return rows.withColumns(
        totals | {f"{measure}_before": F.lit(0) for measure in measures}
    )


def _accumulate(
    rows: DataFrame, within: list[str], order: list[str], measures: list[str]
) -> DataFrame:
    """Increment each ``<measure>_before`` by the sum of the preceding rows in the same window partition."""
    dtypes = dict(rows.dtypes)
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            f"{name}_before": (
                F.col(f"{name}_before") + F.sum(name).over(window) - F.col(name)
            ).cast(dtypes[name])
            for name in measures
        }
    )


def _refine_crossing_buckets(
    rows: DataFrame,
    group_cols: list[str],
    levels: list[Column],
    measures: list[str],
    is_crossing: Column,
) -> DataFrame:
    """Aggregate into coarse buckets, then drill down into those containing a crossing until single rows remain."""
    level_cols = [f"level{depth}" for depth in range(len(levels))]
    dtypes = dict(rows.dtypes)
    rollups = [rows.withColumns(dict(zip(level_cols, levels)))]
    for depth in range(len(level_cols) - 1, 0, -1):
        sums = [
            F.sum(measure).cast(dtypes[measure]).alias(measure) for measure in measures
        ]
        rollups.insert(
            0, rollups[0].groupBy(*group_cols, *level_cols[:depth]).agg(*sums)
        )

    inherited_cols = [
        f"{measure}_{suffix}" for measure in measures for suffix in ("before", "total")
    ]
    buckets = _with_totals(rollups[0], group_cols, measures)
    for depth, level_col in enumerate(level_cols):
        parent_key = [*group_cols, *level_cols[:depth]]
        if depth:
            buckets = rollups[depth].join(
                buckets.select(*parent_key, *inherited_cols), parent_key
            )
        buckets = _accumulate(buckets, parent_key, [level_col], measures).where(
            is_crossing
        )
    return buckets.drop(*level_cols)


def find_crossings(
    rows: DataFrame,
    group_cols: list[str],
    order: list[str],
    build_levels: Callable[[DataFrame], list[Column]],
    measures: list[str],
    is_crossing: Column,
) -> DataFrame:
    """Return the rows where a running total, partitioned by ``group_cols`` and sorted by ``order``, crosses a threshold.

    Adds two columns for each of the ``measures``, which must be non-negative: ``<measure>_before``, the sum over
    preceding rows, and ``<measure>_total``, the sum over the group. ``is_crossing`` is a predicate on these columns
    that tests whether a threshold falls within a row or a bucket of consecutive rows.

    Large groups are searched hierarchically, so each window partition holds only the children of one bucket.
    ``build_levels`` takes their rows and returns the bucketing expressions along ``order``, from coarsest to finest;
    the last must distinguish individual rows. ``rows`` is read several times and should be a plain scan.
    """

    def find_with_window(df: DataFrame) -> DataFrame:
        return _accumulate(
            _with_totals(df, group_cols, measures), group_cols, order, measures
        ).where(is_crossing)

    large_groups = Scope.of(
        rows.groupBy(*group_cols).count().where(F.col("count") > MAX_WINDOW_ROWS),
        group_cols,
    )
    if not large_groups.size:
        return find_with_window(rows)
    large_rows = large_groups.keep(rows)
    large_crossings = _refine_crossing_buckets(
        large_rows, group_cols, build_levels(large_rows), measures, is_crossing
    )
    return find_with_window(
        rows.join(large_groups.keys, group_cols, "left_anti")
    ).unionByName(large_crossings)
