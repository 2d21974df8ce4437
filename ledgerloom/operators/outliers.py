"""Iterative detection rules where each result depends on earlier ones, which window functions cannot express.

Each series is collected into an array, bounded by its number of months, and reduced inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import bind_once
from ledgerloom.functions.money import MONEY, cents
from ledgerloom.operators.detection import (
    ROLLING_ROWS,
    ZSCORE_TOLERANCE,
    Thresholds,
    meets_percent_threshold,
)
from ledgerloom.tables import KPI_KEY, SERIES_KEY


def _collect_series(kpis: DataFrame) -> DataFrame:
    point = F.struct("month", "value", cents("value").alias("cents"))
    return kpis.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )


def flag_with_clean_baseline(
    kpis: DataFrame, threshold: float = Thresholds().rolling
) -> DataFrame:
    """Apply the rolling rule, excluding flagged rows from later baselines.

    This prevents a spike from causing false positives in the following months. After three consecutive flagged rows
    the baseline is empty, and the next value is accepted as the new level.
    """
    scored_type = f"struct<month: date, value: {MONEY}, cents: bigint, rows: int, base: bigint, flagged: boolean>"

    def score_point(history: Column, point: Column) -> Column:
        def compare_to_baseline(baseline: Column) -> Column:
            count, total = baseline["rows"], baseline["base"]
            flagged = F.coalesce(
                meets_percent_threshold(count * point.cents - total, total, threshold),
                F.lit(False),
            )
            return F.struct(
                point.month, point.value, point.cents, count, total, flagged
            ).cast(scored_type)

        def accumulate(acc: Column, row: Column) -> Column:
            return F.struct(
                (acc["rows"] + 1).alias("rows"), (acc["base"] + row.cents).alias("base")
            )

        # Scored rows are ordered latest first, so the baseline rows are at the start of the array.
        unflagged = F.filter(
            F.slice(history, 1, ROLLING_ROWS), lambda row: ~row.flagged
        )
        return F.concat(
            F.array(
                F.aggregate(
                    unflagged,
                    F.expr("struct(0 AS rows, 0L AS base)"),
                    accumulate,
                    compare_to_baseline,
                )
            ),
            history,
        )

    scored = F.aggregate("points", F.array().cast(f"array<{scored_type}>"), score_point)
    return (
        _collect_series(kpis)
        .select(*SERIES_KEY, F.inline(scored))
        .selectExpr(
            *KPI_KEY,
            "value",
            "rows AS baseline_rows",
            "try_divide(base, 100 * rows) AS baseline",
            "try_divide(100d * (rows * cents - base), abs(base)) AS deviation_pct",
            "flagged",
        )
    )


def _moments(points: Column) -> Column:
    """Compute the ``mean`` (relative to ``origin``, the first value) and sample standard ``deviation``, in cents."""
    origin, count = points[0].cents, F.size(points)

    def with_stddev(mean: Column) -> Column:
        sum_squares = F.aggregate(
            points,
            F.lit(0.0),
            lambda acc, point: acc + F.pow(point.cents - origin - mean, 2),
        )
        stddev = F.sqrt(sum_squares / F.greatest(count - 1, F.lit(1)))
        return F.struct(
            origin.alias("origin"), mean.alias("mean"), stddev.alias("deviation")
        )

    sum_offsets = F.aggregate(
        points, F.lit(0.0), lambda acc, point: acc + (point.cents - origin)
    )
    return bind_once(sum_offsets / count, with_stddev)


def sigma_clip_outliers(kpis: DataFrame, threshold: float = 3) -> DataFrame:
    """Iteratively remove values beyond ``threshold`` standard deviations from each series until no outliers remain.

    A large outlier inflates the standard deviation and masks smaller ones, which later iterations detect. Returns one
    row per removed KPI, with the iteration that removed it, its z-score in that iteration, and the mean and standard
    deviation of the final clipped series.
    """
    if threshold < 1:
        raise ValueError("The limit must be at least one standard deviation")
    outlier_type = (
        f"struct<month: date, value: {MONEY}, removed_in: int, zscore: double>"
    )

    def clip_once(state: Column, iteration: Column) -> Column:
        def split_outliers(moments: Column) -> Column:
            def zscore(point: Column) -> Column:
                return F.zeroifnull(
                    F.try_divide(
                        point.cents - moments.origin - moments.mean, moments.deviation
                    )
                )

            def is_outlier(point: Column) -> Column:
                return F.abs(zscore(point)) >= threshold + ZSCORE_TOLERANCE

            def to_outlier_struct(point: Column) -> Column:
                return F.struct(
                    point.month, point.value, iteration, zscore(point)
                ).cast(outlier_type)

            def remove_outliers(outliers: Column) -> Column:
                return F.struct(
                    F.array_except(state.kept, outliers).alias("kept"),
                    F.concat(
                        state.removed, F.transform(outliers, to_outlier_struct)
                    ).alias("removed"),
                    (F.size(outliers) == 0).alias("finished"),
                )

            return bind_once(F.filter(state.kept, is_outlier), remove_outliers)

        return F.when(state.finished, state).otherwise(
            bind_once(_moments(state.kept), split_outliers)
        )

    initial_state = F.expr(
        f"struct(points AS kept, cast(array() AS array<{outlier_type}>) AS removed, false AS finished)"
    )
    clipped = F.aggregate(
        F.expr("sequence(1, size(points))"),
        initial_state,
        clip_once,
        lambda state: F.struct(
            state.removed.alias("removed"), _moments(state.kept).alias("clean")
        ),
    )
    return (
        _collect_series(kpis)
        # Skip short series: in a sample of n values, the absolute z-score is always below sqrt(n).
        .where(F.size("points") > threshold * threshold)
        .select(*SERIES_KEY, F.inline(F.array(clipped)))
        .selectExpr(*SERIES_KEY, "clean", "inline(removed)")
        .selectExpr(
            *KPI_KEY,
            "value",
            "removed_in",
            "zscore",
            "(clean.origin + clean.mean) / 100 AS clean_mean",
            "clean.deviation / 100 AS clean_stddev",
        )
    )
