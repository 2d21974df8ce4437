"""Anomaly detection for KPI time series.

A series is one company and metric, ordered by month. Baselines use row offsets, not calendar months, so after a gap
the year-over-year baseline is more than a year old. A series has one row per month regardless of the company's line
count, so window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import evaluate_once
from ledgerloom.functions.dates import month_number
from ledgerloom.functions.money import decimal_literal, total
from ledgerloom.operators.ranking import quantized_severity
from ledgerloom.tables import ANOMALIES, SERIES_KEY

YEAR_ROWS = 12
ROLLING_ROWS = 3
DEVIATION_ROWS = 6
ZSCORE_WEIGHT = 15
"""Scales a z-score to be comparable with the percentage signals in the severity score."""

ZSCORE_TOLERANCE = 5e-10
"""Z-scores are compared to nine decimal places because the square root introduces floating-point error."""

REASONS = ("yoy_and_rolling", "yoy", "rolling", "zscore")


@dataclass(frozen=True)
class Thresholds:
    """Minimum deviation from each baseline for a KPI to be flagged. Thresholds are inclusive."""

    yoy: float = 30
    rolling: float = 25
    zscore: float = 2

    def __post_init__(self) -> None:
        if min(self.yoy, self.rolling, self.zscore) < 0:
            raise ValueError("Thresholds must not be negative")


def _build_sum_sql(term_template: str, first_lag: int, last_lag: int) -> str:
    return " + ".join(
        f"coalesce({term_template.format(n=n)}, 0)"
        for n in range(first_lag, last_lag + 1)
    )


def with_signals(
    kpis: DataFrame, value_col: str = "value", series: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Add each row's baselines, its change signals relative to them and its ``severity_score``.

    Calculations use integer cents, with a single final division per signal. The ``*_gap`` and ``*_base`` columns
    retain the numerators and denominators so that thresholds can be tested on exact values.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(series)} ORDER BY month)"
    lagged = kpis.selectExpr("*", f"bigint({value_col} * 100) AS cents").selectExpr(
        "*",
        f"row_number() {over_clause} - 1 AS earlier",
        f"lag(month) {over_clause} AS prev_month",
        f"lag({value_col}) {over_clause} AS prev_value",
        f"lag({value_col}, {YEAR_ROWS}) {over_clause} AS yoy_value",
        f"lag(cents, {YEAR_ROWS}) {over_clause} AS yoy_base",
        *(
            f"lag(cents, {n}) {over_clause} AS back{n}"
            for n in range(1, DEVIATION_ROWS + 1)
        ),
    )
    # Deviations are measured from the previous value. That keeps them small, and exactly 0 for a constant series.
    rolling_sums = lagged.selectExpr(
        "*",
        f"nullif(least(earlier, {ROLLING_ROWS}), 0) AS short_n",
        f"nullif(least(earlier, {DEVIATION_ROWS}), 0) AS long_n",
        f"{_build_sum_sql('back{n}', 1, ROLLING_ROWS)} AS rolling_base",
        f"{_build_sum_sql('back{n}', 1, DEVIATION_ROWS)} AS long_sum",
        f"{_build_sum_sql('double(back{n} - back1)', 2, DEVIATION_ROWS)} AS offsets",
        f"{_build_sum_sql('pow(back{n} - back1, 2)', 2, DEVIATION_ROWS)} AS squares",
    )
    deviations = rolling_sums.selectExpr(
        "*",
        "cents - yoy_base AS yoy_gap",
        "short_n * cents - rolling_base AS rolling_gap",
        "long_n * double(cents - back1) - offsets AS long_gap",
        "long_n * squares - offsets * offsets AS spread",
    )
    signals = deviations.selectExpr(
        *kpis.columns,
        "prev_month",
        "prev_value",
        "yoy_value",
        "yoy_gap",
        "yoy_base",
        "rolling_gap",
        "rolling_base",
        "rolling_base / (100 * short_n) AS rolling_3m_avg",
        "long_sum / (100 * long_n) AS rolling_6m_avg",
        "sqrt(try_divide(spread, long_n * (long_n - 1))) / 100 AS rolling_6m_stddev",
        "try_divide(100d * (cents - back1), abs(back1)) AS mom_pct",
        "try_divide(100d * yoy_gap, abs(yoy_base)) AS yoy_pct",
        "try_divide(100d * rolling_gap, abs(rolling_base)) AS rolling_pct",
        "try_divide(long_gap * (long_n - 1), sqrt(long_n * (long_n - 1) * spread)) AS zscore",
    )
    severity_sql = (
        f"greatest(abs(yoy_pct), abs(rolling_pct), {ZSCORE_WEIGHT} * abs(zscore), 0d)"
    )
    return signals.withColumn("severity_score", F.expr(severity_sql))


def meets_percent_threshold(delta: Column, base: Column, threshold: float) -> Column:
    """Check whether ``delta`` (in cents) is at least ``threshold`` percent of a nonzero ``base``, ignoring sign.

    The exact test cross-multiplies decimals. A looser pre-check on doubles short-circuits it for most rows.
    """
    delta, base = F.abs(delta), F.abs(base)
    return (
        (base > 0)
        & (delta >= base * (threshold * 0.0099))
        & (delta * decimal_literal(100) >= base * decimal_literal(threshold))
    )


def _signal_meets_threshold(signal: str, threshold: float) -> Column:
    if signal == "zscore":
        return F.abs("zscore") >= threshold - ZSCORE_TOLERANCE
    return meets_percent_threshold(
        F.col(f"{signal}_gap"), F.col(f"{signal}_base"), threshold
    )


def _first_reason(yoy: Column, rolling: Column, zscore: Column) -> Column:
    return (
        F.when(yoy, F.when(rolling, "yoy_and_rolling").otherwise("yoy"))
        .when(rolling, "rolling")
        .when(zscore, "zscore")
    )


def _detection_reason(thresholds: Thresholds) -> Column:
    """Return the detection reason for a ``with_signals`` row, or null. Month-over-month change is never a trigger."""
    reason = _first_reason(
        _signal_meets_threshold("yoy", thresholds.yoy),
        _signal_meets_threshold("rolling", thresholds.rolling),
        _signal_meets_threshold("zscore", thresholds.zscore),
    )
    return evaluate_once(reason)


def with_detection_reason(
    kpis: DataFrame,
    thresholds: Thresholds = Thresholds(),
    value_col: str = "value",
    output_col: str = "detection_reason",
    series: Sequence[str] = tuple(SERIES_KEY),
) -> DataFrame:
    """Add only the detection reason, keeping all rows, so that several versions of a KPI can be compared."""
    return with_signals(kpis, value_col, series).select(
        *kpis.columns, _detection_reason(thresholds).alias(output_col)
    )


def evaluate_kpis(kpis: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return every KPI with its signals and ``detection_reason``, which is null for non-anomalous rows."""
    return with_signals(kpis).withColumn(
        "detection_reason", _detection_reason(thresholds)
    )


def detect_anomalies(
    kpis: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return flagged KPIs with their signals, reason and severity. Pass complete series; filter months afterwards."""
    return (
        evaluate_kpis(kpis, thresholds)
        .where("detection_reason IS NOT NULL")
        .withColumnsRenamed({"value": "curr_value", "mom_pct": "pct_change"})
        .selectExpr(*ANOMALIES.columns)
    )


def sweep_thresholds(
    kpis: DataFrame,
    yoy: Sequence[float],
    rolling: Sequence[float],
    zscore: Sequence[float],
) -> DataFrame:
    """Count anomalies per metric for each combination of thresholds.

    Signals are computed once, and each KPI is reduced to a bitmask of the thresholds it meets. Only the few distinct
    bitmasks are then exploded across the combinations.
    """
    grid = {"yoy": set(yoy), "rolling": set(rolling), "zscore": set(zscore)}
    checks = [(signal, threshold) for signal in grid for threshold in grid[signal]]
    if not all(grid.values()) or len(checks) > 62:
        raise ValueError(
            "A sweep needs at least one threshold per signal, and at most 62 in all"
        )
    bitmask = sum(
        F.when(_signal_meets_threshold(*check), 1 << bit).otherwise(0)
        for bit, check in enumerate(checks)
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    bitmask_counts = (
        with_signals(kpis)
        .groupBy(*SERIES_KEY, bitmask.alias("reached"))
        .count()
        .withColumns(
            {
                "ever_reached": F.bit_or("reached").over(series_window),
                "stands_for_series": F.col("reached")
                == F.min("reached").over(series_window),
            }
        )
        .groupBy("metric_name", "reached", "ever_reached")
        .agg(
            F.sum("count").alias("kpi_rows"),
            F.count_if("stands_for_series").alias("companies"),
        )
    )

    def build_combination_sql(thresholds: tuple[float, ...]) -> str:
        masks = [1 << checks.index(check) for check in zip(grid, thresholds)]
        return f"struct({', '.join(map(str, [*thresholds, *masks]))})"

    combinations_sql = ", ".join(map(build_combination_sql, product(*grid.values())))
    threshold_cols = ["yoy_threshold", "rolling_threshold", "z_threshold"]
    reason_count_cols = zip(("by_both", "by_yoy", "by_rolling", "by_zscore"), REASONS)
    return (
        bitmask_counts.select(
            "*",
            F.expr(f"inline(array({combinations_sql}))").alias(*threshold_cols, *grid),
        )
        .withColumn(
            "reason",
            _first_reason(*(F.expr(f"(reached & {signal}) != 0") for signal in grid)),
        )
        .groupBy(*threshold_cols, "metric_name")
        .agg(
            F.sum("kpi_rows").alias("kpi_rows"),
            F.expr("sum(if(reason IS NULL, 0, kpi_rows)) AS anomalies"),
            *(
                F.expr(f"sum(if(reason = '{reason}', kpi_rows, 0)) AS {name}")
                for name, reason in reason_count_cols
            ),
            F.expr(
                "sum(if((ever_reached & (yoy | rolling | zscore)) != 0, companies, 0)) AS companies_flagged"
            ),
        )
    )


def merge_consecutive_anomalies(anomalies: DataFrame) -> DataFrame:
    """Merge a series' anomalies in consecutive months into one episode, so that a sustained shift is reviewed once."""
    # Gaps and islands: month number minus row number is constant within a run of consecutive calendar months.
    row_number = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("month"))
    peak = F.min(
        F.struct((-quantized_severity()).alias("order"), "month", "severity_score")
    )
    return (
        anomalies.withColumn("episode", month_number("month") - row_number)
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("month_count"),
            peak["month"].alias("peak_month"),
            peak["severity_score"].alias("peak_severity"),
            total("curr_value").alias("value_total"),
        )
        .drop("episode")
    )
