"""Change tracking for results: snapshot diffs and KPI version history across all ledger loads."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY
from ledgerloom.operators.detection import YEAR_ROWS, Thresholds, with_detection_reason
from ledgerloom.operators.skew import prepare_for_skew_join
from ledgerloom.tables import KPI_HISTORY, KPI_KEY, SERIES_KEY

_LOAD_KEY = [*SERIES_KEY, "valid_from"]


class ResultsSnapshot(NamedTuple):
    """A point-in-time snapshot of the KPIs, anomalies and contributors for a set of companies."""

    kpis: DataFrame
    anomalies: DataFrame
    contributors: DataFrame


def _facts(snapshot: ResultsSnapshot, prefix: str) -> list[DataFrame]:
    return [
        snapshot.kpis.selectExpr(*KPI_KEY, f"value AS {prefix}value"),
        snapshot.anomalies.selectExpr(*KPI_KEY, f"detection_reason AS {prefix}reason"),
        snapshot.contributors.selectExpr(
            *KPI_KEY, f"struct(label, amount) AS {prefix}contributor"
        ),
    ]


def diff_results(before: ResultsSnapshot, after: ResultsSnapshot) -> DataFrame:
    """Return KPIs whose value, detection reason or contributors changed, with the old and new values and reasons.

    A missing KPI has a null value. Contributors are compared as sets of (label, amount) pairs, and an unflagged KPI
    has none. All six tables are combined in one aggregation; the contributor rule keeps the collected lists small.
    """
    inputs = _facts(before, "old_") + _facts(after, "")
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )

    def collect_contributors(prefix: str) -> Column:
        contributors = F.sort_array(F.collect_list(f"{prefix}contributor"))
        return F.when(
            (F.count(f"{prefix}reason") > 0) & (F.size(contributors) > 0), contributors
        )

    # Stored results are clustered by company, and a shuffle that preserves this compresses much better.
    compared = (
        unioned.repartition("company_id")
        .groupBy(*KPI_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("old_value", "value", "old_reason")),
            F.max("reason").alias("detection_reason"),
            (~collect_contributors("old_").eqNullSafe(collect_contributors(""))).alias(
                "contributors_changed"
            ),
        )
    )
    return compared.where(
        "NOT (old_value <=> value AND old_reason <=> detection_reason) OR contributors_changed"
    )


def amounts_by_load(
    tagged_lines: DataFrame, reports: DataFrame, default_time: datetime
) -> DataFrame:
    """Sum the amount that each load ``added`` to each KPI.

    A line is valid from the ingestion time of its source report, falling back to ``default_time``.
    """
    return (
        tagged_lines.groupBy(*KPI_KEY, F.col("source_report_id").alias("report_id"))
        .agg(F.sum("amount").alias("amount"))
        .join(reports.select("report_id", "ingested_at"), "report_id", "left")
        .groupBy(
            *KPI_KEY, F.coalesce("ingested_at", F.lit(default_time)).alias("valid_from")
        )
        .agg(F.sum("amount").alias("added"))
    )


def _build_affected_windows(amounts: DataFrame) -> DataFrame:
    """For each series and load, compute the post-load values of the KPIs it can affect and of their baselines.

    Detection looks back twelve rows, so the window runs from twelve rows before the load's ``first_month`` to twelve
    rows after its last month. The cost therefore scales with the number of loads, not with loads times months.
    A KPI drops out of its series while it overflows the money type, so each one that may overflow adds a row of margin.
    """
    first_seen = amounts.groupBy(*KPI_KEY).agg(
        F.min("valid_from").alias("since"),
        F.sum(F.abs("added")).try_cast(MONEY).isNull().alias("may_overflow"),
    )
    calendars = first_seen.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("month", "since"))).alias("calendar"),
        (F.count_if("may_overflow") + YEAR_ROWS).alias("reach"),
    )
    loads = amounts.groupBy(*_LOAD_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "added"))).alias("added"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    ranges = loads.join(prepare_for_skew_join(calendars), SERIES_KEY).selectExpr(
        *_LOAD_KEY,
        "added",
        "first_month",
        "filter(calendar, entry -> entry.since <= valid_from).month AS known",
        "int(greatest(array_position(known, first_month) - reach, 1)) AS first_row",
        "int(array_position(known, last_month) + reach) AS last_row",
    )
    months = ranges.withColumn(
        "month", F.expr("explode(slice(known, first_row, last_row - first_row + 1))")
    )
    increments = months.selectExpr(
        *_LOAD_KEY, "month", "first_month", "try_element_at(added, month) AS added"
    )
    running_window = (
        Window.partitionBy(*KPI_KEY)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return increments.withColumn(
        "value", F.sum("added").over(running_window).try_cast(MONEY)
    ).drop("added")


def build_kpi_versions(
    amounts: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build SCD Type 2 history from the stored ``amounts_by_load``, with one row per load that added or changed a KPI.

    ``change`` is first, restated (the value changed) or rejudged (only the detection reason changed, because its
    baselines did). A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current
    version). A KPI that overflows the money type gets a version with a null value.
    """
    snapshots = _build_affected_windows(amounts).withColumn(
        "is_absent", F.isnull("value")
    )
    scored = with_detection_reason(
        snapshots, thresholds, series=[*_LOAD_KEY, "is_absent"]
    ).where("month >= first_month")
    over_clause = f"OVER (PARTITION BY {', '.join(KPI_KEY)} ORDER BY valid_from)"
    compared = scored.selectExpr(
        "*",
        f"value IS DISTINCT FROM lag(value) {over_clause} AS is_restated",
        f"detection_reason IS DISTINCT FROM lag(detection_reason) {over_clause} AS is_rejudged",
    )
    versions = compared.where("is_restated OR is_rejudged").selectExpr(
        "*",
        f"row_number() {over_clause} AS version",
        f"lead(valid_from) {over_clause} AS valid_to",
    )
    change_type = "CASE WHEN version = 1 THEN 'first' WHEN is_restated THEN 'restated' ELSE 'rejudged' END"
    return versions.withColumn("change", F.expr(change_type)).select(
        *KPI_HISTORY.columns
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each KPI that was valid at ``timestamp``, including loads at exactly that time."""
    return history.where(
        (F.col("valid_from") <= timestamp)
        & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))
    )
