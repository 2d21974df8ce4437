"""Monthly KPIs: tagging ledger lines with their metrics and aggregating them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.catalog import Catalog
from ledgerloom.functions.money import ratio, total
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.tables import COMPANY_KEY, KPI_KEY, MONTH_KEY, SERIES_KEY


def _explode_metric_names(df: DataFrame, metric_names: list[Column]) -> DataFrame:
    tags = F.array(*metric_names).cast("array<string>")
    return df.withColumn("metric_name", F.explode(tags)).where(
        "metric_name IS NOT NULL"
    )


def tag_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per line and matching metric, with ``metric_name`` added. All metrics share a single scan."""
    return _explode_metric_names(lines, catalog.tags)


def tag_lines_and_accounts(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Tag lines like ``tag_lines``, and also with their account name unless it is already a metric name."""
    account_tag = F.when(
        ~F.col("account_name").isin(catalog.names), F.col("account_name")
    )
    return _explode_metric_names(lines, [*catalog.tags, account_tag])


def monthly_sums(tagged_lines: DataFrame) -> DataFrame:
    """Sum signed line amounts per company, month and metric. The sum is null if it overflows the money type."""
    return tagged_lines.groupBy(*KPI_KEY).agg(
        total("amount").alias("value"),
        F.count("*").alias("line_count"),
        F.max("tx_date").alias("last_tx_date"),
    )


def monthly_kpis(tagged_lines: DataFrame) -> DataFrame:
    """Return the non-null ``monthly_sums``. A month with no matching lines has no row."""
    return monthly_sums(tagged_lines).where("value IS NOT NULL")


def with_metric_details(kpis: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each metric's ``description``, ``is_revenue`` and ``definition``."""
    return kpis.withColumns(
        {
            "description": catalog.lookup("description"),
            "is_revenue": catalog.lookup("is_revenue", "boolean"),
            "definition": catalog.lookup("definition"),
        }
    )


def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums over disjoint lines into one row per KPI. The value is null if any partial sum is null."""
    return partial_sums.groupBy(*KPI_KEY).agg(
        F.when(F.count("value") == F.count("*"), total("value")).alias("value"),
        F.sum("line_count").alias("line_count"),
        F.max("last_tx_date").alias("last_tx_date"),
    )


def compute_total_kpis(
    kpis: DataFrame, members: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll up KPIs into one row per total and month in which any of its ``members`` has a row.

    Totals sum KPIs rather than lines, so a line that matches two members is double-counted. Pass non-overlapping
    members to avoid this.
    """
    total_names = [
        F.when(F.col("metric_name").isin(list(metrics)), name)
        for name, metrics in members.items()
    ]
    return merge_partial_sums(_explode_metric_names(kpis, total_names))


def with_change(kpis: DataFrame) -> DataFrame:
    """Add the series' ``prev_value``, regardless of gaps, and ``pct_change`` relative to that signed value."""
    prev_value = F.lag("value").over(Window.partitionBy(*SERIES_KEY).orderBy("month"))
    pct_change = ratio(F.expr("(value - prev_value) * 100"), "prev_value")
    return kpis.withColumn("prev_value", prev_value).withColumn(
        "pct_change", pct_change + 0.0
    )


def available_months(kpis: DataFrame) -> DataFrame:
    """Return the months in which each company has a KPI, ranked latest first in ``month_rank``."""
    return rank_within_groups(
        kpis.select(*MONTH_KEY).distinct(), "month_rank", COMPANY_KEY, [F.desc("month")]
    )


def latest_months(kpis: DataFrame) -> DataFrame:
    return kpis.groupBy("company_id").agg(F.max("month").alias("month"))


def series_coverage(kpis: DataFrame) -> DataFrame:
    """Count the months with and without a KPI between the first and last month of each company and metric."""
    ranges = kpis.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return ranges.withColumn(
        "missing_months",
        F.expr("bigint(months_between(last_month, first_month)) + 1 - months"),
    )


def diff_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each KPI in ``after`` with its ``old_value`` and an ``action`` of inserted, updated or unchanged."""
    action = "CASE WHEN old_value IS NULL THEN 'inserted' WHEN old_value != value THEN 'updated' ELSE 'unchanged' END"
    compared = after.join(
        before.selectExpr(*KPI_KEY, "value AS old_value"), KPI_KEY, "left"
    )
    return compared.selectExpr(*KPI_KEY, "old_value", "value", f"{action} AS action")


def with_detection_results(kpis: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add ``detection_reason`` and ``severity_score`` from ``anomalies``; both are null for a non-anomalous KPI."""
    return kpis.join(
        anomalies.select(*KPI_KEY, "detection_reason", "severity_score"),
        KPI_KEY,
        "left",
    )
