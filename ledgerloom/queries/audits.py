"""Ledger data quality checks: key violations, gaps, duplicates, and unusually large or unmapped postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import (
    accounts,
    distortions,
    month_views,
    postings,
    reconciliation,
)
from ledgerloom.operators.companies import posting_date_ranges
from ledgerloom.plans.analysis import Analysis
from ledgerloom.plans.checks import check_integrity
from ledgerloom.plans.ingest import read_reports
from ledgerloom.sources.warehouse import Warehouse


def integrity_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the key, not-null and foreign-key constraints on tables and feeds. Returns violations per constraint."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        return check_integrity(tx)


def reports_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw report with its ledger lines: count them and check that the report's status is consistent."""
    warehouse = Warehouse.over(spark, data_dir)
    return reconciliation.reconcile_reports(
        read_reports(warehouse), warehouse.read(tables.LEDGER_LINES)
    )


def overlapping_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's reports with overlapping periods, and how much of the ledger they double-count."""
    warehouse = Warehouse.over(spark, data_dir)
    return reconciliation.find_overlapping_reports(
        warehouse.read(tables.RAW_REPORTS), warehouse.read(tables.LEDGER_LINES)
    )


def transaction_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first and last posting date."""
    warehouse = Warehouse.over(spark, data_dir)
    return posting_date_ranges(
        warehouse.read(tables.COMPANIES), warehouse.read(tables.LEDGER_LINES)
    )


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the computed results per company and calendar month. A month without KPIs indicates a gap in the ledger."""
    analysis = Analysis(Warehouse.over(spark, data_dir)).with_pinned_kpis()
    month_spine = month_views.build_month_spine(analysis.lines)
    counts = month_views.with_result_counts(
        month_spine, analysis.kpis, analysis.pinned_anomalies, analysis.contributors
    )
    return counts.withColumn("complete", F.col("kpi_rows") > 0)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each anomaly comes from duplicate postings, and whether it would be flagged without them."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    return distortions.duplicate_impact(analysis.lines, analysis.catalog)


def late_posting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the anomalies that appear, disappear or change because of back-dated postings."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    return distortions.late_posting_impact(
        analysis.lines, analysis.store.read(tables.RAW_REPORTS), analysis.catalog
    )


def near_duplicate_postings(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Find likely double billing: postings with the same amount, counterparty and account within a few days."""
    return postings.find_near_duplicates(
        Warehouse.over(spark, data_dir).read(tables.LEDGER_LINES), within_days
    )


def large_postings(spark: SparkSession, data_dir: str, factor: float = 10) -> DataFrame:
    """Find postings many times larger than the company's postings on the same account in the preceding six months."""
    return postings.find_large_postings(
        Warehouse.over(spark, data_dir).read(tables.LEDGER_LINES), factor
    )


def missing_recurring_postings(
    spark: SparkSession, data_dir: str, min_run: int = 6
) -> DataFrame:
    """Find counterparties whose recurring monthly postings are missing, such as missed bills or churned subscribers."""
    return postings.find_missing_recurring(
        Warehouse.over(spark, data_dir).read(tables.LEDGER_LINES), min_run
    )


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts whose postings map to no KPI, with their share of each company's ledger."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    return accounts.find_unmapped_accounts(analysis.lines, analysis.catalog)


def audit_sample(spark: SparkSession, data_dir: str, points: int = 25) -> DataFrame:
    """Draw a deterministic monetary unit sample (weighted by amount) of each company's postings for manual review."""
    return postings.audit_sample(
        Warehouse.over(spark, data_dir).read(tables.LEDGER_LINES), points
    )
