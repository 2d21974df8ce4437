"""Queries for detecting KPI anomalies and tracking their review status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import detection, outliers, triage
from ledgerloom.operators.detection import Thresholds
from ledgerloom.operators.scope import Scope
from ledgerloom.plans import results, serving
from ledgerloom.plans.analysis import Analysis, Settings
from ledgerloom.queries import AS_OF
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import COMPANY_KEY, KPI_KEY

_MEASURES = ["prev_value", "curr_value", "pct_change", "severity_score"]


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Flag and store the KPIs that breach the year-over-year, rolling average or z-score threshold."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        tx.replace(tables.ANOMALIES, Analysis(tx, Settings(thresholds)).anomalies)
    return tx.read(tables.ANOMALIES).drop("prev_month")


def kpi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baselines, change signals and severity of every KPI, flagged or not."""
    return detection.with_signals(
        Analysis(Warehouse.over(spark, data_dir)).kpis
    ).select(
        *KPI_KEY,
        "value",
        "prev_value",
        "yoy_value",
        "rolling_3m_avg",
        "rolling_6m_avg",
        "rolling_6m_stddev",
        "mom_pct",
        "yoy_pct",
        "rolling_pct",
        "zscore",
        "severity_score",
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    yoy: Sequence[float] = (20, 30, 50),
    rolling: Sequence[float] = (15, 25, 40),
    zscore: Sequence[float] = (2, 3),
) -> DataFrame:
    """Count the alerts each combination of thresholds would raise per metric, for tuning detection."""
    return detection.sweep_thresholds(
        Analysis(Warehouse.over(spark, data_dir)).kpis, yoy, rolling, zscore
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge anomalies in consecutive months into episodes, each with its peak."""
    return detection.merge_consecutive_anomalies(
        Analysis(Warehouse.over(spark, data_dir)).anomalies
    )


def anomaly_peer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each anomaly, count companies with the same business model that moved in the same direction that month."""
    analysis = Analysis(Warehouse.over(spark, data_dir)).with_pinned_kpis()
    return triage.with_peer_context(
        detection.evaluate_kpis(analysis.kpis), analysis.store.read(tables.COMPANIES)
    )


def clean_baseline_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rolling average rule, excluding flagged months from later baselines."""
    return outliers.flag_with_clean_baseline(
        Analysis(Warehouse.over(spark, data_dir)).kpis
    )


def robust_kpi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each KPI's full history by iterative sigma clipping, so large ones don't mask smaller ones."""
    return outliers.sigma_clip_outliers(Analysis(Warehouse.over(spark, data_dir)).kpis)


def anomaly_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Upsert detections into the register, preserving review statuses. Returns the merge action for each anomaly."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        register = tx.read(tables.ANOMALY_REGISTER)
        tx.replace(tables.ANOMALIES, Analysis(tx).anomalies)
        results.register_anomalies(tx, tx.read(tables.ANOMALIES), run_time)
    merged = triage.merge_detections(tx.read(tables.ANOMALIES), register, run_time)
    return merged.select(
        *KPI_KEY,
        "action",
        "stored_id",
        "status",
        "created_at",
        *_MEASURES,
        "detection_reason",
    )


def anomaly_status_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the status update feed to the register. Returns each anomaly's old and new status, and any unknown ids."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        register = tx.read(tables.ANOMALY_REGISTER)
        updates = tx.read(tables.STATUS_UPDATES)
        results.apply_status_updates(tx, updates)
    return triage.summarize_update_outcomes(updates, register)


def _load_anomalies_with_status(
    spark: SparkSession, data_dir: str, company_ids: Sequence[str] | None = None
) -> DataFrame:
    analysis = Analysis.of_companies(Warehouse.over(spark, data_dir), company_ids)
    return triage.with_status(
        analysis.anomalies, analysis.read_pruned(tables.ANOMALY_REGISTER)
    )


def anomalies_for_month(
    spark: SparkSession,
    data_dir: str,
    company_id: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return each month's anomalies ranked by severity, with their status, optionally filtered by company or month."""
    anomalies = _load_anomalies_with_status(spark, data_dir)
    if company_id is not None:
        anomalies = anomalies.where(F.col("company_id") == company_id)
    if month is not None:
        anomalies = anomalies.where(F.col("month") == month.replace(day=1))
    return triage.with_severity_rank(anomalies).select(
        *KPI_KEY,
        "severity_rank",
        "status",
        "curr_value",
        "pct_change",
        "severity_score",
        "detection_reason",
    )


def anomalies_for_company(
    spark: SparkSession,
    data_dir: str,
    status: str | None = triage.OPEN,
    limit: int = 100,
    company_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each company's latest anomalies with ``status`` (any if ``None``), optionally only for ``company_ids``."""
    ranked = triage.list_recent_anomalies(
        _load_anomalies_with_status(spark, data_dir, company_ids), status, limit
    )
    return ranked.select(*KPI_KEY, "list_rank", *_MEASURES)


def company_review_lists(
    spark: SparkSession,
    data_dir: str,
    companies: DataFrame | None = None,
    status: str | None = triage.OPEN,
    inbox_limit: int = 100,
    unexplained_limit: int = 100,
) -> DataFrame:
    """Return each company's review inbox and most severe unexplained anomalies, with evidence.

    ``companies`` defaults to those in the view requests.
    """
    warehouse = Warehouse.over(spark, data_dir)
    company_scope = Scope.of(
        warehouse.read(tables.VIEW_REQUESTS) if companies is None else companies,
        COMPANY_KEY,
    )
    return serving.build_review_lists(
        Analysis(warehouse, scope=company_scope), status, inbox_limit, unexplained_limit
    )
