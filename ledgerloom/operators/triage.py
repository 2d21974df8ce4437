"""Anomaly register operations: merge detections, apply analyst decisions and build triage lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import coalesce_text
from ledgerloom.operators.identifiers import with_id_bucket
from ledgerloom.operators.lookups import lookup_within_partitions
from ledgerloom.operators.ranking import severity_desc, rank_within_groups
from ledgerloom.operators.skew import prepare_for_skew_join
from ledgerloom.tables import ANOMALIES, COMPANY_KEY, KPI_KEY, MONTH_KEY

OPEN = "open"
MUTED = "muted"
CONFIRMED = "confirmed"
STATUSES = (OPEN, MUTED, CONFIRMED)


def with_status(anomalies: DataFrame, register: DataFrame) -> DataFrame:
    """Add each anomaly's ``status`` from the register, defaulting to open."""
    statuses = register.groupBy(*KPI_KEY).agg(
        F.max_by("status", "anomaly_id").alias("status")
    )
    return anomalies.join(statuses, KPI_KEY, "left").withColumn(
        "status", coalesce_text("status", OPEN)
    )


def with_severity_rank(anomalies: DataFrame) -> DataFrame:
    """Rank anomalies by descending severity within each company and month."""
    return rank_within_groups(
        anomalies, "severity_rank", MONTH_KEY, [severity_desc(), "metric_name"]
    )


def list_recent_anomalies(
    anomalies: DataFrame, status: str | None = None, limit: int = 100
) -> DataFrame:
    """Return each company's most recent anomalies, ranked in ``list_rank`` and optionally filtered by status."""
    filtered = (
        anomalies if status is None else anomalies.where(F.col("status") == status)
    )
    return rank_within_groups(
        filtered,
        "list_rank",
        COMPANY_KEY,
        [F.desc("month"), severity_desc(), "metric_name"],
        limit,
    )


def find_without_children(anomalies: DataFrame, children: DataFrame) -> DataFrame:
    """Return the anomalies with no matching row in a child table, such as contributors or highlights."""
    return anomalies.join(children.select(*KPI_KEY), KPI_KEY, "left_anti")


def list_recently_registered(register: DataFrame, limit: int = 100) -> DataFrame:
    """Return each company's most recently registered anomalies, ranked in ``list_rank``."""
    return rank_within_groups(
        register, "list_rank", COMPANY_KEY, [F.desc("created_at"), "anomaly_id"], limit
    )


def list_most_severe(anomalies: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most severe anomalies across all companies, ranked in ``list_rank``."""
    order = [severity_desc(), *KPI_KEY]
    return rank_within_groups(
        anomalies.orderBy(*order).limit(limit), "list_rank", [], order
    )


def list_oldest_anomalies(anomalies: DataFrame, limit: int = 50) -> DataFrame:
    """Return each company's oldest anomalies, ranked in ``list_rank``, with its total anomaly count as ``backlog``."""
    with_backlog = anomalies.withColumn(
        "backlog", F.count("*").over(Window.partitionBy("company_id"))
    )
    return rank_within_groups(
        with_backlog,
        "list_rank",
        COMPANY_KEY,
        ["month", severity_desc(), "metric_name"],
        limit,
    )


def with_peer_context(scored_kpis: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare each anomaly with its peer group to distinguish company-specific anomalies from industry-wide trends.

    ``scored_kpis`` must contain all KPIs with their signals and detection reasons. ``signal`` is the signal that
    triggered the anomaly (year over year if two did), and ``is_rise`` is its direction. ``peers`` counts the other
    companies with the same business model that have this KPI in this month. ``peers_alike`` counts the peers whose
    signal has the same direction, and ``peers_flagged`` the subset of those that are also anomalous. All three are 0
    if the company has no business model.
    """
    peer_key = ["business_model", "month", "metric_name"]
    direction_key = [*peer_key, "signal", "direction"]
    directions = scored_kpis.join(
        companies.select("company_id", "business_model"), "company_id", "left"
    ).selectExpr(
        *KPI_KEY,
        "business_model",
        "detection_reason",
        "stack(3, 'yoy', sign(yoy_pct), 'rolling', sign(rolling_pct), 'zscore', sign(zscore)) AS (signal, direction)",
    )
    counts = directions.groupBy(*direction_key).agg(
        F.count("*").alias("moved"), F.count("detection_reason").alias("flagged")
    )
    peer_counts = counts.select(
        *direction_key,
        (F.sum("moved").over(Window.partitionBy(*peer_key, "signal")) - 1).alias(
            "peers"
        ),
        F.expr("moved - 1 AS peers_alike"),
        F.expr("flagged - 1 AS peers_flagged"),
    )
    count_cols = peer_counts.drop(*direction_key).columns
    triggers = directions.where("signal = substring_index(detection_reason, '_', 1)")
    joined = triggers.join(
        prepare_for_skew_join(peer_counts), direction_key, "left"
    ).fillna(0, count_cols)
    return joined.selectExpr(
        *KPI_KEY, "business_model", "signal", "direction > 0 AS is_rise", *count_cols
    )


def merge_detections(
    detections: DataFrame, register: DataFrame, run_time: datetime, how: str = "full"
) -> DataFrame:
    """Join detections to the register for an upsert, preserving existing IDs (``stored_id``), status and ``created_at``.

    ``action`` is inserted, updated or kept, and ``differs`` flags rows whose stored signals need updating. With
    ``how="left"``, anomalies found only in the register are excluded, and the result includes ``lane``, the bucket
    within which IDs are later assigned by KPI key.
    """
    signals = F.struct(
        *(
            name
            for name in register.columns
            if name in ANOMALIES.columns and name not in KPI_KEY
        )
    )
    entry = F.struct("anomaly_id", "status", "created_at", signals.alias("signals"))
    entries = register.select(*KPI_KEY, entry.alias("entry"))
    latest_entry = F.max_by("entry", "entry.anomaly_id")
    if how == "left":
        bucketed_inputs = (
            with_id_bucket(rows, KPI_KEY) for rows in (detections, entries)
        )
        joined = lookup_within_partitions(
            *bucketed_inputs, ["lane", *KPI_KEY], ["lane"], stored=latest_entry
        )
    else:
        joined = detections.join(
            entries.groupBy(*KPI_KEY).agg(latest_entry.alias("stored")), KPI_KEY, how
        )
    action = "CASE WHEN stored IS NULL THEN 'inserted' WHEN detection_reason IS NULL THEN 'kept' ELSE 'updated' END"
    return joined.withColumns(
        {
            "action": F.expr(action),
            "stored_id": F.col("stored.anomaly_id"),
            "status": coalesce_text("stored.status", OPEN),
            "created_at": F.coalesce("stored.created_at", F.lit(run_time)),
            "differs": F.col("detection_reason").isNotNull()
            & ~signals.eqNullSafe(F.col("stored.signals")),
        }
    ).drop("stored")


def with_staleness(register: DataFrame, detections: DataFrame) -> DataFrame:
    """Add ``is_stale``, true for open anomalies that are no longer detected. Muted or confirmed ones are never stale."""
    detected_keys = detections.select(*KPI_KEY, F.lit(True).alias("holds"))
    is_stale = (F.col("status") == OPEN) & F.col("holds").isNull()
    return (
        register.join(detected_keys, KPI_KEY, "left")
        .withColumn("is_stale", is_stale)
        .drop("holds")
    )


def has_valid_status() -> Column:
    return F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))


def _latest_valid_update() -> Column:
    return F.max(
        F.when(has_valid_status(), F.struct("changed_at", "update_id", "status"))
    )


def apply_new_decisions(
    register: DataFrame, updates: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Apply each anomaly's latest valid update if it is newer than any stored decision, and return only those rows.

    ``old_status`` is the status before this update, and ``first_status`` is the status before any decision.
    """
    latest_updates = (
        updates.groupBy("anomaly_id")
        .agg(_latest_valid_update().alias("offer"))
        .where("offer IS NOT NULL")
    )
    current_decisions = decisions.selectExpr(
        "anomaly_id",
        "first_status",
        "struct(changed_at, update_id, status) AS standing",
    )
    return (
        register.withColumnRenamed("status", "old_status")
        .join(latest_updates, "anomaly_id")
        .join(current_decisions, "anomaly_id", "left")
        .where("standing IS NULL OR offer > standing")
        .withColumn("first_status", F.coalesce("first_status", "old_status"))
        .select("*", "offer.*")
        .drop("offer", "standing")
    )


def find_rejected_updates(updates: DataFrame, register: DataFrame) -> DataFrame:
    """Return the deduplicated updates that cannot be applied, with their ``reject_reason``."""
    reason = F.when(~has_valid_status(), "bad_status").when(
        F.isnull("is_registered"), "unknown_anomaly"
    )
    joined = updates.distinct().join(
        register.selectExpr("anomaly_id", "true AS is_registered"), "anomaly_id", "left"
    )
    return (
        joined.withColumn("reject_reason", reason)
        .where("reject_reason IS NOT NULL")
        .drop("is_registered")
    )


def summarize_update_outcomes(updates: DataFrame, register: DataFrame) -> DataFrame:
    """Return the old status, new status and update counts for every anomaly in the register or in ``updates``."""
    update_summary = (
        updates.distinct()
        .groupBy("anomaly_id")
        .agg(
            _latest_valid_update()["status"].alias("new_status"),
            F.count_if(has_valid_status()).alias("valid_updates"),
            F.count_if(~has_valid_status()).alias("invalid_updates"),
        )
    )
    old_statuses = register.selectExpr("anomaly_id", "status AS old_status")
    return old_statuses.join(update_summary, "anomaly_id", "full").selectExpr(
        "anomaly_id",
        "old_status IS NOT NULL AS found",
        "old_status",
        "CASE WHEN old_status IS NOT NULL THEN coalesce(new_status, old_status) END AS status",
        "coalesce(valid_updates, 0) AS valid_updates",
        "coalesce(invalid_updates, 0) AS invalid_updates",
    )


def summarize_statuses(register: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the anomaly count, the count changed by a decision and the last decision time per company and status."""
    return (
        register.join(decisions.drop("company_id", "status"), "anomaly_id", "left")
        .groupBy("company_id", "status")
        .agg(
            F.count("*").alias("anomalies"),
            F.count_if(F.col("status") != F.col("first_status")).alias("changed"),
            F.max("changed_at").alias("last_change"),
        )
    )
