"""Ingestion queries that load delivered reports into ledger lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import payloads
from ledgerloom.operators.deliveries import get_fetch_requests, summarize_refresh
from ledgerloom.operators.reconciliation import line_counts
from ledgerloom.plans import ingest, runs
from ledgerloom.plans.runs import Selection
from ledgerloom.queries import AS_OF
from ledgerloom.sources.models import RecordedModel
from ledgerloom.sources.report_sources import RecordedSource
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.tables import PERIOD_KEY, POSTING_COLUMNS


def ledger_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
    selection: Selection = Selection(),
) -> DataFrame:
    """Run the full pipeline on the delivery feed using recorded model replies, and return a summary per company."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    model = RecordedModel(warehouse.read(tables.MODEL_REPLIES))
    return runs.full_run(
        warehouse,
        warehouse.read(tables.REPORT_DELIVERIES),
        run_time,
        model,
        selection=selection,
    )


def fetch_and_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Fetch the reports requested over the API and run all downstream stages, using recorded deliveries and replies."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    deliveries = warehouse.read(tables.REPORT_DELIVERIES)
    model = RecordedModel(warehouse.read(tables.MODEL_REPLIES))
    return runs.fetch_and_run(
        warehouse,
        get_fetch_requests(deliveries),
        RecordedSource(deliveries),
        run_time,
        model,
    )


def changed_company_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
    report_folder: str | None = None,
) -> DataFrame:
    """Refresh the ledger's derived tables, apply the restated reports, and return the KPIs that changed.

    The changed companies' latest reports are written to ``report_folder``, or to the warehouse by default.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    deliveries = warehouse.read(tables.REPORT_DELIVERIES)
    model = RecordedModel(warehouse.read(tables.MODEL_REPLIES))
    runs.refresh(warehouse, run_time)
    return runs.apply_restatements(
        warehouse, deliveries, run_time, model, report_folder=report_folder
    )


def _flag_written_companies(tx: Transaction, flag_col: str) -> DataFrame:
    """Return all companies, with ``flag_col`` set to true for those written in this transaction."""
    written = tx.written(tables.COMPANIES).select(
        "company_id", F.lit(True).alias(flag_col)
    )
    return (
        tx.read(tables.COMPANIES)
        .join(written, "company_id", "left")
        .fillna(False, flag_col)
    )


def company_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Register every company referenced by a delivery. Return all companies, flagging inserts with ``is_new``."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        ingest.register_companies(tx, tx.read(tables.REPORT_DELIVERIES), run_time)
    return _flag_written_companies(tx, "is_new")


def company_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update names and business models from the stored reports. Return all companies with a ``changed`` flag."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        ingest.enrich_companies(tx)
    return _flag_written_companies(tx, "changed").drop("created_at")


def bronze_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the first valid delivery for each new company and period. Return the outcome of every delivery."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        outcomes = ingest.append_deliveries(tx, tx.read(tables.REPORT_DELIVERIES))
    return outcomes.select("delivery_id", *PERIOD_KEY, "outcome", "reject_reason")


def bronze_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge deliveries into the raw reports, overwriting if forced. Return the version kept per company and period."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        reports = tx.read(tables.RAW_REPORTS)
        lines = tx.read(tables.LEDGER_LINES)
        selected_versions = ingest.merge_deliveries(
            tx, tx.read(tables.REPORT_DELIVERIES)
        )
    return summarize_refresh(selected_versions, reports, lines)


def restatement_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Preview the postings that merging the forced deliveries would add, remove or amend, and the affected metrics."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        ingest.preview_restatements(
            tx, tx.read(tables.REPORT_DELIVERIES), run_time.date()
        )
    return tx.read(tables.RESTATED_POSTINGS)


def payload_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored reports into one row per raw item, for auditing."""
    return payloads.explode_items(
        Warehouse.over(spark, data_dir).read(tables.RAW_REPORTS)
    )


def normalize_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Load the pending reports and return the new, typed ledger lines."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        ingest.load_pending_reports(tx, run_time.date())
    new_lines = tx.written(tables.LEDGER_LINES)
    return new_lines.select(
        "source_report_id",
        "item_pos",
        "company_id",
        "tx_date",
        "month",
        *POSTING_COLUMNS[1:],
    )


def pending_drain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Load the pending reports and return each stored report's outcome: loaded, failed or skipped."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        outcomes = ingest.load_pending_reports(tx, run_time.date())
    action_expr = "CASE WHEN lines_added IS NULL THEN 'skipped' WHEN status = 'error' THEN 'failed' ELSE 'loaded' END"
    return (
        ingest.read_reports(tx)
        .join(outcomes.drop("status"), "report_id", "left")
        .join(line_counts(tx.read(tables.LEDGER_LINES)), "report_id", "left")
        .select(
            "report_id",
            "company_id",
            F.expr(action_expr).alias("action"),
            "status",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("lines_added", "amount_added", "line_count")
            ),
        )
    )


def rejected_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every validation error blocking a pending or failed report, so the sender can fix them all at once."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        ingest.quarantine_problems(tx, AS_OF.date())
    return tx.read(tables.REJECTED_ITEMS)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile item keys and when each first appeared. Loading ignores unknown keys, so this reveals schema drift."""
    return payloads.profile_item_keys(
        Warehouse.over(spark, data_dir).read(tables.REPORT_DELIVERIES)
    )
