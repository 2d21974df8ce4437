"""Append and delete ledger lines, with change tracking.

``changed_companies`` lists the company-months to reaggregate on the next refresh, and ``loaded_reports`` indexes each
report's lines for loads and deletes. Both are committed atomically with the lines, so detecting changes never requires
a ledger scan. Lines written outside this module are not tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.scope import Scope
from ledgerloom.session import run_concurrently
from ledgerloom.sources.warehouse import Store, Transaction
from ledgerloom.tables import (
    CHANGED_COMPANIES,
    DUE_REPORTS,
    LEDGER_LINES,
    LOADED_REPORTS,
    MONTH_KEY,
    RAW_REPORTS,
)


def _places(lines: DataFrame) -> DataFrame:
    line_keys = lines.selectExpr(
        "source_report_id AS report_id", "company_id AS posted_to", "month"
    )
    return line_keys.groupBy(*LOADED_REPORTS.key).agg(F.count("*").alias("line_count"))


def _record_changed_months(tx: Transaction, lines: DataFrame) -> None:
    tx.append(CHANGED_COMPANIES, lines.select(*MONTH_KEY).distinct())


def mark_reports_due(tx: Transaction, df: DataFrame) -> None:
    """Queue the companies in ``df`` for report regeneration on the next run. The first refresh queues all companies."""
    if tx.has(DUE_REPORTS):
        tx.append(DUE_REPORTS, df.select("company_id").distinct())


def loaded_reports(store: Store, scope: Scope | None = None) -> DataFrame:
    """Return line counts by ``report_id``, company and month, covering at least the companies in ``scope`` if given."""
    if store.has(LOADED_REPORTS):
        return store.read(LOADED_REPORTS, scope).drop("company_id")
    return _places(store.read(LEDGER_LINES))


def bootstrap_ledger_index(tx: Transaction) -> None:
    """Index an imported ledger's lines by report in a one-time scan, and mark every company-month as changed."""
    if not tx.has(LOADED_REPORTS):
        report_companies = tx.read(RAW_REPORTS).select("report_id", "company_id")
        locations = _places(tx.read(LEDGER_LINES)).join(
            report_companies, "report_id", "left"
        )
        tx.append(
            LOADED_REPORTS,
            locations.withColumn("company_id", F.coalesce("company_id", "posted_to")),
        )
        _record_changed_months(
            tx,
            tx.written(LOADED_REPORTS).selectExpr("posted_to AS company_id", "month"),
        )


def append_lines(tx: Transaction, lines: DataFrame) -> None:
    """Append ``lines`` to the ledger. Each line must belong to the same company as its source report."""
    tx.append(LEDGER_LINES, lines)
    appended_lines = tx.written(LEDGER_LINES)

    def update_index() -> None:
        if tx.has(LOADED_REPORTS):
            tx.append(
                LOADED_REPORTS,
                _places(appended_lines).withColumn("company_id", F.col("posted_to")),
            )

    run_concurrently(
        tx.spark, update_index, lambda: _record_changed_months(tx, appended_lines)
    )


def delete_lines(tx: Transaction, report_scope: Scope) -> None:
    """Delete all lines for the report IDs and companies in ``report_scope``, rewriting only the affected partitions."""
    locations = report_scope.keep(loaded_reports(tx, report_scope), ["report_id"])
    locations = locations.selectExpr(
        "report_id AS source_report_id", "posted_to AS company_id", "month"
    )
    delete_scope = Scope.of(locations, locations.columns)
    run_concurrently(
        tx.spark,
        lambda: tx.delete(LEDGER_LINES, delete_scope, on=["source_report_id"]),
        lambda: tx.delete(LOADED_REPORTS, report_scope, on=["report_id"]),
        lambda: _record_changed_months(tx, delete_scope.keys),
    )
