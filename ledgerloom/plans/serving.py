"""Serve batches of month view requests.

Only the requested companies and months are computed, each once regardless of how often it is requested.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import month_views, triage
from ledgerloom.operators.contributors import EVIDENCE_LIMIT
from ledgerloom.operators.details import build_executive_digest
from ledgerloom.operators.explanations import (
    find_unexplained_anomalies,
    with_highlights,
)
from ledgerloom.operators.kpis import with_change
from ledgerloom.operators.prompts import build_prompt_exports
from ledgerloom.operators.ranking import (
    collect_in_order,
    severity_desc,
    rank_within_groups,
)
from ledgerloom.operators.scope import Scope
from ledgerloom.plans import ingest, narration
from ledgerloom.plans.analysis import Analysis, Settings, StoredAnalysis
from ledgerloom.plans.results import rebuild_results
from ledgerloom.session import materialize, run_concurrently
from ledgerloom.sources.exports import write_json_lines
from ledgerloom.sources.models import TextModel
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.tables import COMPANY_KEY, KPI_KEY, MONTH_KEY, POSTING_COLUMNS

VIEW_FOLDER = "exports/month_views"
PROMPT_FOLDER = "exports/prompts"

KPIS_WITH_CHANGE_VIEW = "kpis_with_change"
ANOMALIES_WITH_HIGHLIGHTS_VIEW = "anomalies_with_highlights"


def serve_view_requests(
    tx: Transaction, analysis: Analysis, requests: DataFrame, model: TextModel | None
) -> DataFrame:
    """Return one row per request with its ``outcome`` and, on success, its month view as columns and as ``view_json``.

    The views are also written as JSON lines to a new folder under ``exports/month_views``, and their reports are
    published as Markdown. A rejected request does not affect the rest of the batch.
    """
    companies = tx.read(tables.COMPANIES)
    requested_months = materialize(
        month_views.accepted_months(requests, companies, "no_highlights"),
        "requested-months",
    )
    analysis = analysis.within(
        Scope(requested_months.select(*MONTH_KEY))
    ).with_pinned_kpis()
    details = materialize(analysis.details, "anomaly-details")

    digest = build_executive_digest(details).join(
        requested_months.where("NOT no_highlights"), MONTH_KEY, "left_semi"
    )
    reports = materialize(
        narration.generate_reports(digest, companies, model), "executive-reports"
    )
    views = month_views.build_month_views(
        requested_months,
        month_views.collect_month_contents(analysis.overview, details),
        reports,
    )

    def export_views() -> DataFrame:
        materialized_views = materialize(views, "month-views")
        write_json_lines(
            materialized_views, "view_json", tx.warehouse.new_path(VIEW_FOLDER)
        )
        return materialized_views

    exported_views, _ = run_concurrently(
        tx.spark, export_views, lambda: narration.publish_reports(tx, reports)
    )
    return month_views.join_responses(
        month_views.resolve_requests(requests, companies), exported_views
    )


def build_review_lists(
    analysis: Analysis,
    status: str | None = triage.OPEN,
    inbox_limit: int = 100,
    unexplained_limit: int = 100,
    evidence_limit: int = EVIDENCE_LIMIT,
) -> DataFrame:
    """List each in-scope company's latest anomalies with the given ``status`` and its most severe unexplained ones.

    Returns one row per anomaly on either list, with its ``inbox_rank`` and ``unexplained_rank`` (null if not on that
    list) and its largest postings as ``evidence``. No table is modified.
    """
    anomalies = triage.with_status(
        analysis.pinned_anomalies, analysis.read_pruned(tables.ANOMALY_REGISTER)
    )
    inbox = triage.list_recent_anomalies(anomalies, status, inbox_limit).select(
        *KPI_KEY, F.col("list_rank").alias("inbox_rank")
    )
    unexplained = find_unexplained_anomalies(
        analysis.pinned_anomalies, analysis.read_pruned(tables.ANOMALY_HIGHLIGHTS)
    )
    order = [severity_desc(), "month", "metric_name"]
    top_unexplained = rank_within_groups(
        unexplained, "unexplained_rank", COMPANY_KEY, order, unexplained_limit
    )
    ranked = materialize(
        inbox.join(
            top_unexplained.select(*KPI_KEY, "unexplained_rank"), KPI_KEY, "full"
        ),
        "review-lists",
    )

    postings = analysis.evidence_of(
        Scope(ranked.select(*KPI_KEY)), evidence_limit
    ).groupBy(*KPI_KEY)
    evidence = postings.agg(
        collect_in_order("evidence_rank", F.struct("line_id", *POSTING_COLUMNS)).alias(
            "evidence"
        )
    )
    measures = anomalies.select(*KPI_KEY, "status", "curr_value", "severity_score")
    return ranked.join(measures, KPI_KEY).join(evidence, KPI_KEY)


def rebuild_missing_months(
    warehouse: Warehouse,
    requests: DataFrame,
    run_time: datetime,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild companies that have no stored KPIs for a requested month, unless the request sets ``skip_compute``.

    Returns each accepted request with ``triggered`` (it caused a rebuild), ``rebuilt`` (its company was rebuilt) and
    the counts of KPIs, anomalies and contributors now stored for it.
    """
    requested_months = month_views.accepted_months(
        requests, warehouse.read(tables.COMPANIES), "skip_compute"
    )
    requested_months = requested_months.groupBy(*MONTH_KEY).agg(
        F.expr("bool_or(NOT skip_compute) AS is_due")
    )
    requested_months = materialize(requested_months, "requested-months")
    scope = Scope(requested_months.select(*MONTH_KEY))
    missing = requested_months.where("is_due").join(
        warehouse.lookup(tables.MONTHLY_KPIS, scope), MONTH_KEY, "left_anti"
    )
    missing = materialize(missing.select(*MONTH_KEY), "missing-months")
    companies = Scope.of(missing, COMPANY_KEY)
    if companies.size:
        with warehouse.transaction() as tx:
            rebuild_results(
                tx, Analysis(tx, settings, companies), run_time, from_scratch=True
            )

    result_tables = (tables.MONTHLY_KPIS, tables.ANOMALIES, tables.ANOMALY_CONTRIBUTORS)
    months = (
        month_views.with_result_counts(
            scope.keys, *(warehouse.lookup(table, scope) for table in result_tables)
        )
        .join(missing.withColumn("was_missing", F.lit(True)), MONTH_KEY, "left")
        .join(companies.keys.withColumn("rebuilt", F.lit(True)), COMPANY_KEY, "left")
        .fillna(False, ["was_missing", "rebuilt"])
    )
    return month_views.join_responses_by_month(requests, months).selectExpr(
        "request_id",
        *MONTH_KEY,
        "was_missing AND NOT skip_compute AS triggered",
        "rebuilt",
        "kpi_rows",
        "anomalies",
        "contributors",
    )


def serve_month_views(
    warehouse: Warehouse,
    requests: DataFrame,
    run_time: datetime,
    model: TextModel | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Serve requests from the stored results, first generating any missing results and highlights they need."""
    rebuild_missing_months(warehouse, requests, run_time, settings)
    with warehouse.transaction() as tx:
        months_to_explain = month_views.accepted_months(
            requests.where("NOT no_highlights"), tx.read(tables.COMPANIES)
        )
        analysis = StoredAnalysis(tx, settings, Scope.of(months_to_explain, MONTH_KEY))
        narration.generate_highlights(tx, analysis, model, run_time, batch_size=None)
    with warehouse.transaction() as tx:
        return serve_view_requests(tx, StoredAnalysis(tx, settings), requests, model)


def export_prompts(
    warehouse: Warehouse, analysis: Analysis, requests: DataFrame
) -> DataFrame:
    """Write all model inputs for the requested months as JSON lines to a new folder under ``exports/prompts``.

    No model is called and no table is modified. Returns one row per month with its JSON document.
    """
    companies = warehouse.read(tables.COMPANIES)
    months = materialize(
        month_views.accepted_months(requests, companies), "requested-months"
    )
    analysis = analysis.within(Scope(months.select(*MONTH_KEY)))
    executive_inputs = narration.build_executive_prompt_inputs(
        analysis.digest, companies
    )
    exports = build_prompt_exports(
        months, analysis.payloads(), executive_inputs, analysis.settings.thresholds
    )
    exports = materialize(exports, "prompt-exports")
    write_json_lines(exports, "export_json", warehouse.new_path(PROMPT_FOLDER))
    return exports


def register_sql_views(warehouse: Warehouse) -> None:
    """Register a snapshot of each warehouse table as a temp view of the same name, plus two convenience views."""
    for table in tables.all_tables():
        if warehouse.has(table):
            warehouse.read(table).createOrReplaceTempView(table.name)
    ingest.read_reports(warehouse).createOrReplaceTempView(tables.RAW_REPORTS.name)
    with_change(warehouse.read(tables.MONTHLY_KPIS)).createOrReplaceTempView(
        KPIS_WITH_CHANGE_VIEW
    )
    explained = with_highlights(
        warehouse.read(tables.ANOMALY_REGISTER),
        warehouse.read(tables.ANOMALY_HIGHLIGHTS),
    )
    explained.createOrReplaceTempView(ANOMALIES_WITH_HIGHLIGHTS_VIEW)
