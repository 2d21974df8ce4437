"""Reporting queries for finance leadership: anomaly details, month views and executive reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import month_views, reports
from ledgerloom.operators.companies import select_company_details
from ledgerloom.operators.fact_checks import fact_check_reports
from ledgerloom.operators.replies import EXECUTIVE, get_latest_replies
from ledgerloom.operators.scope import Scope
from ledgerloom.plans import narration, serving
from ledgerloom.plans.analysis import Analysis
from ledgerloom.queries import AS_OF
from ledgerloom.session import materialize
from ledgerloom.sources.models import RecordedModel, TextModel
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import MONTH_KEY


def anomaly_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly's full display record: values, signals, contributors, explanations and evidence."""
    return Analysis(Warehouse.over(spark, data_dir)).details


def executive_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short text summaries of each anomaly that are used to generate the monthly report."""
    return Analysis(Warehouse.over(spark, data_dir)).digest


def _generate_reports(analysis: Analysis, model: TextModel | None) -> DataFrame:
    model = model or RecordedModel(analysis.store.read(tables.MODEL_REPLIES))
    return narration.generate_reports(
        analysis.digest, analysis.store.read(tables.COMPANIES), model
    )


def executive_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Generate and store a bilingual report for each month with anomalies. ``model`` defaults to the recorded replies.

    Only model-generated content is returned. For fallback reports it is null, and ``source`` identifies the fallback.
    """
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        tx.replace(
            tables.EXECUTIVE_REPORTS,
            _generate_reports(Analysis(tx), model).select("*", "content.*"),
        )
    content_cols = ("title", "overview", "entries", "actions", "narrative")
    return tx.read(tables.EXECUTIVE_REPORTS).selectExpr(
        *MONTH_KEY,
        "language",
        "anomalies",
        "source",
        *(f"if(source = 'model', {c}, NULL) AS {c}" for c in content_cols),
    )


def report_fact_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check which anomalies each month's latest model-generated report covers, omits or hallucinates.

    No model is called. Failing reports are stored in ``questioned_reports`` for manual review before distribution.
    """
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        analysis = Analysis(tx)
        replies = get_latest_replies(
            tx.read(tables.MODEL_REPLIES).where(F.col("kind") == EXECUTIVE), MONTH_KEY
        )
        check_results = fact_check_reports(
            reports.extract_model_entries(replies), analysis.anomalies, analysis.catalog
        )
        check_results = materialize(check_results, "checked-reports")
        tx.replace(tables.QUESTIONED_REPORTS, check_results.where("NOT passed"))
    return check_results


def fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build itemised and count-only reports in both languages for each month with anomalies, without a model."""
    fallbacks = reports.build_fallback_reports(
        reports.build_month_briefs(executive_digest(spark, data_dir))
    )
    return fallbacks.selectExpr(
        *MONTH_KEY,
        "source AS form",
        "language",
        "anomalies",
        "transform(content.entries, entry -> struct(entry.metric, entry.change, entry.root_cause)) AS entries",
        "content.title",
        "content.overview",
        "content.actions",
        "content.narrative",
    )


def report_markdown(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Render every executive report as Markdown, in Turkish and English."""
    rendered = reports.with_markdown(
        _generate_reports(Analysis(Warehouse.over(spark, data_dir)), model)
    )
    return rendered.select(
        *MONTH_KEY, "language", "source", "sections", "entry_headings", "markdown"
    )


def report_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: TextModel | None = None,
    company_ids: list[str] | None = None,
) -> DataFrame:
    """Store the requested months' reports by file name and export them, optionally only for ``company_ids``."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        requests = tx.read(tables.VIEW_REQUESTS).where("NOT no_highlights")
        months = month_views.accepted_months(requests, tx.read(tables.COMPANIES))
        analysis = Analysis(tx, scope=Scope.of(months, MONTH_KEY))
        published = narration.publish_reports(
            tx, _generate_reports(analysis, model), company_ids=company_ids
        )
    return published.select(*MONTH_KEY, "language", "file_name", "source", "markdown")


def latest_month_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
    model: TextModel | None = None,
) -> DataFrame:
    """Write each company's report for its latest month as Markdown files, with the run date in the file names."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        model = model or RecordedModel(tx.read(tables.MODEL_REPLIES))
        published = narration.publish_latest_reports(
            tx, Analysis(tx), model, run_time.date()
        )
    return published.select(
        "company_id",
        "language",
        "month",
        "anomalies",
        "source",
        "file_name",
        "markdown",
    )


def month_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Serve each view request as one JSON document with the month's summary, overview, anomaly details and report."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        model = model or RecordedModel(tx.read(tables.MODEL_REPLIES))
        responses = serving.serve_view_requests(
            tx, Analysis(tx), tx.read(tables.VIEW_REQUESTS), model
        )
    return responses.select(
        "request_id",
        "outcome",
        "month",
        "company_name",
        "business_model",
        "month_label_tr",
        *month_views.SUMMARY_COLUMNS,
        "anomaly_metrics",
        "report_source",
        "view_json",
    )


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of displayed metrics and of upward and downward anomalies per company and month."""
    analysis = Analysis(Warehouse.over(spark, data_dir)).with_pinned_kpis()
    contents = month_views.collect_month_contents(analysis.overview, analysis.details)
    return contents.select(*MONTH_KEY, *month_views.SUMMARY_COLUMNS)


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count view requests per company, and add company details for those that are registered."""
    warehouse = Warehouse.over(spark, data_dir)
    request_counts = (
        warehouse.read(tables.VIEW_REQUESTS)
        .groupBy("company_id")
        .agg(F.count("*").alias("requests"))
    )
    enriched = request_counts.join(
        select_company_details(warehouse.read(tables.COMPANIES)), "company_id", "left"
    )
    return enriched.withColumn("is_registered", F.col("company_name").isNotNull())
