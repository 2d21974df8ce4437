"""Text generation: anomaly highlights and monthly executive reports.

Generation steps take a text model, or ``None`` to produce rule-based text from the figures alone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import explanations, prompts, reports, triage
from ledgerloom.operators.companies import with_company_details
from ledgerloom.operators.identifiers import fill_ids
from ledgerloom.operators.kpis import latest_months
from ledgerloom.operators.ranking import severity_desc, rank_within_groups
from ledgerloom.operators.replies import (
    DETECTION,
    EXECUTIVE,
    HIGHLIGHT,
    parse_highlight_replies,
)
from ledgerloom.operators.scope import Scope
from ledgerloom.plans.analysis import Analysis
from ledgerloom.plans.ledger import mark_reports_due
from ledgerloom.session import materialize, run_concurrently
from ledgerloom.sources.exports import export_markdown, report_path
from ledgerloom.sources.models import TextModel
from ledgerloom.sources.warehouse import Transaction
from ledgerloom.tables import COMPANY_KEY, KPI_KEY, MONTH_KEY

HIGHLIGHT_BATCH_SIZE = 200
REPORT_FOLDER = "reports"


def _with_highlight_ids(tx: Transaction, highlights: DataFrame) -> DataFrame:
    table = tables.ANOMALY_HIGHLIGHTS
    return fill_ids(
        highlights, "highlight_id", table.key, tx.highest(table, "highlight_id")
    )


def _query_model(
    model: TextModel, df: DataFrame, prompt: Column, kind: str
) -> DataFrame:
    """Return the model's responses, each with a ``prompt_digest`` hash that links stored text to its prompt."""
    return model.answer(
        df.withColumn("prompt", prompt).withColumn(
            "prompt_digest", F.sha2("prompt", 256)
        ),
        kind,
    )


def _explain_anomalies(
    tx: Transaction,
    analysis: Analysis,
    queue: DataFrame,
    model: TextModel | None,
    run_time: datetime,
    *extra_cols: str,
) -> DataFrame:
    """Store highlights for ``queue``, a plain scan of unexplained anomalies, and return their outcomes and texts."""
    payloads = analysis.payloads(queue)
    if model is None:
        explained = explanations.with_rule_based_highlights(payloads).withColumn(
            "prompt_digest", F.lit(None).cast("string")
        )
    else:
        explained = parse_highlight_replies(
            _query_model(model, payloads, prompts.highlight_prompt(), HIGHLIGHT)
        )
    explained = explained.select(
        *KPI_KEY,
        *extra_cols,
        "prompt_digest",
        "tr_explanation",
        "en_explanation",
        "error",
    )
    explained = materialize(explained, "explained-anomalies")

    highlights = explanations.unpivot_explanations(explained, "prompt_digest")
    highlights = highlights.withColumns(
        {"highlight_id": F.lit(None), "created_at": F.lit(run_time)}
    )
    failed = explained.where("error IS NOT NULL").withColumn(
        "failed_at", F.lit(run_time)
    )
    run_concurrently(
        tx.spark,
        lambda: tx.append(
            tables.ANOMALY_HIGHLIGHTS, _with_highlight_ids(tx, highlights)
        ),
        lambda: tx.replace(
            tables.FAILED_HIGHLIGHTS, failed, Scope(explained.select(*KPI_KEY))
        ),
        lambda: mark_reports_due(tx, highlights),
    )

    outcome_expr = """CASE
        WHEN error IS NOT NULL THEN 'failed'
        WHEN tr_explanation = '' AND en_explanation = '' THEN 'empty'
        ELSE 'stored'
    END AS outcome"""
    highlight_exprs = [
        "nullif(tr_explanation, '') AS highlight_tr",
        "nullif(en_explanation, '') AS highlight_en",
    ]
    return explained.selectExpr(*KPI_KEY, *extra_cols, outcome_expr, *highlight_exprs)


def generate_highlights(
    tx: Transaction,
    analysis: Analysis,
    model: TextModel | None,
    run_time: datetime,
    batch_size: int | None = HIGHLIGHT_BATCH_SIZE,
) -> DataFrame:
    """Generate and store highlights for each company's ``batch_size`` most severe unexplained anomalies.

    A ``batch_size`` of ``None`` removes the limit. Failures are written to ``failed_highlights`` and never stored as
    explanations, so the next run retries them. Returns each queued anomaly's ``queue_rank``, ``outcome`` (``stored``,
    ``empty`` or ``failed``) and texts.
    """
    existing = tx.read(tables.ANOMALY_HIGHLIGHTS, analysis.scope)
    unexplained = explanations.find_unexplained_anomalies(
        analysis.anomalies, existing, within=COMPANY_KEY
    )
    order = [severity_desc(), "month", "metric_name"]
    queue = materialize(
        rank_within_groups(unexplained, "queue_rank", COMPANY_KEY, order, batch_size),
        "highlight-queue",
    )
    return _explain_anomalies(tx, analysis, queue, model, run_time, "queue_rank")


def refresh_outdated_highlights(
    tx: Transaction, analysis: Analysis, model: TextModel | None, run_time: datetime
) -> DataFrame:
    """Delete and regenerate highlights, in all languages, for KPI values changed by late-arriving postings.

    Returns each affected KPI with its old and new values, the number of highlights ``dropped``, and an ``outcome`` and
    texts as in ``generate_highlights``. If the KPI is no longer anomalous, the outcome is ``withdrawn`` and the model
    is not called.
    """
    existing = tx.lookup(tables.ANOMALY_HIGHLIGHTS, analysis.scope)
    outdated = explanations.find_outdated_highlights(
        existing, analysis.tagged, tx.read(tables.RAW_REPORTS)
    )
    outdated = materialize(outdated, "outdated-highlights")
    tx.delete(tables.ANOMALY_HIGHLIGHTS, Scope(outdated.select(*KPI_KEY)))
    mark_reports_due(tx, outdated)

    analysis = analysis.within(Scope.of(outdated, COMPANY_KEY))
    queue = materialize(
        analysis.anomalies.join(outdated, KPI_KEY, "left_semi"), "highlight-queue"
    )
    return outdated.join(
        _explain_anomalies(tx, analysis, queue, model, run_time), KPI_KEY, "left"
    ).selectExpr(
        *KPI_KEY,
        "written_at",
        "old_value",
        "value",
        "highlights AS dropped",
        "coalesce(outcome, 'withdrawn') AS outcome",
        "highlight_tr",
        "highlight_en",
    )


def merge_highlight_replies(tx: Transaction, replies: DataFrame) -> DataFrame:
    """Merge a feed of model replies into the stored highlights, quarantining replies for unregistered anomalies.

    Returns all highlights after the merge, each with its ``action``.
    """
    register = tx.read(tables.ANOMALY_REGISTER)
    existing = tx.read(tables.ANOMALY_HIGHLIGHTS)
    replies = replies.where(F.col("kind") == HIGHLIGHT)
    unmatched = triage.find_without_children(
        replies.select(*tables.UNMATCHED_REPLIES.columns).distinct(), register
    )
    tx.upsert(tables.UNMATCHED_REPLIES, unmatched)
    merged = materialize(
        explanations.merge_replies(
            parse_highlight_replies(replies), register, existing
        ),
        "merged-highlights",
    )
    changed = merged.where("action != 'kept'").withColumn("prompt_digest", F.lit(None))
    tx.upsert(tables.ANOMALY_HIGHLIGHTS, _with_highlight_ids(tx, changed))
    mark_reports_due(tx, changed)
    return merged.drop("highlight_id")


def explain_detections(analysis: Analysis, model: TextModel | None = None) -> DataFrame:
    """Return each anomaly with the model's ``explanation`` of why it was flagged, falling back to rule-based text."""
    anomalies = explanations.with_signal_texts(analysis.anomalies)
    if model is None:
        responses = anomalies.withColumn("body", F.lit(None).cast("string"))
    else:
        prompt = prompts.detection_prompt(analysis.settings.thresholds)
        responses = _query_model(model, anomalies, prompt, DETECTION)
    return explanations.with_detection_explanation(responses)


def build_executive_prompt_inputs(digest: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row of executive prompt inputs per company and month in ``digest``."""
    return with_company_details(reports.build_month_briefs(digest), companies)


def generate_reports(
    digest: DataFrame, companies: DataFrame, model: TextModel | None
) -> DataFrame:
    """Generate an executive report in both languages for each company and month in ``digest``.

    The model is called once per company-month. A fallback report is used if its reply is invalid.
    """
    prompt_inputs = build_executive_prompt_inputs(digest, companies)
    if model is None:
        return reports.build_fallback_reports(prompt_inputs, forms=("itemised",))
    return reports.executive_reports(
        _query_model(model, prompt_inputs, prompts.executive_prompt(), EXECUTIVE)
    )


def _assign_editions(new_reports: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each report its company's ``edition``, carrying the company's other reports over to any new edition."""
    key = tables.REPORT_FILES.key
    joined = existing.join(
        new_reports.select(*key, F.col("file_name").alias("new_name")), key, "left"
    )
    editions = joined.groupBy("company_id").agg(
        F.expr(
            "max(edition) + int(bool_or(new_name != file_name) IS TRUE) AS current_edition"
        )
    )
    carried_over = (
        joined.where("new_name IS NULL")
        .join(editions, "company_id")
        .where("edition < current_edition")
    )
    combined = new_reports.join(editions, "company_id", "left").unionByName(
        carried_over, allowMissingColumns=True
    )
    return combined.withColumn("edition", F.coalesce("current_edition", F.lit(1)))


def _export_report_files(
    tx: Transaction, report_files: DataFrame, folder: str | None
) -> None:
    """Export the given ``report_files`` rows as Markdown files and update their entries in ``failed_exports``."""
    failures = export_markdown(report_files, folder or tx.warehouse.path(REPORT_FOLDER))
    if tx.has(tables.FAILED_EXPORTS) or not failures.isEmpty():
        tx.replace(
            tables.FAILED_EXPORTS, failures, Scope(report_files.select(report_path()))
        )


def publish_reports(
    tx: Transaction,
    new_reports: DataFrame,
    run_date: date | None = None,
    company_ids: list[str] | None = None,
    folder: str | None = None,
    scope: Scope | None = None,
) -> DataFrame:
    """Render reports as Markdown into ``report_files`` and export the files for ``company_ids`` (default: all).

    Files are written under ``folder`` (default: the warehouse's ``reports`` folder), with a subfolder per company and
    ``edition`` containing one file per month and language. Files are never deleted, so a changed file name, e.g. after
    a company is renamed, starts a new edition for that company. Write failures are recorded in ``failed_exports``.
    If given, ``scope`` must cover the companies in ``new_reports``. Returns the new reports.
    """
    table = tables.REPORT_FILES
    rendered = with_company_details(
        reports.with_markdown(new_reports), tx.read(tables.COMPANIES, scope)
    )
    rendered = rendered.withColumns(
        {"file_name": reports.report_file_name(run_date), "edition": F.lit(1)}
    ).to(table.schema)
    if tx.has(table):
        rendered = materialize(rendered, "report-files")
        tx.upsert(
            table,
            _assign_editions(
                rendered, tx.lookup(table, Scope(rendered.select(*COMPANY_KEY)))
            ),
        )
    else:
        tx.append(table, rendered)
        rendered = tx.written(table)
    to_export = tx.written(table).where(
        F.lit(True) if company_ids is None else F.col("company_id").isin(company_ids)
    )
    _export_report_files(tx, to_export, folder)
    return rendered


def publish_latest_reports(
    tx: Transaction,
    analysis: Analysis,
    model: TextModel | None,
    run_date: date,
    folder: str | None = None,
) -> DataFrame:
    """Publish each registered company's report for its latest month with KPIs, if that month has anomalies."""
    analysis, companies = analysis.with_pinned_kpis(), tx.read(
        tables.COMPANIES, analysis.scope
    )
    latest_month_scope = Scope.of(
        latest_months(analysis.kpis).join(companies, "company_id"), MONTH_KEY
    )
    new_reports = generate_reports(
        analysis.within(latest_month_scope).digest, companies, model
    )
    return publish_reports(
        tx, new_reports, run_date, folder=folder, scope=latest_month_scope
    )


def publish_due_reports(
    tx: Transaction,
    analysis: Analysis,
    model: TextModel | None,
    run_date: date,
    folder: str | None = None,
) -> None:
    """Run ``publish_latest_reports`` for the companies in ``analysis`` that are queued in ``due_reports``."""
    due_scope = Scope.of(
        tx.lookup(tables.DUE_REPORTS, analysis.scope, COMPANY_KEY), COMPANY_KEY
    )
    if due_scope.size:
        run_concurrently(
            tx.spark,
            lambda: publish_latest_reports(
                tx, analysis.within(due_scope), model, run_date, folder
            ),
            lambda: tx.delete(tables.DUE_REPORTS, due_scope),
        )


def retry_fallbacks(
    tx: Transaction, analysis: Analysis, model: TextModel, folder: str | None = None
) -> DataFrame:
    """Retry ``model`` for each published fallback report. Other reports are not requested or modified.

    A valid reply replaces the fallback under the same file name, so existing links still work. Returns each fallback
    with its ``outcome``: ``replaced``, ``kept`` (with the model's ``error``), or ``obsolete`` (its month no longer has
    anomalies).
    """
    table = tables.REPORT_FILES
    fallbacks = analysis.stored(table).where("source != 'model'")
    month_scope = Scope.of(fallbacks, MONTH_KEY)
    regenerated = generate_reports(
        analysis.within(month_scope).digest,
        tx.read(tables.COMPANIES, month_scope),
        model,
    )
    retry_results = materialize(
        reports.resolve_fallback_retries(fallbacks, regenerated), "second-attempts"
    )
    tx.upsert(table, retry_results.where("outcome = 'replaced'"))
    _export_report_files(tx, tx.written(table), folder)
    return retry_results.select(
        *table.key, "file_name", "old_source", "outcome", "error"
    )


def retry_exports(
    tx: Transaction, folder: str | None = None, scope: Scope | None = None
) -> None:
    """Re-export the current report files in ``failed_exports``, optionally limited to the companies in ``scope``."""
    failed_paths = Scope(tx.read(tables.FAILED_EXPORTS).select("path"))
    if failed_paths.size:
        to_export = failed_paths.keep(
            tx.lookup(tables.REPORT_FILES, scope).select("*", report_path())
        )
        _export_report_files(tx, materialize(to_export, "unwritten-reports"), folder)
