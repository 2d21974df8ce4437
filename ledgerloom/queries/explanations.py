"""Queries for anomaly explanations: model prompts, model replies and the backlog of unexplained anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import prompts, triage
from ledgerloom.operators.explanations import (
    find_unexplained_anomalies,
    with_highlights,
)
from ledgerloom.operators.replies import HIGHLIGHT, parse_highlight_replies
from ledgerloom.plans import narration, serving
from ledgerloom.plans.analysis import Analysis
from ledgerloom.queries import AS_OF
from ledgerloom.sources.models import RecordedModel, TextModel
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import KPI_KEY


def anomaly_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input payload for each anomaly: company, figures, contributors and evidence."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    return analysis.payloads().select(*prompts.PAYLOAD_COLUMNS)


def prompt_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the highlight, detection and executive prompts for all anomalies to a table, without calling a model."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        analysis = Analysis(tx)
        payloads, digest = analysis.payloads_and_digest()
        executive_inputs = narration.build_executive_prompt_inputs(
            digest, tx.read(tables.COMPANIES)
        )
        tx.replace(
            tables.PROMPTS,
            prompts.build_prompt_table(
                payloads, executive_inputs, analysis.settings.thresholds
            ),
        )
    return tx.read(tables.PROMPTS)


def prompt_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all model inputs as one JSON document per requested month, without calling a model."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return serving.export_prompts(
        warehouse, Analysis(warehouse), warehouse.read(tables.VIEW_REQUESTS)
    )


def model_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded highlight reply into Turkish and English explanations, or an error."""
    replies = (
        Warehouse.over(spark, data_dir)
        .read(tables.MODEL_REPLIES)
        .where(F.col("kind") == HIGHLIGHT)
    )
    parsed = parse_highlight_replies(
        replies.select("reply_id", "body", "error").distinct()
    )
    return parsed.select(
        "reply_id", "outcome", "tr_explanation", "en_explanation", "error"
    )


def generate_highlights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
    model: TextModel | None = None,
    batch_size: int = narration.HIGHLIGHT_BATCH_SIZE,
) -> DataFrame:
    """Generate highlights for each company's most severe unexplained anomalies.

    ``model`` defaults to replaying the recorded replies.
    """
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        model = model or RecordedModel(tx.read(tables.MODEL_REPLIES))
        return narration.generate_highlights(
            tx, Analysis(tx), model, run_time, batch_size
        )


def outdated_highlights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = AS_OF,
    model: TextModel | None = None,
) -> DataFrame:
    """Delete highlights whose KPI value changed due to late postings, and regenerate those still flagged."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        model = model or RecordedModel(tx.read(tables.MODEL_REPLIES))
        return narration.refresh_outdated_highlights(tx, Analysis(tx), model, run_time)


def highlight_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the recorded replies into the stored highlights. Returns every highlight with its merge action."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        return narration.merge_highlight_replies(tx, tx.read(tables.MODEL_REPLIES))


def anomalies_with_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered anomaly with its explanation in both languages. Creates a temp view of the same name."""
    warehouse = Warehouse.over(spark, data_dir)
    explained = with_highlights(
        warehouse.read(tables.ANOMALY_REGISTER),
        warehouse.read(tables.ANOMALY_HIGHLIGHTS),
    )
    explained = explained.select(
        "anomaly_id", *KPI_KEY, "status", "highlight_tr", "highlight_en", "highlights"
    )
    explained.createOrReplaceTempView(serving.ANOMALIES_WITH_HIGHLIGHTS_VIEW)
    return explained


def _load_unexplained_anomalies(
    spark: SparkSession, data_dir: str, company_ids: Sequence[str] | None = None
) -> DataFrame:
    analysis = Analysis.of_companies(Warehouse.over(spark, data_dir), company_ids)
    return find_unexplained_anomalies(
        analysis.anomalies, analysis.read_pruned(tables.ANOMALY_HIGHLIGHTS)
    )


def missing_highlights(
    spark: SparkSession,
    data_dir: str,
    limit: int = 100,
    company_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the most severe anomalies with no explanation in any language, optionally only for ``company_ids``."""
    ranked = triage.list_most_severe(
        _load_unexplained_anomalies(spark, data_dir, company_ids), limit
    )
    return ranked.select(
        *KPI_KEY,
        "list_rank",
        "prev_value",
        "curr_value",
        "pct_change",
        "severity_score",
    )


def explanation_backlog(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return each company's oldest unexplained anomalies, with its total backlog size."""
    ranked = triage.list_oldest_anomalies(
        _load_unexplained_anomalies(spark, data_dir), limit
    )
    return ranked.select(*KPI_KEY, "list_rank", "severity_score", "backlog")


def detection_explanation(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Use ``model`` to explain why each anomaly was flagged, falling back to rule-based text.

    ``model`` defaults to replaying the recorded replies.
    """
    warehouse = Warehouse.over(spark, data_dir)
    model = model or RecordedModel(warehouse.read(tables.MODEL_REPLIES))
    return narration.explain_detections(Analysis(warehouse), model).select(
        *KPI_KEY,
        "detection_reason",
        "yoy_text",
        "rolling_text",
        "zscore_text",
        "source",
        "model_text",
        "explanation",
    )
