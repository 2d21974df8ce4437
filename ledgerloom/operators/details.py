"""Anomalies denormalized with their contributors, evidence and explanations, for display or model input.

Each child table is aggregated to one row per KPI before it is joined. This prevents join fan-out and lets Spark
eliminate the join when none of the child's columns are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.catalog import Catalog
from ledgerloom.functions.display import (
    format_fixed_point,
    format_amount,
    format_value,
    month_label_tr,
    share_percent,
    round_for_display,
)
from ledgerloom.operators.companies import with_company_details
from ledgerloom.operators.explanations import with_highlights
from ledgerloom.operators.ranking import collect_in_order
from ledgerloom.operators.triage import with_severity_rank, with_status
from ledgerloom.tables import KPI_KEY, POSTING_COLUMNS

PAYLOAD_EVIDENCE_LIMIT = 5
PAYLOAD_EVIDENCE_COLUMNS = ("tx_date", "description", "customer_name", "amount")
DIGEST_CONTRIBUTOR_LIMIT = 3


def _with_child_array(
    anomalies: DataFrame,
    children: DataFrame,
    output_col: str,
    order_col: str,
    element: Column,
) -> DataFrame:
    arrays = (
        children.withColumn("entry", element)
        .groupBy(*KPI_KEY)
        .agg(collect_in_order(order_col, "entry").alias(output_col))
    )
    return anomalies.join(arrays, KPI_KEY, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def _with_contributors(anomalies: DataFrame, contributors: DataFrame) -> DataFrame:
    contributor = F.struct(
        "label",
        "amount",
        format_amount("amount").alias("amount_formatted"),
        share_percent("share_of_total").alias("share_pct"),
    )
    return _with_child_array(
        anomalies, contributors, "contributors", "contributor_rank", contributor
    )


def build_anomaly_payloads(
    anomalies: DataFrame,
    contributors: DataFrame,
    evidence: DataFrame,
    companies: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Add the model input columns: ``company``, ``anomaly``, ``contributors`` and ``evidence_sample``."""
    posting = F.expr(
        "struct(tx_date AS date, description, customer_name AS customer, amount)"
    )
    enriched = _with_contributors(
        with_company_details(anomalies, companies), contributors
    )
    return _with_child_array(
        enriched, evidence, "evidence_sample", "evidence_rank", posting
    ).withColumns(
        {
            "company": F.expr("struct(company_name AS name, business_model)"),
            "anomaly": F.struct(
                catalog.name_tr().alias("metric_name_tr"),
                month_label_tr("month").alias("month_label_tr"),
                F.nullifzero("prev_value").alias("prev_value"),
                "curr_value",
                round_for_display("pct_change").alias("pct_change"),
            ),
        }
    )


def format_for_display(
    anomalies: DataFrame,
    contributors: DataFrame,
    highlights: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Rank, round and format anomalies, and add contributors and highlights. KPI values of exactly 0 become null."""
    return _with_contributors(
        with_highlights(with_severity_rank(anomalies), highlights), contributors
    ).select(
        *KPI_KEY,
        "severity_rank",
        catalog.name_tr().alias("metric_name_tr"),
        F.nullifzero("prev_value").alias("prev_value"),
        F.nullifzero("curr_value").alias("curr_value"),
        format_value("prev_value").alias("prev_formatted"),
        format_value("curr_value").alias("curr_formatted"),
        round_for_display("pct_change").alias("pct_change"),
        round_for_display("severity_score").alias("severity_score"),
        F.struct(
            F.col("detection_reason").alias("reason"),
            "yoy_value",
            round_for_display("yoy_pct").alias("yoy_pct"),
            "rolling_3m_avg",
            round_for_display("rolling_pct").alias("rolling_pct"),
            round_for_display("zscore", 2).alias("zscore"),
        ).alias("detection"),
        "contributors",
        "highlights",
    )


def build_anomaly_details(
    formatted: DataFrame, evidence: DataFrame, register: DataFrame
) -> DataFrame:
    """Build full anomaly records by adding ``status`` and ``evidence_sample`` to ``format_for_display`` output."""
    posting = F.struct(
        F.col("tx_date").alias("date"),
        *POSTING_COLUMNS[1:],
        format_amount("amount").alias("amount_formatted"),
    )
    leading_cols = [*KPI_KEY, "severity_rank", "status"]
    details = _with_child_array(
        with_status(formatted, register),
        evidence,
        "evidence_sample",
        "evidence_rank",
        posting,
    )
    return details.selectExpr(
        *leading_cols, *(name for name in details.columns if name not in leading_cols)
    )


def build_executive_digest(formatted: DataFrame) -> DataFrame:
    """Summarize each ``format_for_display`` row as the short text fields used to generate the monthly report."""
    top_contributors_sql = f"slice(contributors, 1, {DIGEST_CONTRIBUTOR_LIMIT})"
    return formatted.withColumn(
        "change_text", format_fixed_point(F.col("pct_change"), 1, prefix="%")
    ).selectExpr(
        *KPI_KEY,
        "severity_rank",
        "metric_name_tr",
        "prev_formatted",
        "curr_formatted",
        "change_text",
        "if(pct_change > 0, 'artış', 'azalış') AS direction",
        "detection.reason AS detection_reason",
        "highlights.tr AS root_cause_tr",
        "highlights.en AS root_cause_en",
        f"transform({top_contributors_sql}, leader -> concat(leader.label, ': ', leader.amount_formatted)) AS top_contributors",
    )
