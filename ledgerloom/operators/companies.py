"""Operators to register companies, update their details and look them up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import UNKNOWN, coalesce_text
from ledgerloom.operators.payloads import outline
from ledgerloom.tables import PERIOD_KEY


def build_placeholder_companies(
    df: DataFrame, companies: DataFrame, created_at: datetime
) -> DataFrame:
    """Build a placeholder for each ``company_id`` in ``df`` that has no exact match in ``companies``."""
    return (
        df.select("company_id")
        .dropna()
        .distinct()
        .join(companies, "company_id", "left_anti")
        .withColumns(
            {
                "name": F.lit(UNKNOWN),
                "business_model": F.lit(None).cast("string"),
                "created_at": F.lit(created_at),
            }
        )
    )


def company_statements(reports: DataFrame) -> DataFrame:
    """Extract the company's ``stated_name`` and ``stated_model`` from each report payload, or null if absent."""
    parsed = reports.withColumn("outline", outline("payload"))
    return parsed.select(
        "report_id",
        *PERIOD_KEY,
        "ingested_at",
        "outline.stated_name",
        "outline.stated_model",
    )


def apply_latest_statements(companies: DataFrame, statements: DataFrame) -> DataFrame:
    """Update each company's name and business model to the latest non-empty values, and add a ``changed`` flag."""
    recency = F.struct("ingested_at", "period_end", "period_start", "report_id")
    latest = statements.groupBy("company_id").agg(
        *(
            F.max_by(F.col(field), F.when(F.col(field) != "", recency)).alias(name)
            for name, field in (
                ("new_name", "stated_name"),
                ("new_model", "stated_model"),
            )
        )
    )
    name = F.coalesce("new_name", "name")
    model = F.coalesce("new_model", "business_model")
    unchanged = name.eqNullSafe(F.col("name")) & model.eqNullSafe(
        F.col("business_model")
    )
    return companies.join(latest, "company_id", "left").select(
        "company_id",
        name.alias("name"),
        model.alias("business_model"),
        "created_at",
        (~unchanged).alias("changed"),
    )


def select_company_details(companies: DataFrame) -> DataFrame:
    return companies.selectExpr("company_id", "name AS company_name", "business_model")


def with_company_details(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_name`` and ``business_model``. The name defaults to ``Unknown`` for unregistered companies."""
    enriched = df.join(select_company_details(companies), "company_id", "left")
    return enriched.withColumn("company_name", coalesce_text("company_name", UNKNOWN))


def posting_date_ranges(companies: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each company's first and last posting dates and its line count."""
    ranges = lines.groupBy("company_id").agg(
        F.min("tx_date").alias("first_date"),
        F.max("tx_date").alias("last_date"),
        F.count("*").alias("line_count"),
    )
    return (
        companies.select("company_id")
        .join(ranges, "company_id", "left")
        .fillna(0, "line_count")
    )
