"""Checks for the unique-key, not-null and foreign-key constraints that a database enforces but Parquet does not.

Each check returns ``(rule, row_id, occurrences)``: the id of a violating row and the number of rows with that id that
violate the rule, since feeds can contain duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators.skew import join_salted, salt_bitmask, with_salt
from ledgerloom.operators.triage import has_valid_status
from ledgerloom.session import materialize
from ledgerloom.tables import KPI_KEY, PERIOD_KEY

RULES = {
    tables.REPORT_DELIVERIES: [
        "delivery_null_key",
        "delivery_duplicate_key",
        "delivery_unknown_company",
    ],
    tables.RAW_REPORTS: ["report_unknown_company"],
    tables.LEDGER_LINES: [
        "line_unknown_company",
        "line_unknown_report",
        "line_wrong_company",
        "line_wrong_month",
    ],
    tables.ANOMALY_REGISTER: ["anomaly_unknown_company"],
    tables.ANOMALY_HIGHLIGHTS: ["highlight_unknown_anomaly"],
    tables.STATUS_UPDATES: ["update_unknown_anomaly", "update_bad_status"],
}


def _to_violations(
    df: DataFrame, rule: str, id_col: str, occurrences: Column | None = None
) -> DataFrame:
    occurrences = F.lit(1).cast("bigint") if occurrences is None else occurrences
    return df.select(
        F.lit(rule).alias("rule"),
        F.col(id_col).alias("row_id"),
        occurrences.alias("occurrences"),
    )


def _find_orphans(
    df: DataFrame, parents: DataFrame, foreign_key: list[str]
) -> DataFrame:
    return df.dropna(subset=foreign_key).join(parents, foreign_key, "left_anti")


def check_company_references(
    df: DataFrame, companies: DataFrame, rule: str, id_col: str
) -> DataFrame:
    return _to_violations(_find_orphans(df, companies, ["company_id"]), rule, id_col)


def check_deliveries(deliveries: DataFrame, companies: DataFrame) -> DataFrame:
    copies = F.col("copies")
    deduped = deliveries.groupBy("delivery_id", *PERIOD_KEY).agg(
        F.count("*").alias("copies")
    )
    salted = with_salt(deduped.dropna(subset=PERIOD_KEY), "delivery_id")
    first_ids = salted.groupBy(*PERIOD_KEY).agg(
        F.min("delivery_id").alias("first_id"), salt_bitmask()
    )
    duplicate_count = copies - F.expr("int(delivery_id = first_id)")
    duplicates = join_salted(salted, first_ids, PERIOD_KEY).where(duplicate_count > 0)
    null_key_rows = deduped.where(
        "company_id IS NULL OR period_start IS NULL OR period_end IS NULL"
    )
    orphans = _find_orphans(deduped, companies, ["company_id"])
    return (
        _to_violations(null_key_rows, "delivery_null_key", "delivery_id", copies)
        .union(
            _to_violations(
                duplicates, "delivery_duplicate_key", "delivery_id", duplicate_count
            )
        )
        .union(
            _to_violations(orphans, "delivery_unknown_company", "delivery_id", copies)
        )
    )


def check_lines(
    lines: DataFrame, companies: DataFrame, reports: DataFrame
) -> DataFrame:
    """Validate ledger lines, checking foreign keys once per company and report and joining back only invalid ones."""
    foreign_keys = ["company_id", "source_report_id"]
    violations_expr = """explode(array(
        if(registered IS NULL, 'line_unknown_company', NULL),
        if(owner IS NULL, 'line_unknown_report', NULL),
        if(owner != company_id, 'line_wrong_company', NULL)
    )) AS rule"""
    invalid_keys = (
        lines.select(*foreign_keys)
        .distinct()
        .join(
            reports.selectExpr("report_id AS source_report_id", "company_id AS owner"),
            "source_report_id",
            "left",
        )
        .join(
            companies.selectExpr("company_id", "true AS registered"),
            "company_id",
            "left",
        )
        .selectExpr(*foreign_keys, violations_expr)
        .where("rule IS NOT NULL")
    )
    key_violations = lines.join(
        materialize(invalid_keys, "faulty-origins"), foreign_keys
    )
    month_violations = _to_violations(
        lines.where("month != trunc(tx_date, 'month')"), "line_wrong_month", "line_id"
    )
    return month_violations.union(key_violations.selectExpr("rule", "line_id", "1L"))


def check_highlights(highlights: DataFrame, register: DataFrame) -> DataFrame:
    return _to_violations(
        _find_orphans(highlights, register, KPI_KEY),
        "highlight_unknown_anomaly",
        "highlight_id",
    )


def check_updates(updates: DataFrame, register: DataFrame) -> DataFrame:
    copies = F.col("copies")
    deduped = updates.groupBy("update_id", "anomaly_id", "status").agg(
        F.count("*").alias("copies")
    )
    orphans = _to_violations(
        _find_orphans(deduped, register, ["anomaly_id"]),
        "update_unknown_anomaly",
        "update_id",
        copies,
    )
    return orphans.union(
        _to_violations(
            deduped.where(~has_valid_status()), "update_bad_status", "update_id", copies
        )
    )
