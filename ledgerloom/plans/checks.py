"""Data integrity checks for a warehouse and its feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import integrity
from ledgerloom.sources.warehouse import Transaction


def check_integrity(tx: Transaction) -> DataFrame:
    """Write all violations to ``integrity_violations`` and return ``rows_checked`` and ``violations`` per rule."""
    table_dfs = {table: tx.read(table) for table in integrity.RULES}
    companies = tx.read(tables.COMPANIES)
    reports = table_dfs[tables.RAW_REPORTS]
    register = table_dfs[tables.ANOMALY_REGISTER]
    violation_dfs = [
        integrity.check_deliveries(table_dfs[tables.REPORT_DELIVERIES], companies),
        integrity.check_company_references(
            reports, companies, "report_unknown_company", "report_id"
        ),
        integrity.check_lines(table_dfs[tables.LEDGER_LINES], companies, reports),
        integrity.check_company_references(
            register, companies, "anomaly_unknown_company", "anomaly_id"
        ),
        integrity.check_highlights(table_dfs[tables.ANOMALY_HIGHLIGHTS], register),
        integrity.check_updates(table_dfs[tables.STATUS_UPDATES], register),
    ]
    tx.replace(tables.INTEGRITY_VIOLATIONS, reduce(DataFrame.union, violation_dfs))

    row_counts = [
        table_dfs[table]
        .agg(F.count("*").alias("rows_checked"))
        .withColumn("rule", F.explode(F.lit(rules)))
        for table, rules in integrity.RULES.items()
    ]
    violation_counts = (
        tx.read(tables.INTEGRITY_VIOLATIONS)
        .groupBy("rule")
        .agg(F.sum("occurrences").alias("violations"))
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(violation_counts, "rule", "left")
        .fillna(0, "violations")
    )
