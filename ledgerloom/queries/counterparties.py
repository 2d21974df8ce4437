"""Queries that break down KPIs and anomalies by customer and vendor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import tables
from ledgerloom.operators import contributors, customers, sketches
from ledgerloom.operators.contributors import EVIDENCE_LIMIT, ContributorRule
from ledgerloom.operators.scope import Scope
from ledgerloom.plans.analysis import Analysis, Settings
from ledgerloom.plans.results import get_registered_label_totals
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import KPI_KEY, POSTING_COLUMNS


def anomaly_contributors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: ContributorRule = ContributorRule(),
) -> DataFrame:
    """Find and store the top customers or vendors that account for most of each anomalous KPI."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        tx.replace(
            tables.ANOMALY_CONTRIBUTORS,
            Analysis(tx, Settings(contributor_rule=rule)).contributors,
        )
    return tx.read(tables.ANOMALY_CONTRIBUTORS)


def contributor_candidates(
    spark: SparkSession, data_dir: str, rule: ContributorRule = ContributorRule()
) -> DataFrame:
    """Return all candidate labels for each anomaly, with cumulative shares that explain the contributor cutoff."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    totals = contributors.sum_by_label(analysis.anomalous.prune(analysis.tagged))
    return analysis.anomalous.settle(contributors.candidates(totals, rule))


def evidence_transactions(
    spark: SparkSession,
    data_dir: str,
    limit: int = EVIDENCE_LIMIT,
    company_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each anomaly's largest postings for manual review, optionally only for ``company_ids``."""
    analysis = Analysis.of_companies(Warehouse.over(spark, data_dir), company_ids)
    return analysis.evidence_of(analysis.anomalous, limit)


def anomaly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings for each anomaly, as a full extract for auditors."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    return analysis.anomalous.keep(analysis.tagged).select(
        *KPI_KEY, "line_id", *POSTING_COLUMNS
    )


def metric_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each registered anomaly by counterparty. Metric names not in the catalog are treated as accounts."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    register = analysis.store.read(tables.ANOMALY_REGISTER)
    totals = get_registered_label_totals(analysis, Scope(register.select(*KPI_KEY)))
    return totals.join(register, KPI_KEY).select(
        "anomaly_id", "label", "amount", "line_count"
    )


def change_drivers(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the counterparties whose amounts changed most since the previous KPI.

    These explain an anomaly's change rather than its level.
    """
    analysis = Analysis(Warehouse.over(spark, data_dir))
    return contributors.find_top_movers(
        analysis.tagged, analysis.pinned_anomalies, limit
    )


def customer_concentration(
    spark: SparkSession, data_dir: str, metric_name: str = "net_sales"
) -> DataFrame:
    """Measure how concentrated each company's yearly sales are among its top customers."""
    analysis = Analysis(Warehouse.over(spark, data_dir))
    return customers.concentration(
        analysis.lines.where(analysis.catalog.selects(metric_name))
    )


def customer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of each company's customer names so amounts can be aggregated per customer."""
    return customers.cluster_customer_names(
        Warehouse.over(spark, data_dir).read(tables.LEDGER_LINES)
    )


def approx_counterparty_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct counterparties per metric by month, year and overall."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        tx.replace(
            tables.COUNTERPARTY_SKETCHES,
            sketches.counterparty_sketches(Analysis(tx).tagged),
        )
    return sketches.estimate_distinct_counterparties(
        tx.read(tables.COUNTERPARTY_SKETCHES)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting amount quantiles per company and metric, as a basis for approval limits."""
    return sketches.amount_quantiles(Analysis(Warehouse.over(spark, data_dir)).tagged)


def heavy_counterparties(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the most frequent customers and vendors across all ledgers, with estimated line counts."""
    return sketches.find_frequent_counterparties(
        Warehouse.over(spark, data_dir).read(tables.LEDGER_LINES), one_in
    )
