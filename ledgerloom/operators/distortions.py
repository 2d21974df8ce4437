"""Impact of duplicate postings, backdated postings and full-snapshot reports on KPIs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.catalog import Catalog
from ledgerloom.functions.money import MONEY, total
from ledgerloom.operators.detection import Thresholds, with_detection_reason
from ledgerloom.operators.kpis import tag_lines
from ledgerloom.operators.scope import Scope
from ledgerloom.tables import KPI_KEY, MONTH_KEY, POSTING_COLUMNS, SERIES_KEY


def ledger_as_of(lines: DataFrame, reports: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time view of the ledger: the lines of reports ingested before ``as_of``."""
    ingested_ids = reports.where(F.col("ingested_at") < as_of).selectExpr(
        "report_id AS source_report_id"
    )
    return Scope(ingested_ids).keep_ids(lines)


def duplicate_impact(
    lines: DataFrame, catalog: Catalog, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return anomalies whose KPI includes duplicate postings, with their value and reason after deduplication."""
    postings = lines.groupBy(*MONTH_KEY, *POSTING_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    kpis = (
        tag_lines(postings, catalog)
        .groupBy(*KPI_KEY)
        .agg(
            total(F.expr("amount * copies")).alias("curr_value"),
            F.expr("sum(copies - 1) AS surplus_lines"),
            total("amount").alias("clean_value"),
        )
    )
    evaluated = with_detection_reason(
        with_detection_reason(kpis, thresholds, "curr_value"),
        thresholds,
        "clean_value",
        "clean_reason",
    )
    return evaluated.where(
        "detection_reason IS NOT NULL AND surplus_lines > 0"
    ).selectExpr(
        *KPI_KEY,
        "curr_value",
        "surplus_lines",
        f"cast(curr_value - clean_value AS {MONEY}) AS surplus_amount",
        "clean_value",
        "clean_reason",
    )


def _with_period_start(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the source report's ``period_start`` to every line dated before it. It may be null for other lines.

    The earliest date per report and month shows whether that group contains late lines. Other groups skip the join,
    and therefore the shuffle, unless their report is stored more than once.
    """
    group_keys = ["source_report_id", "month"]
    periods = reports.selectExpr("report_id AS source_report_id", "period_start")
    period_starts = periods.groupBy("source_report_id").agg(
        F.max("period_start").alias("start"), F.count("*").alias("copies")
    )
    first_dates = (
        lines.groupBy(*group_keys)
        .agg(F.min("tx_date").alias("first_date"))
        .join(period_starts, "source_report_id")
    )
    possibly_late, on_time = Scope.of(
        first_dates.where("first_date < start OR copies > 1"), group_keys
    ).split(lines)
    return possibly_late.join(periods, "source_report_id", "left").unionByName(
        on_time, allowMissingColumns=True
    )


def late_posting_impact(
    lines: DataFrame,
    reports: DataFrame,
    catalog: Catalog,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return anomalies that appear, disappear or change because of lines dated before their report's period start."""
    kpis = (
        tag_lines(_with_period_start(lines, reports), catalog)
        .groupBy(*KPI_KEY)
        .agg(
            total(F.expr("if(tx_date < period_start, NULL, amount)")).alias(
                "value_before"
            ),
            total("amount").alias("value_after"),
        )
        .withColumn("only_late", F.isnull("value_before"))
    )
    # A month with only late lines had no row before, so partition by only_late to exclude it from the earlier series.
    with_reason_after = with_detection_reason(
        kpis, thresholds, "value_after", "reason_after"
    )
    evaluated = with_detection_reason(
        with_reason_after,
        thresholds,
        "value_before",
        "reason_before",
        series=[*SERIES_KEY, "only_late"],
    )
    change_sql = """CASE
        WHEN reason_before IS NULL AND reason_after IS NULL THEN NULL
        WHEN reason_before IS NULL THEN 'appeared'
        WHEN reason_after IS NULL THEN 'vanished'
        WHEN reason_before != reason_after OR value_before != value_after THEN 'changed'
    END AS change"""
    compared = evaluated.selectExpr(
        *KPI_KEY,
        change_sql,
        "value_before",
        "value_after",
        "reason_before",
        "reason_after",
    )
    return compared.where("change IS NOT NULL")


def get_latest_loaded_reports(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the ``source_report_id`` of each company's most recently ingested report that has lines."""
    loaded_reports = lines.select("company_id", "source_report_id").distinct()
    return (
        reports.withColumnRenamed("report_id", "source_report_id")
        .join(loaded_reports, ["company_id", "source_report_id"])
        .groupBy("company_id")
        .agg(
            F.expr(
                "max_by(source_report_id, struct(ingested_at, source_report_id)) AS source_report_id"
            )
        )
    )


def snapshot_kpis(lines: DataFrame, reports: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute KPIs from only each company's latest report, for sources that send full snapshots.

    ``additive_value`` holds the sum across all reports, for comparison.
    """
    per_report = (
        tag_lines(lines, catalog)
        .groupBy(*KPI_KEY, "source_report_id")
        .agg(F.sum("amount").alias("amount"))
    )
    latest_reports = get_latest_loaded_reports(lines, reports).withColumn(
        "report_id", F.col("source_report_id")
    )
    return (
        per_report.join(latest_reports, ["company_id", "source_report_id"], "left")
        .groupBy(*KPI_KEY)
        .agg(
            F.max("report_id").alias("report_id"),
            total(F.expr("if(report_id IS NULL, NULL, amount)")).alias("value"),
            total("amount").alias("additive_value"),
        )
        .where("report_id IS NOT NULL")
    )
