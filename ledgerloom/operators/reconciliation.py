"""Reconcile raw reports against the ledger lines loaded from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import FINGERPRINT, fingerprint
from ledgerloom.functions.dates import month_number
from ledgerloom.functions.money import to_money_or_zero
from ledgerloom.operators.scope import Scope
from ledgerloom.operators.skew import (
    join_salted,
    join_salted_with_prefilter,
    salt_bitmask,
    with_salt,
)
from ledgerloom.session import materialize
from ledgerloom.tables import POSTING_COLUMNS

_POSTING_KEY = ["company_id", *FINGERPRINT, "amount"]


def line_counts(lines: DataFrame) -> DataFrame:
    """Return the ``line_count`` of each ``report_id`` that has lines."""
    return lines.groupBy(F.col("source_report_id").alias("report_id")).agg(
        F.count("*").alias("line_count")
    )


def reconcile_reports(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each report's line count, total amount and number of lines outside its period.

    ``status_mismatch`` flags reports that have lines but are not marked as processed.
    """
    daily_totals = lines.groupBy(
        F.col("source_report_id").alias("report_id"), "tx_date"
    ).agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    return (
        reports.join(daily_totals, "report_id", "left")
        .groupBy("report_id", "company_id", "status")
        .agg(
            F.expr("count(lines) > 0 AS has_lines"),
            F.expr("coalesce(sum(lines), 0) AS line_count"),
            to_money_or_zero(F.sum("amount")).alias("amount_total"),
            F.expr(
                "sum(if(tx_date < period_start OR tx_date > period_end, lines, 0)) AS lines_outside_period"
            ),
        )
        .withColumn("status_mismatch", F.expr("has_lines AND status != 'processed'"))
    )


def find_overlapping_periods(reports: DataFrame) -> DataFrame:
    """Find pairs of a company's reports whose periods overlap, with the number of ``overlap_days``.

    When two periods overlap, one starts within the other. Each report is therefore joined only to reports that start
    in a month it covers, so the cost scales with the overlaps rather than quadratically with a company's reports.
    """
    periods = reports.where("period_start <= period_end").select(
        "company_id",
        F.struct("period_start", "report_id", "period_end").alias("period"),
        month_number("period_start").alias("first_month"),
        month_number("period_end").alias("last_month"),
    )
    covered_months = periods.selectExpr(
        "company_id",
        "period AS early",
        "explode(sequence(first_month, last_month)) AS month",
    )
    start_months = periods.selectExpr(
        "company_id", "period AS late", "first_month AS month"
    )
    return (
        covered_months.join(start_months, ["company_id", "month"])
        .where("early < late AND late.period_start <= early.period_end")
        .selectExpr(
            "least(early.report_id, late.report_id) AS first_report_id",
            "greatest(early.report_id, late.report_id) AS second_report_id",
            "company_id",
            "datediff(least(early.period_end, late.period_end), late.period_start) + 1 AS overlap_days",
        )
    )


def find_shared_postings(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Find postings that appear in more than one of a company's ``reports``, with their ``count`` per report.

    ``reports`` must be a plain scan of ``source_report_id`` and ``company_id``. ``salts`` is the salt bitmask of the
    reports that contain the posting.
    """
    fingerprinted_lines = lines.select(
        "source_report_id", "amount", *fingerprint(*POSTING_COLUMNS)
    )
    posting_counts = (
        Scope(reports.select("source_report_id"))
        .prune(fingerprinted_lines)
        .groupBy(*fingerprinted_lines.columns)
        .count()
    )
    posting_counts = with_salt(
        materialize(posting_counts.join(reports, "source_report_id"), "postings"),
        "source_report_id",
    )
    report_counts = posting_counts.groupBy(*_POSTING_KEY).agg(
        F.count("*").alias("reports"), salt_bitmask()
    )
    shared_postings = join_salted_with_prefilter(
        posting_counts,
        report_counts.where("reports > 1").withColumn("in_use", F.col("salts")),
        _POSTING_KEY,
    )
    return shared_postings.select(
        *_POSTING_KEY, "source_report_id", "count", F.col("in_use").alias("salts")
    )


def find_overlapping_reports(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Find overlapping report pairs, with the count and total amount of the postings that both loaded into the ledger.

    The self-join matches only reports that share a posting, so the cost scales with lines, not lines times overlaps.
    It is salted by the first report's id to spread postings shared by many reports across tasks.
    """
    pair_key = ["first_report_id", "second_report_id"]
    pairs = materialize(find_overlapping_periods(reports), "overlaps")
    overlapping_reports = pairs.select(
        F.explode(F.array(*pair_key)).alias("source_report_id"), "company_id"
    ).distinct()
    postings = materialize(
        find_shared_postings(
            lines, materialize(overlapping_reports, "overlapping-reports")
        ),
        "shared-postings",
    )
    left_postings = with_salt(
        postings.drop("salts").toDF(*_POSTING_KEY, "first_report_id", "first_copies"),
        "first_report_id",
    )
    shared_totals = (
        join_salted(
            left_postings,
            postings.toDF(*_POSTING_KEY, "second_report_id", "second_copies", "salts"),
            _POSTING_KEY,
        )
        .where("first_report_id < second_report_id")
        .withColumn("copies", F.least("first_copies", "second_copies"))
        .groupBy(*pair_key)
        .agg(
            F.sum("copies").alias("shared_lines"),
            F.expr("sum(copies * amount) AS shared_amount"),
        )
    )
    return pairs.join(shared_totals, pair_key, "left").withColumns(
        {
            "shared_lines": F.zeroifnull("shared_lines"),
            "shared_amount": to_money_or_zero("shared_amount"),
        }
    )
