"""Posting-level audit checks: near-duplicates, amount outliers, missing recurring postings and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_number
from ledgerloom.functions.money import MONEY, decimal_literal, ratio
from ledgerloom.functions.text import counterparty
from ledgerloom.operators.running_totals import find_crossings
from ledgerloom.operators.skew import (
    prepare_for_skew_join,
    join_salted_with_prefilter,
    salt_bitmask,
    with_salt,
)

ID_BLOCK_BITS = 16

_VOLUME_TYPE = "decimal(28,2)"


def find_near_duplicates(lines: DataFrame, within_days: int = 7) -> DataFrame:
    """Find lines with the same counterparty, account and amount as a line 1 to ``within_days`` days earlier.

    Lines are pre-aggregated by day and matches are counted over a trailing window. This avoids a pairwise self-join,
    which would explode for a charge that recurs very often.
    """
    charge_key = ["company_id", "account_code", "label", "amount"]
    candidates = lines.withColumn("label", counterparty()).where(
        "label IS NOT NULL AND amount != 0"
    )
    candidates = with_salt(candidates, "line_id")
    daily_counts = candidates.groupBy(*charge_key, "tx_date").agg(
        F.count("*").alias("lines"),
        F.min("line_id").alias("first_line_id"),
        salt_bitmask(),
    )
    charge_window = Window.partitionBy(*charge_key).orderBy("day")
    duplicate_days = (
        daily_counts.withColumn("day", F.unix_date("tx_date"))
        .select(
            *charge_key,
            "tx_date",
            "salts",
            F.lag("first_line_id").over(charge_window).alias("earlier_line_id"),
            (F.col("day") - F.lag("day").over(charge_window)).alias("days_apart"),
            F.sum("lines")
            .over(charge_window.rangeBetween(-within_days, -1))
            .alias("match_count"),
        )
        .where("match_count > 0")
    )
    return join_salted_with_prefilter(
        candidates, duplicate_days, [*charge_key, "tx_date"]
    ).select(
        "line_id",
        "company_id",
        "label",
        "amount",
        "earlier_line_id",
        "days_apart",
        "match_count",
    )


def find_large_postings(
    lines: DataFrame,
    factor: float = 10,
    lookback_months: int = 6,
    min_history: int = 10,
) -> DataFrame:
    """Find lines whose absolute amount is at least ``factor`` times their account's mean absolute amount.

    The mean covers the preceding ``lookback_months`` months.
    """
    account_month_key = ["company_id", "account_code", "month_number"]
    salted_lines = with_salt(lines, "line_id").withColumns(
        {"month_number": month_number("month"), "size": F.abs("amount")}
    )
    monthly_stats = salted_lines.groupBy(*account_month_key).agg(
        F.count("*").alias("lines"),
        F.sum("size").alias("volume"),
        F.max("size").alias("size"),
        salt_bitmask(),
    )
    history_window = (
        Window.partitionBy("company_id", "account_code")
        .orderBy("month_number")
        .rangeBetween(-lookback_months, -1)
    )
    is_large = F.expr("size * cast(history_lines AS decimal(15))") >= F.col(
        "history_volume"
    ) * decimal_literal(factor)
    # Only months whose largest line meets the threshold are joined back to the lines.
    candidate_months = (
        monthly_stats.select(
            *account_month_key,
            "size",
            "salts",
            F.sum("lines").over(history_window).alias("history_lines"),
            F.sum("volume")
            .over(history_window)
            .cast(_VOLUME_TYPE)
            .alias("history_volume"),
        )
        .where(
            (F.col("history_lines") >= min_history)
            & (F.col("history_volume") > 0)
            & is_large
        )
        .drop("size")
    )
    return (
        join_salted_with_prefilter(salted_lines, candidate_months, account_month_key)
        .where(is_large)
        .select(
            "line_id",
            "company_id",
            "month",
            "account_code",
            "amount",
            "history_lines",
            ratio("history_volume", "history_lines").alias("history_mean"),
            ratio(F.col("size") * F.col("history_lines"), "history_volume").alias(
                "ratio"
            ),
        )
    )


def find_missing_recurring(lines: DataFrame, min_run: int = 6) -> DataFrame:
    """Find months in which a counterparty is missing from an account after at least ``min_run`` consecutive months.

    Anomaly detection misses KPIs that have no row and small bills within a large total, so this check catches cases
    such as unbooked rent or a churned subscriber. Only months up to the company's last booked month are considered.
    ``usual_amount`` is the mean monthly amount over the run.
    """
    series_key = ["company_id", "account_code", "label"]
    monthly_groups = (
        lines.withColumn("label", counterparty())
        .where("label IS NOT NULL")
        .groupBy(*series_key, "month")
    )
    row_number = F.row_number().over(Window.partitionBy(*series_key).orderBy("month"))
    runs = (
        monthly_groups.agg(F.sum("amount").alias("amount"))
        .withColumn("run", month_number("month") - row_number)
        .groupBy(*series_key, "run")
        .agg(
            F.add_months(F.max("month"), 1).alias("month"),
            F.count("*").alias("months_before"),
            F.avg("amount").try_cast(MONEY).alias("usual_amount"),
        )
        .where(F.col("months_before") >= min_run)
    )
    last_months = lines.groupBy("company_id").agg(F.max("month").alias("last_month"))
    return (
        runs.join(prepare_for_skew_join(last_months), "company_id")
        .where("month <= last_month")
        .drop("run", "last_month")
    )


def _date_and_id_buckets(lines: DataFrame) -> list[Column]:
    """Return bucket expressions: the date, then progressively finer line id blocks. The id range sets the depth."""
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    shifts = range(0, max((max_id - min_id).bit_length(), 1), ID_BLOCK_BITS)
    return [
        F.col("tx_date"),
        *(F.shiftright("line_id", shift) for shift in reversed(shifts)),
    ]


def audit_sample(lines: DataFrame, points: int = 25) -> DataFrame:
    """Draw a deterministic monetary-unit sample of each company's lines, with probability proportional to size.

    Lines are ordered by date and id, and ``points`` sampling points are spaced evenly over the cumulative absolute
    amount. ``hits`` is the number of points that fall within a line's interval.
    """
    population = lines.where("amount != 0").selectExpr(
        "line_id",
        "company_id",
        "tx_date",
        "amount",
        f"cast(abs(amount) AS {_VOLUME_TYPE}) AS size",
    )

    def build_point_count_sql(cumulative_size: str) -> str:
        return (
            f"(({2 * points} * ({cumulative_size}) + size_total) DIV (2 * size_total))"
        )

    hits = F.expr(
        f"{build_point_count_sql('size_before + size')} - {build_point_count_sql('size_before')}"
    )
    sampled_lines = find_crossings(
        population,
        ["company_id"],
        ["tx_date", "line_id"],
        _date_and_id_buckets,
        ["size"],
        hits > 0,
    )
    return sampled_lines.select(
        "line_id",
        "company_id",
        "tx_date",
        "amount",
        hits.cast("int").alias("hits"),
        F.expr("size_before + size").try_cast(MONEY).alias("running_total"),
    )
