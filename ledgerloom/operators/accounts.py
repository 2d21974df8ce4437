"""Account-level ledger reports: accounts not mapped to any KPI, and rollups over the account hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.catalog import Catalog
from ledgerloom.functions.money import MONEY, ratio, total
from ledgerloom.operators.skew import prepare_for_skew_join
from ledgerloom.tables import MONTH_KEY


def find_unmapped_accounts(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return accounts with lines not mapped to any metric, and their share of the company's total absolute amount."""
    is_unmapped = F.coalesce(*catalog.tags, F.lit(None)).isNull()
    unmapped_accounts = (
        lines.where(is_unmapped)
        .groupBy("company_id", "account_code", "account_name")
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("amount_total"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum(F.abs("amount")).alias("volume"),
        )
    )
    ledger_volumes = lines.groupBy("company_id").agg(
        F.sum(F.abs("amount")).alias("ledger_volume")
    )
    return (
        unmapped_accounts.join(prepare_for_skew_join(ledger_volumes), "company_id")
        .withColumn("share_of_ledger", ratio("volume", "ledger_volume"))
        .drop("volume", "ledger_volume")
    )


def roll_up_accounts(lines: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date totals at each hierarchy level: account 2.6.1 rolls up to 2, 2.6 and 2.6.1."""
    leaves = lines.groupBy(*MONTH_KEY, "account_code").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    nodes = (
        leaves.selectExpr(
            "*", "explode(sequence(1, size(split(account_code, '[.]')))) AS depth"
        )
        .selectExpr("*", "substring_index(account_code, '.', depth) AS node")
        .groupBy(*MONTH_KEY, "node", "depth")
        .agg(F.sum("lines").alias("line_count"), total("amount").alias("amount"))
    )
    ytd_window = Window.partitionBy("company_id", "node", F.year("month")).orderBy(
        "month"
    )
    return nodes.withColumn(
        "year_to_date", F.sum("amount").over(ytd_window).try_cast(MONEY)
    )
