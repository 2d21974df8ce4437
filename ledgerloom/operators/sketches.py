"""Approximate aggregations using mergeable sketches, where an exact result would shuffle the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, cents
from ledgerloom.functions.text import counterparty, counterparty_label
from ledgerloom.tables import SERIES_KEY

HLL_BITS = 14
"""HyperLogLog precision. Gives a standard error of 0.8% with at most 8 kB per sketch."""

KLL_SIZE = 2048
"""KLL sketch size. Gives a rank error of about 0.15%; results are exact for groups of up to this many lines."""

MERGE_GROUPS = 256


def counterparty_sketches(tagged_lines: DataFrame) -> DataFrame:
    """Compute the ``line_count`` and a HyperLogLog ``sketch`` of (company, label) pairs per metric and month."""
    hashed = tagged_lines.withColumn(
        "identity", F.xxhash64("company_id", counterparty_label())
    )
    return hashed.groupBy("metric_name", "month").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("identity", HLL_BITS).alias("sketch"),
    )


def estimate_distinct_counterparties(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct counterparties per metric for each month, year and ``all``."""
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("metric_name", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("counterparties"),
        )
    )


def amount_quantiles(tagged_lines: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of absolute posting amounts per company and metric.

    The KLL sketch stores integer cents, so each estimate is the absolute amount of an actual posting.
    """
    with_abs_cents = tagged_lines.withColumn("size", F.abs(cents("amount")))
    sketches = with_abs_cents.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("line_count"),
        F.kll_sketch_agg_bigint("size", KLL_SIZE).alias("sketch"),
        F.max(F.abs("amount")).alias("max_amount"),
    )
    quantile_exprs = [
        f"cast(kll_sketch_get_quantile_bigint(sketch, {percent / 100}d) * 0.01 AS {MONEY}) AS p{percent}"
        for percent in (50, 90, 99)
    ]
    return sketches.selectExpr(*SERIES_KEY, "line_count", *quantile_exprs, "max_amount")


def find_frequent_counterparties(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find counterparties that appear on at least ``1 / one_in`` of labelled lines, using a frequent-items sketch.

    Every label that meets the threshold is reported, and none below half of it. The count error is also at most half
    the threshold. The ledger is scanned once and raw labels are never shuffled: each task builds one sketch, and the
    sketches are merged in two stages.
    """
    max_tracked = 16 * one_in
    partial_sketches = (
        lines.select(counterparty().alias("label"))
        .dropna()
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(label, {max_tracked}) AS sketch"),
        )
    )
    # Group by a constant to exclude empty partitions from the merge, which cannot handle empty sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("labelled_lines"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "labelled_lines"
        )
        .where(f"count * {one_in} >= 0.75 * labelled_lines")
        .selectExpr("item AS label", "count AS line_estimate", "labelled_lines")
    )
