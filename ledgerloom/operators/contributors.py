"""Root cause analysis: attribute a KPI to its counterparties and postings.

Every step over ledger lines or labels is an aggregation or a top-k, both of which Spark partially evaluates before the
shuffle. This keeps even the largest company-month from being processed by a single task. Most months have too few
lines to benefit from map-side reduction, so ``find_root_causes`` shuffles them once and reuses that for all steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import (
    MONEY,
    decimal_literal,
    to_money_or_zero,
    ratio,
    total,
)
from ledgerloom.functions.text import counterparty_label
from ledgerloom.operators.lookups import lookup_within_partitions
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.operators.scope import Scope
from ledgerloom.tables import (
    ANOMALY_CONTRIBUTORS,
    KPI_KEY,
    MONTH_KEY,
    POSTING_COLUMNS,
    SERIES_KEY,
)

EVIDENCE_LIMIT = 10

BUSY_MONTH_LINES = 2000
"""Line count above which a company-month is treated as skewed and pre-aggregated in parallel before grouping by KPI."""


@dataclass(frozen=True)
class ContributorRule:
    """Keep the largest labels until their cumulative share of a KPI reaches ``coverage``, up to ``top_n`` labels."""

    top_n: int = 10
    coverage: float = 0.8

    def __post_init__(self) -> None:
        if self.top_n < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "top_n must be at least 1, and coverage above 0 and at most 1"
            )


class RootCauses(NamedTuple):
    """The results of ``select_leading_contributors`` and ``select_largest_postings`` for the same KPIs."""

    contributors: DataFrame
    evidence: DataFrame | None


def sum_by_label(tagged_lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Aggregate the signed ``amount`` and ``line_count`` by KPI and counterparty label.

    For pre-aggregated input, ``weight`` names the column that holds each row's line count.
    """
    return tagged_lines.groupBy(*KPI_KEY, counterparty_label().alias("label")).agg(
        total("amount").alias("amount"),
        (F.sum(weight) if weight else F.count("*")).alias("line_count"),
    )


def _top_labels(totals: DataFrame, rule: ContributorRule) -> DataFrame:
    return rank_within_groups(
        totals,
        "contributor_rank",
        KPI_KEY,
        [F.abs("amount").desc(), "label"],
        2 * rule.top_n,
    )


def candidates(
    totals: DataFrame, rule: ContributorRule = ContributorRule()
) -> DataFrame:
    """Return each KPI's ``2 * top_n`` largest labels, their shares within that set, and whether the rule keeps them."""
    top_labels = _top_labels(totals, rule)
    rank_window = Window.partitionBy(*KPI_KEY).orderBy("contributor_rank")
    abs_amount = F.abs("amount")
    with_totals = top_labels.withColumns(
        {
            "pool": F.sum(abs_amount).over(
                rank_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "covered": F.sum(abs_amount).over(
                rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    needed_for_coverage = F.col("covered") - abs_amount < F.col(
        "pool"
    ) * decimal_literal(rule.coverage)
    return with_totals.withColumns(
        {
            "share_of_total": ratio(abs_amount, "pool"),
            "cumulative_share": ratio("covered", "pool"),
            "kept": (F.col("contributor_rank") <= rule.top_n) & needed_for_coverage,
        }
    ).drop("pool", "covered")


def select_leading_contributors(
    totals: DataFrame, rule: ContributorRule = ContributorRule()
) -> DataFrame:
    """Return each KPI's top labels, up to and including the one that reaches the coverage threshold.

    A KPI whose labels all net to 0 has no contributors.
    """
    return (
        candidates(totals, rule).where("kept").selectExpr(*ANOMALY_CONTRIBUTORS.columns)
    )


def select_largest_postings(
    tagged_lines: DataFrame,
    limit: int = EVIDENCE_LIMIT,
    columns: Sequence[str] = tuple(POSTING_COLUMNS),
) -> DataFrame:
    """Return each KPI's largest lines by absolute amount, ranked in ``evidence_rank``. Amounts are not netted."""
    postings = tagged_lines.selectExpr(*KPI_KEY, "line_id", *columns)
    top_postings = rank_within_groups(
        postings, "evidence_rank", KPI_KEY, [F.abs("amount").desc(), "line_id"], limit
    )
    return top_postings.selectExpr(*KPI_KEY, "evidence_rank", "line_id", *columns)


def _split_skewed_months(
    lines: DataFrame, kpis: Scope
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``lines`` into skewed months (``None`` if none can affect ``kpis``) and the rest. No month is in both."""
    hashed = lines.withColumn("month_hash", F.xxhash64(*MONTH_KEY))
    line_counts = (
        (kpis.prune(hashed, MONTH_KEY) if kpis.is_small else hashed)
        .groupBy("month_hash")
        .count()
    )
    skewed_months = Scope.of(
        line_counts.where(F.col("count") > BUSY_MONTH_LINES), ["month_hash"]
    )
    return skewed_months.split(hashed) if skewed_months.size else (None, lines)


def find_root_causes(
    lines: DataFrame,
    tag_lines: Callable[[DataFrame], DataFrame],
    kpis: Scope,
    rule: ContributorRule = ContributorRule(),
    evidence_limit: int | None = None,
    columns: Sequence[str] = tuple(POSTING_COLUMNS),
) -> RootCauses:
    """Find the top contributors and postings for ``kpis``, using ``tag_lines`` to assign metrics to ``lines``.

    The results may include other KPIs, which ``kpis.settle`` filters out.

    Lines from non-skewed months are collected into one array per KPI. Skewed months contribute only their top label
    totals and postings, so array size stays bounded as the ledger grows. Both results are partitioned by KPI, and a
    query that reads both shuffles the arrays once. Evidence, with the given ``columns``, is returned only if
    ``evidence_limit`` is set.
    """
    skewed_lines, regular_lines = _split_skewed_months(lines, kpis)
    include_evidence = evidence_limit is not None
    rows = kpis.prune(tag_lines(regular_lines)).withColumns(
        {"line_count": F.lit(1), "is_posting": F.lit(True)}
    )
    if skewed_lines is not None:
        tagged_lines = kpis.prune(tag_lines(skewed_lines))
        top_labels = _top_labels(sum_by_label(tagged_lines), rule).withColumnRenamed(
            "label", "customer_name"
        )
        rows = rows.unionByName(top_labels, allowMissingColumns=True)
        if include_evidence:
            top_postings = select_largest_postings(
                tagged_lines, evidence_limit, columns
            ).withColumn("is_posting", F.lit(True))
            rows = rows.unionByName(top_postings, allowMissingColumns=True)

    struct_columns = ["customer_name", "description", "amount", "line_count"]
    if include_evidence:
        struct_columns += [
            name
            for name in ("is_posting", "line_id", *columns)
            if name not in struct_columns
        ]
    grouped = rows.groupBy(*KPI_KEY).agg(
        F.collect_list(F.struct(*struct_columns)).alias("bundle")
    )
    exploded = grouped.select(*KPI_KEY, F.inline("bundle"))
    return RootCauses(
        select_leading_contributors(
            sum_by_label(exploded.where("line_count IS NOT NULL"), "line_count"), rule
        ),
        (
            select_largest_postings(
                exploded.where("is_posting"), evidence_limit, columns
            )
            if include_evidence
            else None
        ),
    )


def find_top_movers(
    tagged_lines: DataFrame, anomalies: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the labels whose amounts changed most between each anomaly and the previous KPI in its series.

    Lost and new counterparties are included, with an amount of 0 for the month in which they are absent.
    """
    comparison_months = anomalies.selectExpr(
        *SERIES_KEY,
        "month AS target",
        "curr_value - prev_value AS change",
        "explode(array(month, prev_month)) AS month",
    )
    is_current = F.col("source") == F.col("month")
    deltas = (
        sum_by_label(Scope(comparison_months.select(*KPI_KEY)).prune(tagged_lines))
        .join(comparison_months, KPI_KEY)
        .withColumnRenamed("month", "source")
        .withColumnRenamed("target", "month")
        .groupBy(*KPI_KEY, "change", "label")
        .agg(
            to_money_or_zero(F.max(F.when(~is_current, F.col("amount")))).alias(
                "prev_amount"
            ),
            to_money_or_zero(F.max(F.when(is_current, F.col("amount")))).alias(
                "curr_amount"
            ),
        )
        .withColumn("delta", F.expr("curr_amount - prev_amount").try_cast(MONEY))
        .where("delta != 0")
    )
    return rank_within_groups(
        deltas, "driver_rank", KPI_KEY, [F.abs("delta").desc(), "label"], limit
    ).select(
        *KPI_KEY,
        "label",
        "driver_rank",
        "prev_amount",
        "curr_amount",
        "delta",
        ratio("delta", "change").alias("share_of_change"),
    )


def with_top_label(anomalies: DataFrame, contributors: DataFrame) -> DataFrame:
    """Add each anomaly's contributor count (``contributors``) and its largest contributor's label (``top_label``)."""
    contributor_summary = contributors.groupBy(*KPI_KEY).agg(
        F.count("*").alias("contributors"),
        F.min_by("label", "contributor_rank").alias("top_label"),
    )
    return anomalies.join(contributor_summary, KPI_KEY, "left").fillna(
        0, "contributors"
    )


def diff_contributors(
    anomalies: DataFrame, before: DataFrame, after: DataFrame, written: DataFrame
) -> DataFrame:
    """Return the contributors ``after`` a write, with ``anomaly_id``, ``is_written`` and pre-write ``old_amount``."""
    key = ANOMALY_CONTRIBUTORS.key
    old_amounts = before.selectExpr(*key, "amount AS earlier")
    written_flags = written.selectExpr(*key, "true AS mark")
    lookup_rows = old_amounts.unionByName(written_flags, allowMissingColumns=True)
    diff = lookup_within_partitions(
        after,
        lookup_rows,
        key,
        KPI_KEY,
        old_amount=F.max("earlier"),
        is_written=F.max("mark"),
    )
    return diff.join(anomalies.select("anomaly_id", *KPI_KEY), KPI_KEY).fillna(
        False, "is_written"
    )
