from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import customers, running_totals, sketches
from ledgerloom.operators.components import connected_components
from ledgerloom.queries import counterparties
from ledgerloom.queries.plain_sql import SqlFiles
from ledgerloom.tables import LEDGER_LINES
from tests.support import (
    catalog_rows,
    diff_against_sql,
    make_df,
    make_line,
    money,
    records,
    values,
)


def groups(spark, names):
    clusters_df = customers.cluster_customer_names(
        make_df(
            spark, LEDGER_LINES, [make_line(1, customer_name=name) for name in names]
        )
    )
    return dict(values(clusters_df, "customer_name", "group_name"))


def test_name_variants_are_clustered_under_most_frequent_spelling(spark):
    name_variants = [
        "Çağrı Tekstil",
        "CAGRI TEKSTIL.",
        "Cagri Tekstl",
        "Kagri Tekstl",
        "Kagri Tekstl",
    ]
    unmatched_names = [
        "Cagri Teksitl x",
        "Abcdefg",
        "Abcdefh",
        "Abcdefgh",
        "---",
        "???",
        " ",
    ]
    assert groups(spark, [*name_variants, *unmatched_names, "", None]) == dict.fromkeys(
        name_variants, "Kagri Tekstl"
    ) | dict(zip(unmatched_names, unmatched_names))


def test_long_names_are_compared_without_truncation(spark):
    prefix = "ab" * 1500
    assert set(
        groups(spark, [prefix + "c", prefix + "d", prefix + "xyz"]).values()
    ) == {prefix + "c", prefix + "xyz"}


def test_clustering_many_similar_names_matches_all_pairs_sql(spark, data_with):
    rng = random.Random(11)
    names = ["".join(rng.choices("abc", k=rng.randint(7, 9))) for _ in range(1500)]
    lines = [
        make_line(rng.randint(-5, 5), customer_name=name, company_id=rng.choice("xy"))
        for name in names
    ]
    data_dir = data_with(ledger_lines=lines)
    assert (
        diff_against_sql(
            counterparties.customer_name_groups(spark, data_dir),
            SqlFiles(),
            "customer_name_groups",
            data_dir,
        )
        == []
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain_edges_df = spark.range(300).selectExpr("id AS left", "id + 1 AS right")
    star_edges_df = spark.range(1001, 6000).selectExpr("1000L AS left", "id AS right")
    component_sizes_df = (
        connected_components(chain_edges_df.union(star_edges_df))
        .groupBy("component")
        .count()
    )
    assert values(component_sizes_df, "count") == [301, 5000]


@pytest.mark.parametrize("window_rows", [0, 1, 1000])
def test_customer_concentration_handles_tied_amounts(
    spark, data_with, monkeypatch, window_rows
):
    monkeypatch.setattr(running_totals, "MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(13)
    amounts_by_company = {
        "equal": [10] * 50,
        "exact": [80, 20],
        "one": [5, 0, -3],
        "mixed": [rng.randint(1, 40) for _ in range(900)],
    }
    lines = [
        make_line(
            amount, account_code="1.1", company_id=company_id, customer_name=f"c{i}"
        )
        for company_id, amounts in amounts_by_company.items()
        for i, amount in enumerate(amounts)
    ]
    data_dir = data_with(ledger_lines=lines, metric_catalog=catalog_rows())
    concentration_df = counterparties.customer_concentration(spark, data_dir)
    assert (
        diff_against_sql(
            concentration_df, SqlFiles(), "customer_concentration", data_dir
        )
        == []
    )
    assert values(concentration_df, "company_id", "customers_for_80")[:2] == [
        ("equal", 40),
        ("exact", 1),
    ]


@pytest.fixture(scope="module")
def many_lines(spark):
    """Build tagged lines whose label and amount cardinality far exceeds sketch capacity, with a few heavy hitters."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "string(id % 2) AS company_id",
        "add_months(DATE '2022-11-01', int(id % 3)) AS month",
        "'marketing' AS metric_name",
        "if(id % 10 = 0, '', string(bigint(exp(pmod(xxhash64(id), 1400000) / 1e5)))) AS customer_name",
        "string(NULL) AS description",
        "cast(pmod(xxhash64(id, 1), 1000000) / 100 - 2000 AS decimal(18,2)) AS amount",
    )


def test_approx_distinct_counts_are_within_tolerance_and_merge_across_months(
    many_lines,
):
    counterparties_by_period = defaultdict(set)
    for row in records(many_lines):
        for period in (f"{row['month']:%Y-%m}", f"{row['month']:%Y}", "all"):
            counterparties_by_period[period].add(
                (row["company_id"], row["customer_name"])
            )
    estimates_df = sketches.estimate_distinct_counterparties(
        sketches.counterparty_sketches(many_lines)
    )
    exact_counts = {
        period: len(pairs) for period, pairs in counterparties_by_period.items()
    }
    assert dict(values(estimates_df, "period", "counterparties")) == pytest.approx(
        exact_counts, rel=0.05
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(many_lines):
    for row in records(sketches.amount_quantiles(many_lines)):
        company_lines_df = many_lines.where(F.col("company_id") == row["company_id"])
        abs_amounts = values(
            company_lines_df.select(F.abs("amount").alias("size")), "size"
        )
        assert (row["line_count"], row["max_amount"]) == (
            len(abs_amounts),
            abs_amounts[-1],
        )
        for percentile in (50, 90, 99):
            lower_rank = bisect_left(abs_amounts, row[f"p{percentile}"])
            upper_rank = bisect_right(abs_amounts, row[f"p{percentile}"])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(abs_amounts) - 0.005
                <= percentile / 100
                <= upper_rank / len(abs_amounts) + 0.005
            )


def test_quantiles_preserve_decimal_precision(spark):
    max_amount = money("9999999999999999.99")
    tagged_df = make_df(spark, LEDGER_LINES, [make_line(-max_amount)]).withColumn(
        "metric_name", F.lit("marketing")
    )
    assert values(sketches.amount_quantiles(tagged_df), "p50", "p99") == [
        (max_amount, max_amount)
    ]


def test_frequent_counterparty_estimates_are_within_error_bounds(many_lines):
    exact_counts = Counter(name for name in values(many_lines, "customer_name") if name)
    line_count = sum(exact_counts.values())
    heavy_hitters = records(sketches.find_frequent_counterparties(many_lines))
    assert {row["label"] for row in heavy_hitters} >= {
        label for label, count in exact_counts.items() if count >= line_count / 1000
    }
    for row in heavy_hitters:
        assert row["labelled_lines"] == line_count
        assert (
            exact_counts[row["label"]]
            >= line_count / 2000
            >= abs(row["line_estimate"] - exact_counts[row["label"]])
        )
    assert sketches.find_frequent_counterparties(
        many_lines.where("customer_name = ''")
    ).isEmpty()
