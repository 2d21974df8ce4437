"""Tests for scopes with too many keys to broadcast directly."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom import Analysis, Scope, Warehouse
from ledgerloom.operators import merges, scope
from ledgerloom.operators.distortions import ledger_as_of
from ledgerloom.tables import LEDGER_LINES, RAW_REPORTS
from tests.support import (
    diff_results,
    make_df,
    make_line,
    make_timestamp,
    records,
    make_raw_report,
    values,
)


@pytest.fixture(autouse=True)
def few_keys_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def shuffles_of(capsys):
    def count_shuffles(df):
        df.explain("formatted")
        return len(
            re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE)
        )

    return count_shuffles


def test_large_scope_prunes_most_unmatched_rows_without_shuffle(spark, shuffles_of):
    df = spark.range(4000).selectExpr(
        "concat('company-', id % 7) AS company_id", "id AS number"
    )
    large_scope = Scope(
        df.where("number % 10 = 0").selectExpr("company_id", "int(number) AS number")
    )
    pruned_df = large_scope.prune(df)
    expected = list(range(0, 4000, 10))
    assert shuffles_of(pruned_df) == 0 and pruned_df.count() < 600
    assert (
        sorted(values(large_scope.settle(pruned_df), "number"))
        == sorted(values(large_scope.keep(df), "number"))
        == expected
    )


def test_overloaded_bloom_filter_has_bounded_size_and_no_false_negatives(spark):
    df = spark.range(9000)
    large_scope = Scope(df.where("id % 3 = 0"))
    assert (
        large_scope.bloom_filter(["id"]).words.count()
        <= 20 * scope.WORDS_PER_BROADCAST_KEY
    )
    assert sorted(values(large_scope.keep(df), "id")) == list(range(0, 9000, 3))


@pytest.mark.parametrize(("spacing", "is_shuffled"), [(1, False), (10**12, True)])
def test_ledger_as_of_is_exact_and_avoids_shuffle_when_bitmap_fits(
    spark, shuffles_of, spacing, is_shuffled
):
    numbers = range(-150, 150)
    report_rows = [
        make_raw_report(1, ingested_at=make_timestamp(1 + n % 3))
        | {"report_id": n * spacing}
        for n in numbers
    ]
    reports = make_df(spark, RAW_REPORTS, report_rows)
    orphan_lines = [
        make_line(999, source_report_id=report_id) for report_id in (None, 150)
    ]
    lines = make_df(
        spark,
        LEDGER_LINES,
        [make_line(n, source_report_id=n * spacing) for n in numbers] + orphan_lines,
    )
    snapshot_df = ledger_as_of(lines, reports, make_timestamp(3))
    assert bool(shuffles_of(snapshot_df)) == is_shuffled
    assert sorted(values(snapshot_df, "amount")) == [n for n in numbers if n % 3 < 2]


def test_anomaly_details_match_with_and_without_bloom_filter(
    spark, small_data, monkeypatch
):
    filtered_rows = records(Analysis(Warehouse.over(spark, small_data)).details)
    monkeypatch.undo()
    assert (
        filtered_rows
        and diff_results(
            filtered_rows, records(Analysis(Warehouse.over(spark, small_data)).details)
        )
        == []
    )


def test_large_delete_keeps_most_remaining_rows_in_their_partition(spark):
    existing_df = spark.range(4000, numPartitions=4).selectExpr(
        "id", "nullif(id, 20) AS key"
    )
    delete_scope = Scope(existing_df.where("id % 10 = 0").select("key"))
    remaining_rows = (
        merges.delete_rows(existing_df, delete_scope, where=F.col("id") != 30)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in remaining_rows) == [
        n for n in range(4000) if n % 10 or n in (20, 30)
    ]
    assert sum(row.task != row.id // 1000 for row in remaining_rows) < 200
