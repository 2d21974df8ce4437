"""Tests for shuffle row counts when only key sets are small enough to be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom import Analysis, Scope, Warehouse, tables
from ledgerloom.operators import contributors
from ledgerloom.plans import maintenance, results
from ledgerloom.queries import audits, explanations, reports
from ledgerloom.tables import KPI_KEY
from tests.support import (
    NOW,
    diff_results,
    make_df,
    make_highlight,
    make_line,
    month,
    make_monthly_lines,
    records,
    make_registered_anomaly,
    make_raw_report,
    make_kpi_key,
    values,
)


@pytest.fixture(autouse=True)
def no_table_is_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def measure_shuffle_row_counts(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""

    def collect_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_counts + [
            count
            for n in range(node.children().size())
            for count in collect_counts(node.children().apply(n))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def shuffles_into(monkeypatch):
    """Return a function that lists shuffle row counts for earlier writes whose path contains any given substring."""
    counts_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        counts_by_path[path] = measure_shuffle_row_counts(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda *parts: [
        count
        for path in counts_by_path
        if any(part in path for part in parts)
        for count in counts_by_path[path]
    ]


def test_large_ledger_is_partitioned_and_rewritten_without_shuffle(
    spark, data_with, shuffles_into
):
    lines = [
        make_line(n, month(n), company_id=f"company-{n % 3}", source_report_id=n)
        for n in range(1, 25)
    ]
    warehouse = Warehouse.over(
        spark,
        data_with(
            ledger_lines=lines, raw_reports=[make_raw_report(1), make_raw_report(13)]
        ),
    )
    warehouse.ledger_bytes = 1 << 26
    maintenance.import_seeds(warehouse)
    with warehouse.transaction() as tx:
        tx.delete(tables.LEDGER_LINES, spark.range(3).toDF("source_report_id"))
    assert shuffles_into("/tables/ledger_lines/", "/tables/raw_reports/") == []
    assert values(warehouse.read(tables.LEDGER_LINES), "amount") == list(range(3, 25))
    company_df = warehouse.lookup(
        tables.LEDGER_LINES, Scope.of_companies(spark, ["company-0"])
    )
    assert values(company_df, "amount") == list(range(3, 25, 3))


@pytest.fixture
def spike(data_with):
    """Seed one February anomaly made up of 40 ledger lines with distinct labels."""
    lines = [
        make_line(1),
        *(make_line(n, month(2), description=f"vendor {n}") for n in range(1, 41)),
    ]
    return data_with(
        ledger_lines=lines, anomaly_register=[make_registered_anomaly(1, 2)]
    )


def test_rebuild_shuffles_one_row_for_contributors_and_evidence(
    spark, spike, shuffles_into
):
    with Warehouse.over(spark, spike).transaction() as tx:
        results.rebuild_results(tx, Analysis(tx), NOW)
    assert shuffles_into("/causes-") == [1]
    for table in (tables.ANOMALY_CONTRIBUTORS, tables.ANOMALY_EVIDENCE):
        assert values(tx.read(table), "amount") == list(range(31, 41))


def test_skewed_month_is_preaggregated_without_changing_causes(
    spark, data_with, monkeypatch
):
    names = [None, "", *(f"vendor {n}" for n in range(30))]
    skewed_lines = [
        make_line(n * 37 % 101 - 30, month(2), description=names[n % 32])
        for n in range(100)
    ]
    overflow_lines = [
        make_line(9 * 10**15 * sign, month(2), customer_name=str(sign))
        for sign in (1, 1, -1, -1)
    ]
    regular_lines = [
        make_line(n, month(3), customer_name=names[n % 4]) for n in range(12)
    ]
    analysis = Analysis(
        Warehouse.over(
            spark, data_with(ledger_lines=skewed_lines + overflow_lines + regular_lines)
        )
    )
    monkeypatch.setattr(contributors, "BUSY_MONTH_LINES", 50)
    causes = analysis.causes_of(Scope.of(analysis.tagged, KPI_KEY))
    expected_df = contributors.select_leading_contributors(
        contributors.sum_by_label(analysis.tagged)
    )
    assert diff_results(records(causes.contributors), records(expected_df)) == []
    assert (
        diff_results(
            records(causes.evidence),
            records(contributors.select_largest_postings(analysis.tagged)),
        )
        == []
    )
    assert max(measure_shuffle_row_counts(causes.contributors)) > 30


def test_diff_contributors_shuffles_each_row_once(spark):
    def make_contributors_df(*pairs):
        rows = [
            make_kpi_key() | {"label": label, "amount": amount}
            for label, amount in pairs
        ]
        return make_df(spark, tables.ANOMALY_CONTRIBUTORS, rows)

    before_df = make_contributors_df(("a", 1), ("gone", 2))
    after_df = make_contributors_df(("a", 1), ("b", 3), (None, 4))
    written_df = make_contributors_df(("b", 3))
    register_df = make_df(
        spark,
        tables.ANOMALY_REGISTER,
        [make_registered_anomaly(1), make_registered_anomaly(2)],
    )
    changes_df = contributors.diff_contributors(
        register_df, before_df, after_df, written_df
    )
    assert sum(measure_shuffle_row_counts(changes_df)) == 2 + 2 + 3 + 1
    assert values(changes_df, "anomaly_id", "amount", "old_amount", "is_written") == [
        (anomaly_id, *row)
        for anomaly_id in (1, 2)
        for row in [(1, 1, False), (3, None, True), (4, None, False)]
    ]


def test_backfill_shuffles_one_row_per_anomaly(spark, spike, shuffles_into):
    warehouse = Warehouse.over(spark, spike)
    warehouse.ledger_bytes = 1 << 26
    stored_df = maintenance.refresh_contributors(
        warehouse, Analysis(warehouse), only_missing=True
    )
    assert shuffles_into("/tables/anomaly_contributors/") == [1]
    assert values(stored_df, "amount") == list(range(31, 41))


def test_anomalies_without_contributors_are_computed_once(
    spark, data_with, shuffles_into
):
    seed_tables = {
        "ledger_lines": make_monthly_lines([1, 2]),
        "anomaly_register": [make_registered_anomaly(n, n) for n in range(1, 31)],
        "anomaly_contributors": [make_kpi_key(1) | {"label": "earlier"}],
    }
    warehouse = Warehouse.over(spark, data_with(**seed_tables))
    maintenance.refresh_contributors(warehouse, Analysis(warehouse), only_missing=True)
    assert 30 not in shuffles_into("/scope-", "/tables/anomaly_contributors/")
    assert values(
        results.find_anomalies_without_contributors(warehouse), "anomaly_id"
    ) == list(range(3, 31))


def test_details_do_not_shuffle_individual_lines_or_labels(spark, spike):
    details_df = reports.anomaly_details(spark, spike)
    assert max(measure_shuffle_row_counts(details_df)) == 1
    (row,) = details_df.collect()
    for entries in (row.contributors, row.evidence_sample):
        assert [entry.amount for entry in entries] == list(range(40, 30, -1))


def test_payloads_do_not_shuffle_individual_lines_or_labels(spark, spike):
    payloads_df = explanations.anomaly_payload(spark, spike)
    assert measure_shuffle_row_counts(payloads_df) == [1, 1]
    (row,) = payloads_df.collect()
    assert [entry.amount for entry in row.contributors] == list(range(40, 30, -1))
    assert [entry.description for entry in row.evidence_sample] == [
        f"vendor {n}" for n in range(40, 35, -1)
    ]


def test_anomaly_causes_are_computed_once_for_all_prompts(spark, spike, shuffles_into):
    prompts = dict(values(explanations.prompt_table(spark, spike), "kind", "prompt"))
    assert (
        max(shuffles_into("/tables/prompts/")) == 1
        and len(shuffles_into("/scope-")) == 1
    )
    assert len(prompts) == 3 and "vendor 31" in prompts["highlight"]
    assert (
        "vendor 38" in prompts["executive"] and "vendor 37" not in prompts["executive"]
    )


def test_anomalies_are_checked_for_highlights_and_queued_in_one_shuffle(
    spark, data_with, shuffles_into
):
    highlights = [
        make_highlight(2, "tr", "Metin"),
        make_highlight(2, "en", "Text"),
        make_highlight(20, "en", "Text"),
    ]
    data_dir = data_with(
        ledger_lines=make_monthly_lines(3**n for n in range(9)),
        anomaly_highlights=highlights,
    )
    queued_df = explanations.generate_highlights(spark, data_dir)
    kpi_count, anomaly_count = 9, 8
    assert sum(
        shuffles_into("/highlight-queue-")
    ) == 2 * kpi_count + anomaly_count + len(highlights)
    assert values(queued_df, "month") == [month(n) for n in range(3, 10)]


def test_detections_are_matched_and_assigned_ids_in_one_shuffle(
    spark, data_with, shuffles_into
):
    existing_rows = [
        make_registered_anomaly(1, 1, "muted"),
        make_registered_anomaly(2, 1, "confirmed"),
        make_registered_anomaly(3, 40),
    ]
    detected_df = make_df(
        spark,
        tables.ANOMALIES,
        [make_kpi_key(n) | {"detection_reason": "yoy"} for n in range(1, 21)],
    )
    with Warehouse.over(
        spark, data_with(anomaly_register=existing_rows)
    ).transaction() as tx:
        results.register_anomalies(tx, detected_df, NOW)
    assert shuffles_into("/anomaly_register-") == [20 + len(existing_rows)]
    matched_row, *new_rows = values(
        tx.written(tables.ANOMALY_REGISTER), "month", "anomaly_id", "status"
    )
    assert matched_row == (month(1), 2, "confirmed")
    assert (
        len(
            {
                anomaly_id
                for _, anomaly_id, status in new_rows
                if anomaly_id > 3 and status == "open"
            }
        )
        == 19
    )


def test_report_join_shuffles_only_late_posting_candidates(spark, data_with):
    on_time_lines = [
        make_line(100),
        *(make_line(1, month(2), source_report_id=2) for _ in range(99)),
    ]
    other_lines = [
        make_line(900, source_report_id=2),
        make_line(1, month(2), source_report_id=None),
    ]
    data_dir = data_with(
        ledger_lines=on_time_lines + other_lines,
        raw_reports=[make_raw_report(1), make_raw_report(2)],
    )
    impact_df = audits.late_posting_impact(spark, data_dir)
    assert max(measure_shuffle_row_counts(impact_df)) < 10
    assert values(impact_df, "month", "change", "value_before", "value_after") == [
        (month(2), "appeared", 100, 100)
    ]
