"""Tests for listings and audits on small, hand-verifiable ledgers, covering ties, limits and nulls."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerloom import tables
from ledgerloom.operators.triage import find_without_children, list_recently_registered
from ledgerloom.queries import (
    anomalies,
    audits,
    counterparties,
    explanations,
    ingestion,
    reports,
)
from tests.support import (
    company,
    make_delivery,
    make_df,
    make_highlight,
    make_item,
    make_line,
    make_timestamp,
    month,
    make_monthly_lines,
    make_payload,
    make_registered_anomaly,
    make_raw_report,
    make_view_request,
    make_kpi_key,
    values,
    write_tables,
)


def rows(df, *excluded_columns):
    return values(df, *df.drop(*excluded_columns).columns)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Write seed tables for three companies.

    Acme doubles two metrics in February and increases marketing again in May. Beta triples one metric.
    Idle has no ledger lines.
    """
    may_lines = [
        make_line(amount, month(5), description=name)
        for name, amount in zip("abcd", (75, 75, 75, 75))
    ]
    lines = [
        *make_monthly_lines([100, 200]),
        *make_monthly_lines([10, 20], account_name="Software"),
        make_line(5, date(2022, 3, 9), "Other"),
        *may_lines,
        *make_monthly_lines([1, 3], company_id="beta"),
    ]
    view_requests = [
        make_view_request(1, "2022-02-17"),
        make_view_request(2, "2022-02"),
        make_view_request(3, "2022-03"),
        make_view_request(4, "2022-02", "beta"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("books"),
        companies=[company(), company("idle", "Idle")],
        ledger_lines=lines,
        anomaly_highlights=[make_highlight(5, "de", "erklärt")],
        anomaly_register=[make_registered_anomaly(1, 2, "muted")],
        view_requests=view_requests,
    )


def test_month_completeness(spark, books):
    assert rows(
        audits.month_completeness(spark, books).where("company_id = 'acme'"),
        "company_id",
    ) == [
        (month(1), 2, 0, 0, True),
        (month(2), 2, 2, 2, True),
        (month(3), 0, 0, 0, False),
        (month(4), 0, 0, 0, False),
        (month(5), 1, 1, 4, True),
    ]


def test_transaction_date_range(spark, books):
    assert rows(audits.transaction_date_range(spark, books)) == [
        ("acme", month(1), month(5), 9),
        ("idle", None, None, 0),
    ]


def test_company_lookup(spark, books):
    assert rows(reports.company_lookup(spark, books)) == [
        ("acme", 3, "Acme", None, True),
        ("beta", 1, None, None, False),
    ]


def test_missing_highlights_are_ranked_within_selected_companies(spark, books):
    def list_missing(**options):
        missing_df = explanations.missing_highlights(spark, books, limit=2, **options)
        return values(missing_df, "list_rank", "company_id", "curr_value")

    assert list_missing() == [(1, "beta", 3), (2, "acme", 200)]
    assert list_missing(company_ids=["acme"]) == [(1, "acme", 200), (2, "acme", 20)]


def test_explanation_backlog(spark, books):
    assert rows(explanations.explanation_backlog(spark, books, limit=1)) == [
        ("acme", month(2), "marketing", 1, 100, 2),
        ("beta", month(2), "marketing", 1, 200, 1),
    ]


def test_inbox_and_evidence_filter_by_company_ids(spark, books):
    assert values(
        anomalies.anomalies_for_company(spark, books, company_ids=["beta"]),
        "curr_value",
    ) == [3]
    assert values(
        counterparties.evidence_transactions(
            spark, books, company_ids=["beta", "beta"]
        ),
        "amount",
    ) == [3]


def test_company_review_lists(spark, books):
    review_df = anomalies.company_review_lists(
        spark, books, inbox_limit=1, unexplained_limit=1
    )
    review_df = review_df.selectExpr(
        "curr_value", "inbox_rank", "unexplained_rank", "status", "evidence.amount"
    )
    assert rows(review_df) == [
        (3, 1, 1, "open", [3]),
        (200, None, 1, "muted", [200]),
        (300, 1, None, "open", [75] * 4),
    ]


def test_anomaly_transactions(spark, books):
    assert values(counterparties.anomaly_transactions(spark, books), "amount") == [
        3,
        20,
        75,
        75,
        75,
        75,
        200,
    ]


def test_digest_lists_top_three_contributors(spark, books):
    digest_df = reports.executive_digest(spark, books).where("company_id = 'acme'")
    assert values(
        digest_df, "month", "severity_rank", "change_text", "top_contributors"
    ) == [
        (month(2), 1, "%100.0", ["Unknown: 200 TL"]),
        (month(2), 2, "%100.0", ["Unknown: 20 TL"]),
        (month(5), 1, "%50.0", ["a: 75 TL", "b: 75 TL", "c: 75 TL"]),
    ]


def test_anomalies_without_contributors_are_listed_newest_first(spark):
    register_rows = [
        make_registered_anomaly(n, n, created_at=make_timestamp(day))
        for n, day in enumerate([1, 5, 5, 9, 5], 1)
    ]
    contributors_df = make_df(spark, tables.ANOMALY_CONTRIBUTORS, [make_kpi_key(4)])
    recent_df = list_recently_registered(
        find_without_children(
            make_df(spark, tables.ANOMALY_REGISTER, register_rows), contributors_df
        ),
        limit=2,
    )
    assert values(recent_df, "list_rank", "anomaly_id") == [(1, 2), (2, 3)]


def test_peer_comparison_uses_triggering_signal(spark, data_with):
    histories = {
        "acme": [10, 300, 250],
        "flagged": [10, 10, 90],
        "mild": [10, 10, 11],
        "down": [10, 10, 9],
    }
    histories["solo"] = [1, 1, 9]
    data_dir = data_with(
        companies=[
            company(name, business_model=None if name == "solo" else "Retail")
            for name in histories
        ],
        ledger_lines=[
            row
            for name, history in histories.items()
            for row in make_monthly_lines(history, company_id=name)
        ],
    )
    march_df = anomalies.anomaly_peer_context(spark, data_dir).where(
        "month = '2022-03-01'"
    )
    assert values(
        march_df,
        "company_id",
        "signal",
        "is_rise",
        "peers",
        "peers_alike",
        "peers_flagged",
    ) == [
        ("acme", "rolling", True, 3, 2, 1),
        ("flagged", "rolling", True, 3, 2, 1),
        ("solo", "rolling", True, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    """Write seed tables with four reports and two restatements.

    Reports 1 and 2 cover January. Report 3 covers February and includes a late posting. Report 4 has no lines.
    """
    lines = [
        *(make_line(amount, source_report_id=1) for amount in (50, 50, 7)),
        make_line(50, source_report_id=2),
        make_line(7, description="", source_report_id=2),
        make_line(400, month(2), source_report_id=3),
        make_line(236, source_report_id=3),
    ]
    raw_reports = [
        make_raw_report(1, status="processed"),
        make_raw_report(2, period_start=month(1), period_end=date(2022, 1, 10)),
        make_raw_report(
            3, status="processed", period_start=month(2), ingested_at=make_timestamp(5)
        ),
        make_raw_report(
            4,
            status="processed",
            period_start=date(2022, 3, 28),
            ingested_at=make_timestamp(9),
        ),
    ]
    restatements = [
        make_delivery(
            1,
            make_payload(make_item(60, "2022-01-01"), make_item(3, accountCode="1.1")),
            force_refresh=True,
        ),
        make_delivery(
            2,
            make_payload(make_item("?")),
            3,
            period_start=month(2),
            force_refresh=True,
        ),
    ]
    data_dir = tmp_path_factory.mktemp("loads")
    return write_tables(
        data_dir,
        ledger_lines=lines,
        raw_reports=raw_reports,
        report_deliveries=restatements,
    )


def test_reports_normalized(spark, loads):
    assert rows(audits.reports_normalized(spark, loads), "company_id", "status") == [
        (1, True, 3, 107, 0, False),
        (2, True, 2, 57, 0, True),
        (3, True, 2, 636, 1, False),
        (4, False, 0, 0, 0, False),
    ]


def test_overlapping_reports(spark, loads):
    assert rows(audits.overlapping_reports(spark, loads), "company_id") == [
        (1, 2, 10, 1, 50),
        (3, 4, 1, 0, 0),
    ]


def test_late_posting_can_clear_anomaly_in_later_month(spark, loads):
    assert rows(
        audits.late_posting_impact(spark, loads), "company_id", "metric_name"
    ) == [(month(2), "vanished", 400, 400, "rolling", None)]


def test_restatement_diff(spark, loads):
    diff_df = ingestion.restatement_diff(spark, loads)
    assert rows(diff_df, "company_id", "delivery_id", *tables.POSTING_COLUMNS[1:]) == [
        (1, False, month(1), "amended", 3, 1, 107, 60, ["marketing"]),
        (1, False, date(2022, 1, 15), "added", 0, 1, 0, 3, ["marketing", "net_sales"]),
        (3, True, month(1), "removed", 1, 0, 236, 0, ["marketing"]),
        (3, True, month(2), "removed", 1, 0, 400, 0, ["marketing"]),
    ]


def test_duplicate_postings(spark, data_with):
    lines = [
        make_line(100),
        make_line(50, month(2)),
        make_line(50, month(2), source_report_id=2),
        make_line(50, month(2), description=""),
    ]
    duplicates_df = audits.duplicate_postings(spark, data_with(ledger_lines=lines))
    assert rows(duplicates_df, "company_id", "metric_name") == [
        (month(2), 150, 1, 50, 100, None)
    ]
