from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from ledgerloom import Warehouse, tables
from ledgerloom.operators import postings, reconciliation, running_totals
from ledgerloom.queries import audits
from ledgerloom.queries.plain_sql import SqlFiles
from tests.support import (
    catalog_rows,
    company,
    make_delivery,
    diff_against_sql,
    make_df,
    make_highlight,
    make_line,
    make_timestamp,
    month,
    make_monthly_lines,
    records,
    make_registered_anomaly,
    make_raw_report,
    update,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def untidy_data(spark, tmp_path_factory):
    """Write low-cardinality data with broken foreign keys to produce many ties, duplicates, overlaps and orphans."""
    rng = random.Random(3)

    def random_date():
        return date(2022, 1, 1) + timedelta(rng.randrange(0, 420, rng.choice([1, 60])))

    def random_company_id():
        return rng.choice(["acme", "acme", "other", "stranger"])

    lines = [
        make_line(
            rng.choice([0, 10, 10, 10, -10, 25] * 9 + [9000]),
            random_date(),
            rng.choice(["Marketing", "Marketing", "Travel", ""]),
            company_id=random_company_id(),
            description=rng.choice([None, "", "x", "x"]),
            source_report_id=rng.randrange(1, 24),
            line_id=rng.randrange(-(2**62), 2**62),
        )
        for _ in range(3000)
    ]
    reports = [
        make_raw_report(
            report_id,
            company_id=random_company_id(),
            period_start=random_date(),
            period_end=random_date(),
            ingested_at=make_timestamp(report_id % 3 + 1),
        )
        for report_id in range(1, 21)
    ]
    return write_tables(
        tmp_path_factory.mktemp("untidy"),
        companies=[company(), company("other"), company("idle")],
        metric_catalog=catalog_rows(),
        ledger_lines=lines,
        raw_reports=reports,
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.reports_normalized,
        audits.overlapping_reports,
        audits.duplicate_postings,
        audits.late_posting_impact,
        audits.near_duplicate_postings,
        audits.large_postings,
        audits.audit_sample,
        audits.transaction_date_range,
    ],
)
def test_query_matches_reference_sql_on_dirty_data(spark, untidy_data, query):
    assert (
        diff_against_sql(
            query(spark, untidy_data), SqlFiles(), query.__name__, untidy_data
        )
        == []
    )


def test_audit_sample_matches_reference_sql_for_large_companies_with_sparse_ids(
    spark, untidy_data, monkeypatch
):
    monkeypatch.setattr(running_totals, "MAX_WINDOW_ROWS", 1000)
    assert (
        diff_against_sql(
            audits.audit_sample(spark, untidy_data),
            SqlFiles(),
            "audit_sample",
            untidy_data,
        )
        == []
    )


def test_integrity_check_reports_violations_for_every_rule(spark, data_with, tmp_path):
    data_dir = data_with(
        companies=[company()],
        report_deliveries=[
            make_delivery(1),
            make_delivery(1),
            make_delivery(2),
            make_delivery(3, company_id=None),
            make_delivery(4, company_id="x"),
        ],
        raw_reports=[make_raw_report(1), make_raw_report(2, company_id="x")],
        ledger_lines=[
            make_line(1, line_id=1, company_id="x"),
            make_line(1, line_id=2, source_report_id=9),
            make_line(1, line_id=3, month=month(2)),
            make_line(1, line_id=4),
        ],
        anomaly_register=[
            make_registered_anomaly(1),
            make_registered_anomaly(2, company_id="x"),
        ],
        anomaly_highlights=[
            make_highlight(1, "tr", "a"),
            make_highlight(2, "tr", "b", highlight_id=5),
        ],
        status_updates=[update(1, 1, "open"), update(2, 9, None), update(2, 9, None)],
    )
    summary_df = audits.integrity_check(spark, data_dir, str(tmp_path))
    violations = values(
        Warehouse(spark, str(tmp_path)).read(tables.INTEGRITY_VIOLATIONS),
        "rule",
        "row_id",
        "occurrences",
    )
    assert violations == [
        ("anomaly_unknown_company", 2, 1),
        ("delivery_duplicate_key", 1, 1),
        ("delivery_duplicate_key", 2, 1),
        ("delivery_null_key", 3, 1),
        ("delivery_unknown_company", 4, 1),
        ("highlight_unknown_anomaly", 5, 1),
        ("line_unknown_company", 1, 1),
        ("line_unknown_report", 2, 1),
        ("line_wrong_company", 1, 1),
        ("line_wrong_month", 3, 1),
        ("report_unknown_company", 2, 1),
        ("update_bad_status", 2, 2),
        ("update_unknown_anomaly", 2, 2),
    ]
    assert ("delivery_duplicate_key", 5, 2) in values(summary_df, *summary_df.columns)


def test_near_duplicates_match_within_seven_days_excluding_same_day(spark):
    day_by_line_id = {1: 1, 2: 1, 3: 8, 4: 16}
    lines = [
        make_line(5, date(2022, 1, day), description="x", line_id=line_id)
        for line_id, day in day_by_line_id.items()
    ]
    duplicates_df = postings.find_near_duplicates(
        make_df(spark, tables.LEDGER_LINES, lines)
    )
    assert values(
        duplicates_df, "line_id", "earlier_line_id", "days_apart", "match_count"
    ) == [(3, 1, 7, 2)]


def test_missing_recurring_posting_is_flagged_only_after_min_run_and_within_ledger_range(
    spark,
):
    amounts_by_label = {
        "rent": [10, 10, 13, None, 10],
        "new": [None, 5, 5, None, 5],
        "running": [None, None, 1, 1, 1],
        "": [1] * 3,
    }
    lines = [
        row
        for label, amounts in amounts_by_label.items()
        for row in make_monthly_lines(amounts, description=label)
    ]
    missing_df = postings.find_missing_recurring(
        make_df(spark, tables.LEDGER_LINES, lines), min_run=3
    )
    assert values(missing_df, "label", "month", "months_before", "usual_amount") == [
        ("rent", month(4), 3, 11)
    ]


def test_posting_at_exactly_ten_times_mean_is_flagged_as_large(spark):
    history = [make_line(amount) for amount in [0, -0.2, *[0.1] * 8]]
    candidates = [
        make_line(-1, month(7)),
        make_line(0.99, month(7)),
        make_line(1000, month(8)),
    ]
    large_postings_df = postings.find_large_postings(
        make_df(spark, tables.LEDGER_LINES, history + candidates)
    )
    assert values(
        large_postings_df, "amount", "history_lines", "history_mean", "ratio"
    ) == [(-1, 10, 0.1, 10)]


@pytest.mark.parametrize("window_rows", [10, 1000])
def test_monetary_unit_sample_matches_python_reference(spark, monkeypatch, window_rows):
    monkeypatch.setattr(running_totals, "MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(5)
    amounts = [rng.choice([0, 1, 1, -2, 3, 400]) for _ in range(500)]
    lines = [make_line(amount, line_id=i * 50_000) for i, amount in enumerate(amounts)]
    cumulative_sums = list(accumulate(map(abs, amounts)))
    sample_points = [
        Fraction(2 * i + 1, 2) * cumulative_sums[-1] / 200 for i in range(200)
    ]
    expected = Counter(
        next(i for i, total in enumerate(cumulative_sums) if total >= point) * 50_000
        for point in sample_points
    )
    sample_df = postings.audit_sample(
        make_df(spark, tables.LEDGER_LINES, [*lines, make_line(0, company_id="zero")]),
        points=200,
    )
    assert dict(values(sample_df, "line_id", "hits")) == expected


def test_shared_lines_are_counted_for_every_pair_when_reports_outnumber_salts(spark):
    copies_by_report = {report_id: 1 + report_id % 3 for report_id in range(1, 81)}
    lines = [
        make_line(5, source_report_id=report_id)
        for report_id, num_copies in copies_by_report.items()
        for _ in range(num_copies)
    ]
    reports_df = make_df(
        spark,
        tables.RAW_REPORTS,
        [
            make_raw_report(1) | {"report_id": report_id}
            for report_id in copies_by_report
        ],
    )
    overlaps_df = reconciliation.find_overlapping_reports(
        reports_df, make_df(spark, tables.LEDGER_LINES, lines)
    )
    shared_counts = {
        (row["first_report_id"], row["second_report_id"]): row["shared_lines"]
        for row in records(overlaps_df)
    }
    assert shared_counts == {
        (first, second): min(copies_by_report[first], copies_by_report[second])
        for first, second in combinations(copies_by_report, 2)
    }
