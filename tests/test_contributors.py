from __future__ import annotations

import pytest

from ledgerloom import STANDARD_CATALOG, Analysis, ContributorRule
from ledgerloom.operators import contributors
from ledgerloom.operators.kpis import tag_lines
from ledgerloom.plans.maintenance import refresh_contributors
from ledgerloom.plans.results import find_anomalies_without_contributors
from ledgerloom.queries.counterparties import change_drivers, metric_drilldown
from ledgerloom.tables import LEDGER_LINES
from tests.support import make_df, make_line, month, make_registered_anomaly, values


def tagged(spark, lines):
    return tag_lines(make_df(spark, LEDGER_LINES, lines), STANDARD_CATALOG)


def collect_leading_contributors(spark, amounts, rule=ContributorRule()):
    totals_df = contributors.sum_by_label(
        tagged(
            spark, [make_line(amount, description=label) for label, amount in amounts]
        )
    )
    return values(
        contributors.select_leading_contributors(totals_df, rule),
        "contributor_rank",
        "label",
        "share_of_total",
    )


def test_contributor_selection_stops_once_coverage_is_reached(spark):
    amounts = [("a", 50), ("b", -30), ("c", 15), ("d", 5)]
    assert collect_leading_contributors(spark, amounts) == [
        (1, "a", 0.5),
        (2, "b", 0.3),
    ]
    assert (
        len(
            collect_leading_contributors(spark, amounts, ContributorRule(coverage=0.81))
        )
        == 3
    )
    assert collect_leading_contributors(spark, amounts, ContributorRule(top_n=1)) == [
        (1, "a", 0.625)
    ]


def test_shares_use_top_twenty_total_and_ties_break_by_label(spark):
    amounts = [(f"v{i:02}", 10) for i in reversed(range(25))]
    assert collect_leading_contributors(spark, amounts) == [
        (i + 1, f"v{i:02}", 0.05) for i in range(10)
    ]


def test_zero_sum_kpi_has_evidence_but_no_contributors(spark):
    assert collect_leading_contributors(spark, [("a", 100), ("a", -100)]) == []
    evidence_df = contributors.select_largest_postings(
        tagged(spark, [make_line(0), make_line(-100), make_line(100)])
    )
    assert values(evidence_df, "evidence_rank", "amount") == [
        (1, -100),
        (2, 100),
        (3, 0),
    ]


def test_contributor_rule_rejects_out_of_range_coverage():
    with pytest.raises(ValueError):
        ContributorRule(coverage=80)


def test_labels_use_fallbacks_and_are_not_normalized(spark):
    label_fields = [("A", "x"), ("", "a"), (None, " "), ("", ""), (None, None)]
    lines = [
        make_line(1, customer_name=customer, description=description)
        for customer, description in label_fields
    ]
    totals_df = contributors.sum_by_label(tagged(spark, lines))
    assert values(totals_df, "label", "line_count") == [
        (" ", 1),
        ("A", 1),
        ("Unknown", 2),
        ("a", 1),
    ]


def test_change_drivers_include_lost_and_new_counterparties(spark, data_with):
    previous_lines = [
        make_line(60, description="lost"),
        make_line(40, description="steady"),
    ]
    current_lines = [
        make_line(40, month(3), description="steady"),
        make_line(160, month(3), description="new"),
    ]
    drivers_df = change_drivers(
        spark, data_with(ledger_lines=previous_lines + current_lines)
    )
    assert values(
        drivers_df, "label", "prev_amount", "curr_amount", "share_of_change"
    ) == [
        ("lost", 60, 0, -0.6),
        ("new", 0, 160, 1.6),
    ]


def test_drilldown_treats_unknown_metrics_as_account_names(spark, data_with):
    metric_names = ["marketing", "Owner's Drawings", "total_expenses"]
    lines = [
        make_line(1),
        make_line(2, account_name="Owner's Drawings"),
        *(make_line(4, account_name=name) for name in metric_names[::2]),
    ]
    anomalies = [
        make_registered_anomaly(anomaly_id, metric_name=name)
        for anomaly_id, name in enumerate(metric_names)
    ]
    drilldown_df = metric_drilldown(
        spark, data_with(ledger_lines=lines, anomaly_register=anomalies)
    )
    assert values(drilldown_df, "anomaly_id", "amount") == [(0, 1), (1, 2)]


@pytest.fixture
def outdated(spark, warehouse_with):
    """Build a warehouse with stale contributors: ledger month 1 has since changed and month 2 has been deleted."""
    current_lines = [
        make_line(5, description="new"),
        make_line(7, month(3), description="late"),
    ]
    warehouse = warehouse_with(
        ledger_lines=current_lines,
        anomaly_register=[make_registered_anomaly(n, n) for n in (1, 2, 3, 4)],
    )
    previous_ledger_df = make_df(
        spark,
        LEDGER_LINES,
        [make_line(1, description="old"), make_line(2, month(2), description="gone")],
    )
    refresh_contributors(warehouse, Analysis(warehouse, ledger=previous_ledger_df))
    return warehouse


def test_backfill_preserves_existing_contributors(outdated):
    contributors_df = refresh_contributors(
        outdated, Analysis(outdated), only_missing=True
    )
    assert values(contributors_df, "anomaly_id", "label", "is_written") == [
        (1, "old", False),
        (2, "gone", False),
        (3, "late", True),
    ]
    assert values(find_anomalies_without_contributors(outdated), "anomaly_id") == [4]
    assert (
        values(
            refresh_contributors(outdated, Analysis(outdated), only_missing=True),
            "is_written",
        )
        == [False] * 3
    )


def test_refresh_overwrites_contributor_set_unless_new_set_is_empty(outdated):
    contributors_df = refresh_contributors(outdated, Analysis(outdated))
    assert values(contributors_df, "anomaly_id", "label", "is_written") == [
        (1, "new", True),
        (2, "gone", False),
        (3, "late", True),
    ]
