from __future__ import annotations

import json
from datetime import date

import pytest

from ledgerloom import (
    STANDARD_CATALOG,
    Analysis,
    Catalog,
    Metric,
    Rule,
    Settings,
    Warehouse,
)
from ledgerloom.operators import kpis
from ledgerloom.operators.accounts import roll_up_accounts, find_unmapped_accounts
from ledgerloom.plans.analysis import load_catalog, preview_metrics
from ledgerloom.plans.maintenance import refresh_kpis
from ledgerloom.tables import LEDGER_LINES, METRIC_CATALOG, MONTHLY_KPIS
from tests.support import (
    company,
    make_df,
    make_line,
    make_timestamp,
    month,
    make_monthly_lines,
    make_raw_report,
    make_kpi_series,
    values,
)


def tags(spark, catalog=STANDARD_CATALOG, **fields):
    return values(
        kpis.tag_lines(make_df(spark, LEDGER_LINES, [make_line(1, **fields)]), catalog),
        "metric_name",
    )


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        (
            {"account_code": "1.1.1", "account_name": "Local Sales"},
            ["local_sales", "net_sales"],
        ),
        ({"account_code": "1.10.1", "account_name": "Grants"}, ["net_sales"]),
        ({"account_code": "1x1", "account_name": "Marketing "}, []),
        (
            {"account_name": "Software", "coa_name": "Yazilim Danismanlik"},
            ["advisory_expense", "software_expense"],
        ),
        ({"account_name": "Advisory", "coa_name": "DANISMANLIK"}, ["advisory_expense"]),
        ({"account_name": "", "coa_name": "DANIŞMAN"}, []),
        ({"account_name": "", "coa_name": "danısman"}, []),
        ({"account_name": "Temporary PERSONNEL"}, ["payroll"]),
    ],
)
def test_tagging(spark, fields, expected):
    assert tags(spark, **fields) == expected


def test_patterns_are_literal_and_invalid_rules_match_nothing(spark):
    invalid_rules = [
        None,
        ("account_name", None, "x"),
        ("amount", "equals", "1"),
        ("account_name", "regex", "."),
        ("coa_name", "prefix", None),
    ]
    rules = {
        "literal": [("account_name", "contains", "A.(%_\\E ")],
        "odd": invalid_rules,
        "none": [],
    }
    rows = [
        {"metric_name": name, "is_revenue": False, "rules": value}
        for name, value in rules.items()
    ]
    catalog = Catalog.from_table(make_df(spark, METRIC_CATALOG, rows))
    assert tags(spark, catalog, account_name="xa.(%_\\e y") == ["literal"]
    assert tags(spark, catalog, account_name="xab(%_\\e y") == []
    assert tags(spark, Catalog(())) == []


def test_catalog_rejects_duplicate_metric_names():
    with pytest.raises(ValueError, match="payroll"):
        STANDARD_CATALOG.extended(Metric("payroll"))


def test_standard_catalog_matches_stored_catalog(spark, small_data):
    def get_metric_definitions(catalog):
        return {
            (metric.name, metric.name_tr, metric.is_revenue, metric.rules)
            for metric in catalog.metrics
        }

    assert get_metric_definitions(STANDARD_CATALOG) == get_metric_definitions(
        load_catalog(Warehouse.over(spark, small_data))
    )


def test_unknown_metric_matches_by_account_name_and_is_not_translated(spark):
    name = "Owner's Drawings"
    lines = make_df(
        spark,
        LEDGER_LINES,
        [
            make_line(1, account_name=name),
            make_line(2),
            make_line(3, account_name="total_revenue"),
        ],
    )
    assert values(lines.where(STANDARD_CATALOG.selects(name)), "amount") == [1]
    assert (
        values(lines.where(STANDARD_CATALOG.selects("total_revenue")), "amount") == []
    )
    kpis_df = make_df(
        spark,
        MONTHLY_KPIS,
        make_kpi_series([1], name) + make_kpi_series([1], "net_sales"),
    )
    assert values(kpis_df.withColumn("shown", STANDARD_CATALOG.name_tr()), "shown") == [
        name,
        "net satışlar",
    ]


def test_kpis_keep_zero_sums_and_do_not_fill_missing_months(warehouse_with):
    analysis = Analysis(
        warehouse_with(
            ledger_lines=[
                *make_monthly_lines([100, None, 5]),
                make_line(-100),
                make_line(5, month(3)),
            ]
        )
    )
    assert values(analysis.kpis, "month", "value", "line_count") == [
        (month(1), 0, 2),
        (month(3), 10, 2),
    ]


def test_totals_sum_kpis_and_double_count_sales(warehouse_with):
    lines = [
        make_line(150, account_code="1.1.1", account_name="Local Sales"),
        make_line(-20, account_code="1.2.1", account_name="Returns (-)"),
        make_line(125, account_name="Advisory"),
        make_line(7, month(2)),
    ]
    analysis = Analysis(warehouse_with(ledger_lines=lines), Settings(with_totals=True))
    assert values(
        analysis.kpis.where("metric_name LIKE 'total%'"),
        "month",
        "metric_name",
        "value",
    ) == [
        (month(1), "total_expenses", 125),
        (month(1), "total_revenue", 300),
        (month(2), "total_expenses", 7),
    ]
    assert values(
        kpis.compute_total_kpis(analysis.kpis, {"revenue": ["net_sales", "returns"]}),
        "value",
    ) == [130]


def test_pct_change_divides_by_signed_value_of_previous_row(spark):
    changes_df = kpis.with_change(
        make_df(spark, MONTHLY_KPIS, make_kpi_series([-100, None, -50, -50, 0, 5]))
    )
    assert [change for _, change in values(changes_df, "month", "pct_change")] == [
        None,
        -50,
        0,
        -100,
        None,
    ]


def test_overview_compares_calendar_months(warehouse_with):
    overview = Analysis(
        warehouse_with(ledger_lines=make_monthly_lines([-100, -50, None, 200, 0]))
    ).overview
    assert values(
        overview,
        "month",
        "prev_formatted",
        "curr_formatted",
        "pct_change",
        "is_anomalous",
    ) == [
        (month(1), "-", "100 TL", None, False),
        (month(2), "100 TL", "50 TL", 50, True),
        (month(3), "50 TL", "-", None, False),
        (month(4), "-", "200 TL", None, True),
        (month(5), "200 TL", "-", -100, True),
        (month(6), "-", "-", None, False),
    ]


def test_kpi_upsert_updates_values_without_deleting_rows(spark, warehouse_with):
    warehouse = warehouse_with(
        ledger_lines=make_monthly_lines([None, 10, 25, 30]),
        monthly_kpis=make_kpi_series([5, 10, 20]),
    )
    changes = refresh_kpis(warehouse, Analysis(warehouse))
    assert values(changes, "value", "old_value", "action") == [
        (5, 5, "unchanged"),
        (10, 10, "unchanged"),
        (25, 20, "updated"),
        (30, None, "inserted"),
    ]
    assert set(values(refresh_kpis(warehouse, Analysis(warehouse)), "action")) == {
        "unchanged"
    }
    definition = json.loads(
        warehouse.read(MONTHLY_KPIS).where("value = 30").first().definition
    )
    assert definition["rules"] == [
        {"field": "account_name", "test": "equals", "pattern": "Marketing"}
    ]


def test_latest_only_uses_latest_loaded_report_per_company(warehouse_with):
    reports = [
        make_raw_report(1),
        make_raw_report(2, ingested_at=make_timestamp(2)),
        make_raw_report(3, ingested_at=make_timestamp(3)),
    ]
    warehouse = warehouse_with(
        raw_reports=reports,
        ledger_lines=[make_line(10), make_line(12, source_report_id=2)],
    )
    assert values(Analysis(warehouse).kpis, "value") == [22]
    assert values(Analysis(warehouse, Settings(latest_only=True)).kpis, "value") == [12]


def test_custom_metric_is_included_in_totals_detection_and_root_causes(warehouse_with):
    fees = Metric(
        "fees",
        rules=(Rule("account_name", "equals", "Bank"),),
        condition="startswith(coa_code, '780')",
    )
    lines = [
        make_line(10, account_name="Bank"),
        make_line(99, account_name="Other"),
        make_line(5, month(2), account_name="Bank", description="Small Bank"),
        make_line(
            40,
            month(2),
            account_name="Other",
            coa_code="780.1",
            description="Big Bank",
            line_id=1,
        ),
    ]
    preview = preview_metrics(warehouse_with(ledger_lines=lines), [fees])
    assert values(
        preview, "metric_name", "value", "detection_reason", "top_label", "top_line_id"
    ) == [
        ("fees", 10, None, None, None),
        ("fees", 45, "rolling", "Big Bank", 1),
        ("total_expenses", 10, None, None, None),
        ("total_expenses", 45, "rolling", None, None),
    ]


def test_account_rollup_groups_by_whole_code_segments(spark):
    amounts_by_code = {"1.1": 1, "1.10.1": 2, "": 4}
    lines = [
        make_line(amount, account_code=code) for code, amount in amounts_by_code.items()
    ]
    lines += [
        make_line(8, month(2), account_code="1"),
        make_line(16, date(2023, 1, 9), account_code="1"),
    ]
    assert values(
        roll_up_accounts(make_df(spark, LEDGER_LINES, lines)),
        "node",
        "depth",
        "amount",
        "year_to_date",
    ) == [
        ("", 1, 4, 4),
        ("1", 1, 3, 3),
        ("1", 1, 8, 11),
        ("1", 1, 16, 16),
        ("1.1", 2, 1, 1),
        ("1.10", 2, 2, 2),
        ("1.10.1", 3, 2, 2),
    ]


def test_unmapped_share_is_null_when_all_amounts_are_zero(spark):
    lines = [
        make_line(-1, account_name="MARKETING"),
        make_line(3),
        make_line(0, account_name="", company_id="zero"),
    ]
    unmapped_df = find_unmapped_accounts(
        make_df(spark, LEDGER_LINES, lines), STANDARD_CATALOG
    )
    assert values(unmapped_df, "company_id", "share_of_ledger") == [
        ("acme", 0.25),
        ("zero", None),
    ]
