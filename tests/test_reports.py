"""Tests for executive reports, report files and month views. All model replies are synthetic test data."""

from __future__ import annotations

import json

import pytest

from ledgerloom import Warehouse, serve_month_views, tables
from ledgerloom.plans.serving import rebuild_missing_months
from ledgerloom.queries import reports
from tests.support import (
    NOW,
    company,
    make_df,
    make_highlight,
    month,
    make_monthly_lines,
    records,
    make_reply,
    make_view_request,
    make_kpi_series,
    values,
)

ANOMALY_ENTRY = {
    "metric": "Ads",
    "change": "+9%",
    "why_anomaly": "Above {usual}",
    "root_cause": "A fair, $1",
}
REPORT = {
    "title": "Title",
    "overview": "Overview",
    "anomalies": [ANOMALY_ENTRY],
    "action_recommendations": ["Call", "Pay"],
}
VALID_REPLY = json.dumps(
    {
        "report_tr": REPORT,
        "report_en": REPORT,
        "narrative_tr": "Öykü",
        "narrative_en": "Story",
    }
)
MISTYPED_REPORT = {
    "title": 5,
    "anomalies": ["stray", {"change": 1, "root_cause": "x"}],
    "action_recommendations": [1, "Pay"],
}

REPLIES = {
    2: VALID_REPLY,
    3: f"```json\n{VALID_REPLY}\n```",
    4: f"```json\n{VALID_REPLY}\n```\nAnything else?",
    5: None,
    6: json.dumps(
        {
            "report_tr": {},
            "report_en": MISTYPED_REPORT,
            "narrative_tr": "Öykü",
            "narrative_en": "",
        }
    ),
    7: f"[{VALID_REPLY}]",
}


@pytest.fixture
def data(data_with):
    """Create a company with anomalies from February to August and a different reply for each month except August."""
    return data_with(
        companies=[company()],
        ledger_lines=make_monthly_lines(3**power for power in range(8)),
        anomaly_highlights=[make_highlight(4, "en", "A new agency.")],
        model_replies=[
            make_reply(number, body, number, "executive")
            for number, body in REPLIES.items()
        ],
    )


def index_by_month(df, language="en"):
    return {
        row["month"].month: row for row in records(df) if row["language"] == language
    }


def test_report_source_depends_on_model_reply(spark, data, tmp_path):
    by_month = index_by_month(reports.executive_report(spark, data, str(tmp_path)))
    sources = [by_month[number]["source"] for number in range(2, 9)]
    assert sources == [
        "model",
        "model",
        "itemised",
        "count_only",
        "model",
        "itemised",
        "count_only",
    ]
    assert (by_month[3]["entries"], by_month[3]["narrative"], by_month[4]["title"]) == (
        [ANOMALY_ENTRY],
        "Story",
        None,
    )
    assert (by_month[6]["title"], by_month[6]["actions"]) == (None, [None, "Pay"])
    assert by_month[6]["entries"] == [
        None,
        dict.fromkeys(ANOMALY_ENTRY) | {"root_cause": "x"},
    ]

    stored_by_month = index_by_month(
        Warehouse(spark, str(tmp_path)).read(tables.EXECUTIVE_REPORTS)
    )
    assert all(
        (row["error"] is None) == (row["source"] == "model")
        for row in stored_by_month.values()
    )
    assert "Nisan 2022" in stored_by_month[4]["title"]


def test_markdown_sections_depend_on_report_content(spark, data):
    rendered_df = reports.report_markdown(spark, data)
    by_month = index_by_month(rendered_df)
    assert by_month[2]["sections"] == [
        "title",
        "overview",
        "anomalies",
        "actions",
        "narrative",
        "footer",
    ]
    parts = [
        "# Title\n",
        "Overview",
        "### 1. Ads",
        "+9%",
        "Above {usual}",
        "A fair, $1",
        "- Call\n- Pay",
        "Story",
    ]
    positions = [by_month[2]["markdown"].index(part) for part in parts]
    assert positions == sorted(positions) and positions[0] == 0
    assert (
        by_month[4]["entry_headings"] == ["### 1. marketing"]
        and "A new agency." in by_month[4]["markdown"]
    )
    assert by_month[5]["sections"] == ["title", "overview", "footer"]
    assert by_month[6]["sections"] == [
        "title",
        "overview",
        "anomalies",
        "actions",
        "footer",
    ]
    assert by_month[6]["entry_headings"] == ["### 1. Unknown", "### 2. Unknown"]

    notice = index_by_month(rendered_df, "tr")[6]
    assert (notice["sections"], notice["entry_headings"]) == (
        ["notice"],
        [],
    ) and "\n" not in notice["markdown"]


def test_fallback_reports_include_month_and_anomaly_count(spark, data):
    for row in records(
        reports.fallback_report(spark, data).where("month = '2022-04-01'")
    ):
        assert "Nisan 2022" in row["title"] and "1" in row["overview"]
        if row["form"] == "itemised":
            assert (
                len(row["entries"]) == len(row["actions"]) == 1
                and "Nisan 2022" in row["narrative"]
            )
        else:
            assert (row["entries"], row["actions"], row["narrative"]) == ([], [], None)


def test_report_sink_partitions_by_company_and_isolates_failures(
    spark, data_with, tmp_path
):
    company_names = {"a": "Göl A.Ş.", "../b": "Göl A.Ş.", "c": "x" * 300}
    data_dir = data_with(
        companies=[company(*pair) for pair in company_names.items()],
        ledger_lines=[
            row
            for company_id in company_names
            for row in make_monthly_lines([1, 9], company_id=company_id)
        ],
        view_requests=[
            make_view_request(number, "2022-02", company_id)
            for number, company_id in enumerate(company_names)
        ],
    )
    for _ in range(2):
        stored_df = reports.report_sink(spark, data_dir, str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).read(tables.REPORT_FILES).count() == 6
    files = {
        str(path.relative_to(tmp_path / "reports")): path
        for path in tmp_path.rglob("*.md")
    }
    assert set(files) == {
        f"company_id={folder}/edition=1/report_göl_a_ş__2022-02_{language}.md"
        for folder in ("a", "..%2Fb")
        for language in ("tr", "en")
    }
    assert {path.read_text("utf-8") for path in files.values()} == set(
        values(stored_df, "markdown")
    )
    failed_paths = values(
        Warehouse(spark, str(tmp_path)).read(tables.FAILED_EXPORTS), "path"
    )
    assert [path.partition("/")[0] for path in failed_paths] == ["company_id=c"] * 2


def test_renamed_company_gets_new_edition_with_one_file_per_month_and_language(
    spark, data_with, tmp_path
):
    for name, months in (("Unknown", ["2022-02", "2022-03"]), ("Acme", ["2022-02"])):
        requests = [
            make_view_request(number, year_month)
            for number, year_month in enumerate(months)
        ]
        data_dir = data_with(
            companies=[company(name=name)],
            ledger_lines=make_monthly_lines([1, 9, 99]),
            view_requests=requests,
        )
        assert reports.report_sink(spark, data_dir, str(tmp_path)).count() == 2 * len(
            months
        )
    stems = ("acme_2022-02", "unknown_2022-03")
    expected = [
        f"report_{stem}_{language}.md" for stem in stems for language in ("en", "tr")
    ]
    stored_df = Warehouse(spark, str(tmp_path)).read(tables.REPORT_FILES)
    assert values(stored_df, "file_name", "edition") == [(name, 2) for name in expected]
    assert (
        sorted(
            path.name
            for path in (tmp_path / "reports/company_id=acme/edition=2").iterdir()
        )
        == expected
    )


def test_reports_are_validated_against_detected_anomalies(spark, data_with, tmp_path):
    def make_report(*metrics):
        return {"anomalies": [{"metric": metric} for metric in metrics]}

    replies = [
        (
            2,
            {
                "report_en": make_report(" MARKETING_", "marketing"),
                "report_tr": make_report("marketing", None),
            },
        ),
        (3, {"report_en": make_report("Office Rent", "net_sales", "Marketing")}),
        (4, ["no object"]),
        (1, {"report_en": make_report("marketing")}),
    ]
    replies = [
        make_reply(number, json.dumps(body), number, "executive")
        for number, body in replies
    ]
    data_dir = data_with(
        ledger_lines=make_monthly_lines([1, 9, 99, 999]), model_replies=replies
    )
    fact_check_df = reports.report_fact_check(spark, data_dir, str(tmp_path)).drop(
        "company_id"
    )
    assert values(fact_check_df, *fact_check_df.columns) == [
        (month(2), "en", 2, 0, ["marketing"], [], [], True),
        (month(2), "tr", 2, 2, [], ["marketing"], [], False),
        (month(3), "en", 3, 0, ["marketing"], [], ["net_sales", "office_rent"], False),
        (month(3), "tr", 0, 0, [], ["marketing"], [], False),
    ]
    assert Warehouse(spark, str(tmp_path)).read(tables.QUESTIONED_REPORTS).count() == 3


def test_latest_month_is_reported_only_if_anomalous(spark, data_with, tmp_path):
    lines = make_monthly_lines([1, 9]) + make_monthly_lines(
        [10, 20, 15], company_id="calm"
    )
    data_dir = data_with(companies=[company(), company("calm")], ledger_lines=lines)
    expected = [
        f"report_acme_2022-02_2025-04-30_{language}.md" for language in ("en", "tr")
    ]
    assert (
        values(
            reports.latest_month_reports(spark, data_dir, str(tmp_path)), "file_name"
        )
        == expected
    )
    assert sorted(path.name for path in tmp_path.rglob("*.md")) == expected


def test_only_companies_with_a_missing_month_are_rebuilt(spark, warehouse_with):
    warehouse = warehouse_with(
        companies=[company("a"), company("b")],
        ledger_lines=make_monthly_lines([1, 9], company_id="a")
        + make_monthly_lines([1, 9], company_id="b"),
        monthly_kpis=make_kpi_series([5], company_id="a")
        + make_kpi_series([5], company_id="b"),
    )
    requests = [
        make_view_request(1, "2022-01", "a"),
        make_view_request(2, "2022-02", "a"),
        make_view_request(3, "2022-02", "b", skip_compute=True),
    ]
    result_df = rebuild_missing_months(
        warehouse, make_df(spark, tables.VIEW_REQUESTS, requests), NOW
    )
    assert values(
        result_df,
        "request_id",
        "triggered",
        "rebuilt",
        "kpi_rows",
        "anomalies",
        "contributors",
    ) == [
        (1, False, True, 1, 0, 0),
        (2, True, True, 1, 1, 1),
        (3, False, False, 0, 0, 0),
    ]
    assert values(warehouse.read(tables.MONTHLY_KPIS), "company_id", "value") == [
        ("a", 1),
        ("a", 9),
        ("b", 5),
    ]
