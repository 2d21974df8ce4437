from __future__ import annotations

import json

import pytest

from ledgerloom import Warehouse, cli, tables
from ledgerloom.queries import ingestion
from tests.support import (
    company,
    make_delivery,
    make_item,
    make_line,
    month,
    make_payload,
    records,
    make_registered_anomaly,
    make_raw_report,
    update,
    values,
)

RESULT_TABLES = [
    tables.COMPANIES,
    tables.RAW_REPORTS,
    tables.REPORT_STATUSES,
    tables.LEDGER_LINES,
    tables.MONTHLY_KPIS,
    tables.ANOMALIES,
    tables.ANOMALY_REGISTER,
    tables.ANOMALY_CONTRIBUTORS,
    tables.ANOMALY_HIGHLIGHTS,
    tables.REJECTED_DELIVERIES,
    tables.REJECTED_ITEMS,
    tables.REPORT_FILES,
]

INITIAL_TABLES = {
    "companies": [company()],
    "raw_reports": [
        make_raw_report(1, status="processed"),
        make_raw_report(
            2, make_payload(make_item(250, "2022-02-03"), make_item(250, "2022-02-03"))
        ),
    ],
    "ledger_lines": [make_line(999)],
    "anomaly_register": [make_registered_anomaly(1, 2, "muted")],
    "report_deliveries": [
        make_delivery(
            1, make_payload(make_item(100), companyName="Acme Ltd"), force_refresh=True
        ),
        make_delivery(2, make_payload(make_item("n/a")), number=3),
        make_delivery(
            3, make_payload(make_item(7), companyName="Newco"), company_id="newco"
        ),
        make_delivery(4, None, company_id="silent"),
    ],
}


class SimulatedCrash(Exception):
    pass


def inject_crash_before_write(monkeypatch, target_table):
    original_write = Warehouse.write_folder

    def write_or_crash(self, table, rows, path):
        if table is target_table:
            raise SimulatedCrash
        original_write(self, table, rows, path)

    monkeypatch.setattr(Warehouse, "write_folder", write_or_crash)


def snapshot_result_tables(warehouse):
    return [
        {"table": table.name, **row}
        for table in RESULT_TABLES
        for row in records(warehouse.read(table))
    ]


def test_fetch_and_run_returns_fetch_outcomes_and_run_summary(spark, data_with):
    payload = make_payload(make_item(10), make_item(20), companyName="Acme Ltd")
    data_dir = data_with(
        companies=[company()],
        raw_reports=[
            make_raw_report(1, status="processed"),
            make_raw_report(2, make_payload(make_item(500, "2022-02-01")), "error"),
            make_raw_report(3, "[]"),
            make_raw_report(4, make_payload(make_item(9999))),
        ],
        ledger_lines=[make_line(1), make_line(2), make_line(3)],
        report_deliveries=[
            make_delivery(1, None, 1, force_refresh=True),
            make_delivery(2, None, 2),
            make_delivery(3, None, 3),
            make_delivery(4, payload, 5, day=9),
            make_delivery(5, "<html>", company_id="down"),
        ],
    )
    result_df = ingestion.fetch_and_run(spark, data_dir).drop("period_end")
    acme_summary = ("Acme Ltd", 5, 560, 2, 1, 1, 0, month(2))
    assert values(result_df, *result_df.columns) == [
        ("acme", month(1), "fetched", False, 3, 2, 30, *acme_summary),
        ("acme", month(2), "skipped", False, 0, 1, 500, *acme_summary),
        ("acme", month(3), "skipped", True, 0, 0, 0, *acme_summary),
        ("acme", month(5), "fetched", False, 0, 2, 30, *acme_summary),
        ("down", month(1), "failed", *[None] * 12),
    ]


def test_cli_commands_run_against_shared_warehouse(
    spark, data_with, tmp_path, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = data_with(**INITIAL_TABLES, status_updates=[update(1, 1, "confirmed")])
    common_args = ["--warehouse", str(tmp_path / "warehouse"), "--data", data_dir]

    def run_command(name, *options):
        output_dir = tmp_path_factory.mktemp(name) / "result"
        cli.main([name, *common_args, "--output", str(output_dir), *options])
        file_contents = [
            path.read_text("utf-8") for path in sorted(output_dir.glob("part-*"))
        ]
        return [
            json.loads(line) for text in file_contents for line in text.splitlines()
        ]

    assert (
        len(
            run_command(
                "run", "--buckets", "2", "--report-folder", str(tmp_path / "outbox")
            )
        )
        == 3
    )
    assert (
        len(list((tmp_path / "outbox").rglob("*.md"))) == 2
        and run_command("restate") == []
    )
    assert len(run_command("history", "--company", "acme")) == 3
    assert [
        row["value"] for row in run_command("history", "--as-of", "2025-03-01T12:00Z")
    ] == [500]
    cli.main(["compact", *common_args])
    cli.main(["rebucket", *common_args, "--into", "3"])
    assert [
        row["outcome"] for row in run_command("retry-reports", "--model", "json:dumps")
    ] == ["kept"] * 2
    assert [row["month"] for row in run_command("months", "--company", "acme")] == [
        "2022-02-01",
        "2022-01-01",
    ]
    assert run_command("view", "--company", "acme", "--month", "2022-02")[0][
        "anomaly_metrics"
    ] == ["marketing"]
    assert (
        run_command("export-prompts", "--company", "acme", "--month", "2022-02")[0][
            "prompt_count"
        ]
        == 3
    )
    january_args = [
        "--company",
        "newco",
        "--period-start",
        "2022-01-01",
        "--period-end",
        "2022-01-28",
        "--refresh",
    ]
    assert [
        row["outcome"]
        for row in run_command("fetch", *january_args, "--source", "json:dumps")
    ] == ["fetched"]
    assert [
        row["outcome"]
        for row in run_command("fetch", "--company", "silent", "--source", "json:dumps")
    ] == ["fetched"]
    assert run_command("purge") == []
    assert [row["status"] for row in run_command("apply-updates")] == ["confirmed"]
    assert sum(row["violations"] for row in run_command("check")) == 0
    with pytest.raises(SystemExit):
        run_command("load-files")
