"""Tests that incremental jobs process only affected data. Files a job must not read are made unreadable during the run."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from ledgerloom import Analysis, Settings, StoredAnalysis, tables
from ledgerloom.operators import payloads
from ledgerloom.plans import ingest
from ledgerloom.streaming.deliveries import stream_reports
from tests.support import (
    NOW,
    company,
    make_delivery,
    diff_results,
    make_df,
    make_item,
    make_line,
    month,
    make_monthly_lines,
    make_payload,
    records,
    make_registered_anomaly,
    make_reply,
    make_raw_report,
    unreadable,
    values,
)

INITIAL_TABLES = {
    "companies": [company(), company("other", "Other")],
    "raw_reports": [
        make_raw_report(report_id, status="processed") for report_id in (1, 2)
    ]
    + [make_raw_report(3, company_id="other")],
    "ledger_lines": [
        make_line(100, month(1, 2020), description="Old"),
        *make_monthly_lines([100, None, 100, 900], description="Ajans"),
        make_line(400, month(2), description="Typo", source_report_id=2),
        *make_monthly_lines([10, 50], company_id="other", source_report_id=3),
    ],
    "anomaly_register": [make_registered_anomaly(1, 4, "muted")],
}
CORRECTION_DELIVERY = make_delivery(
    7,
    make_payload(make_item(100, "2022-02-03", description="Ajans")),
    number=2,
    force_refresh=True,
)


@pytest.fixture
def parsed(monkeypatch, tmp_path_factory):
    """Return a function that reports how many times each payload has been parsed so far."""
    log_path = tmp_path_factory.mktemp("parses") / "log"
    original_read_payload = payloads.read_payload

    def read_payload_spy(text, collect_items):
        with log_path.open("ab") as log_file:
            log_file.write(text + b"\n")
        return original_read_payload(text, collect_items)

    monkeypatch.setattr(payloads, "read_payload", read_payload_spy)
    return lambda: Counter(log_path.read_text().splitlines())


def assert_matches_full_recompute(warehouse, settings=Settings()):
    stored = StoredAnalysis(warehouse, settings)
    recomputed = Analysis(warehouse, settings)
    df_pairs = [
        (stored.kpis.select(*recomputed.kpis.columns), recomputed.kpis),
        (stored.anomalies, recomputed.pinned_anomalies),
        (stored.contributors, recomputed.contributors),
        (
            warehouse.read(tables.ANOMALY_EVIDENCE),
            recomputed.evidence_of(recomputed.anomalous),
        ),
    ]
    assert [
        diff_results(records(actual_df), records(expected_df))
        for actual_df, expected_df in df_pairs
    ] == [[]] * 4


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_duplicate_deliveries_in_a_batch_are_parsed_once(
    spark, warehouse_with, parsed, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("ledgerloom.operators.scope.MAX_BROADCAST_KEYS", broadcast_keys)
    duplicated_delivery = make_delivery(1, make_payload(make_item(1)))
    unique_delivery = make_delivery(2, make_payload(make_item(2)), 2)
    null_key_delivery = make_delivery(3, make_payload(make_item(3)), company_id=None)
    batch_df = make_df(
        spark,
        tables.REPORT_DELIVERIES,
        [
            *[duplicated_delivery] * 40,
            unique_delivery,
            null_key_delivery,
            null_key_delivery,
        ],
    )
    with warehouse_with().transaction() as tx:
        validated_df = ingest.receive_deliveries(tx, batch_df, NOW.date()).screened
    assert values(validated_df, "delivery_id", "reject_reason") == [
        (1, None),
        (2, None),
        (3, "missing_key"),
    ]
    assert parsed() == {
        row["body"]: 1
        for row in (duplicated_delivery, unique_delivery, null_key_delivery)
    }
