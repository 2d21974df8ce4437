"""Streaming tests. Each stream is stopped after every batch and resumed from its checkpoint."""

from __future__ import annotations

from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from ledgerloom import Analysis, Warehouse, tables
from ledgerloom.plans.ingest import read_reports
from ledgerloom.streaming import deliveries, duplicates, kpis, triage
from ledgerloom.streaming.sink import read_file_stream
from tests.support import (
    NOW,
    make_delivery,
    diff_results,
    make_item,
    make_line,
    make_timestamp,
    month,
    make_monthly_lines,
    make_payload,
    records,
    make_registered_anomaly,
    make_raw_report,
    update,
    values,
    write_rows,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes any given rows to a source file and runs a stream over all available input."""
    file_ids = count()

    def run_stream(start_stream, warehouse, table, rows):
        if rows:
            write_rows(tmp_path / f"{next(file_ids)}.parquet", table, rows)
        start_stream(
            warehouse, read_file_stream(spark, table, str(tmp_path), files_per_batch=1)
        ).awaitTermination()

    return run_stream


def test_kpis_include_backdated_lines(warehouse_with, arrive):
    warehouse = warehouse_with()
    run_batch = partial(arrive, kpis.stream_kpis, warehouse, tables.LEDGER_LINES)
    run_batch([make_line(10, month(1).replace(day=20)), make_line(5, month(30))])
    run_batch([make_line(1, account_name="Other")])
    run_batch([make_line(10), make_line(10)])
    assert values(
        warehouse.read(tables.MONTHLY_KPIS), "last_tx_date", "value", "line_count"
    ) == [
        (month(1).replace(day=20), 30, 3),
        (month(30), 5, 1),
    ]


def test_alerts_are_raised_updated_and_withdrawn(warehouse_with, arrive):
    warehouse = warehouse_with(
        anomaly_register=[make_registered_anomaly(1, 2, "muted", company_id="hushed")]
    )
    run_batch = partial(arrive, kpis.stream_alerts, warehouse, tables.LEDGER_LINES)
    run_batch(
        [
            row
            for name in ("acme", "steady", "hushed")
            for row in make_monthly_lines([100, 200], company_id=name)
        ]
    )
    run_batch([make_line(100, month(2)), make_line(150, month(3), company_id="steady")])
    run_batch([make_line(200)])
    assert values(
        warehouse.read(tables.ALERT_EVENTS),
        "batch_id",
        "company_id",
        "event",
        "curr_value",
    ) == [
        (0, "acme", "raised", 200),
        (0, "steady", "raised", 200),
        (1, "acme", "updated", 300),
        (2, "acme", "withdrawn", 300),
    ]
    assert values(warehouse.read(tables.ACTIVE_ALERTS), "company_id", "month") == [
        ("steady", month(2))
    ]


def test_overflowing_kpi_is_quarantined_and_alert_withdrawn_until_back_in_range(
    warehouse_with, arrive
):
    warehouse = warehouse_with()
    run_batch = partial(arrive, kpis.stream_alerts, warehouse, tables.LEDGER_LINES)
    run_batch(make_monthly_lines([100, 200]))
    run_batch([make_line("9e15", month(2)), make_line("9e15", month(2))])
    assert values(warehouse.read(tables.MONTHLY_KPIS), "month", "value") == [
        (month(1), 100)
    ]
    assert values(warehouse.read(tables.OVERFLOWING_KPIS), "month", "line_count") == [
        (month(2), 3)
    ]
    assert warehouse.read(tables.ACTIVE_ALERTS).isEmpty()

    run_batch([make_line("-9e15", month(2)), make_line("-9e15", month(2))])
    assert values(warehouse.read(tables.MONTHLY_KPIS), "value", "line_count") == [
        (100, 1),
        (200, 5),
    ]
    assert warehouse.read(tables.OVERFLOWING_KPIS).isEmpty()
    events = values(warehouse.read(tables.ALERT_EVENTS), "batch_id", "event")
    assert events == [(0, "raised"), (1, "withdrawn"), (2, "raised")]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    warehouse_with, arrive, monkeypatch, published
):
    original_publish = Warehouse._publish

    def failing_publish(*args):
        if published:
            original_publish(*args)
        raise OSError("power cut")

    warehouse = warehouse_with()
    run_batch = partial(arrive, kpis.stream_alerts, warehouse, tables.LEDGER_LINES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", failing_publish)
        run_batch(make_monthly_lines([100, 200]))
    run_batch([make_line(1, month(2))])
    assert values(warehouse.read(tables.ALERT_EVENTS), "event", "curr_value") == [
        ("raised", 200),
        ("updated", 201),
    ]


def test_out_of_order_status_update_does_not_override_newer_update(
    warehouse_with, arrive
):
    warehouse = warehouse_with(
        anomaly_register=[
            make_registered_anomaly(1),
            make_registered_anomaly(2, 2),
            make_registered_anomaly(3, 3, "muted"),
        ]
    )
    run_batch = partial(
        arrive, triage.stream_decisions, warehouse, tables.STATUS_UPDATES
    )
    run_batch(
        [update(1, 1, "muted", day=9), update(2, 2, "resolved"), update(3, 99, "open")]
    )
    run_batch([update(4, 1, "confirmed", day=3), update(2, 2, "resolved")])
    assert values(
        triage.count_anomalies_by_status(warehouse),
        "status",
        "anomalies",
        "changed",
        "last_change",
    ) == [
        ("muted", 2, 1, make_timestamp(9)),
        ("open", 1, 0, None),
    ]
    assert values(warehouse.read(tables.REJECTED_UPDATES), "update_id") == [2, 3]


def test_lowest_line_id_is_original_regardless_of_arrival_order(warehouse_with, arrive):
    warehouse = warehouse_with()
    run_batch = partial(
        arrive, duplicates.stream_duplicates, warehouse, tables.LEDGER_LINES
    )
    run_batch(
        [
            make_line(1, line_id=5),
            make_line(1, line_id=6),
            make_line(1, line_id=7, description=""),
            make_line(2, line_id=8),
        ]
    )
    run_batch(
        [
            make_line(1, line_id=3, source_report_id=2),
            make_line(1, line_id=4, source_report_id=2),
        ]
    )
    run_batch([make_line(2, line_id=9), make_line(1, line_id=10)])
    assert values(
        duplicates.read_flagged_duplicates(warehouse),
        "line_id",
        "original_line_id",
        "same_report",
    ) == [
        (4, 3, True),
        (5, 3, False),
        (6, 3, False),
        (9, 8, True),
        (10, 3, False),
    ]


def test_all_duplicates_in_large_group_reference_original(warehouse_with, arrive):
    warehouse = warehouse_with()
    arrive(
        duplicates.stream_duplicates,
        warehouse,
        tables.LEDGER_LINES,
        [make_line(1, line_id=n) for n in range(1, 500)],
    )
    flagged = values(
        duplicates.read_flagged_duplicates(warehouse), "line_id", "original_line_id"
    )
    assert sorted(flagged) == [(line_id, 1) for line_id in range(2, 500)]


def test_duplicate_groups_are_identified_by_fingerprint_only(
    warehouse_with, arrive, monkeypatch
):
    warehouse = warehouse_with()
    written_columns = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        written_columns.update(writer._df.columns if "posting-sets" in path else [])
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    run_batch = partial(
        arrive, duplicates.stream_duplicates, warehouse, tables.LEDGER_LINES
    )
    run_batch([make_line(7, line_id=5), make_line(8, line_id=6)])
    run_batch(
        [make_line(7, line_id=2), make_line(7, line_id=2), make_line(7, line_id=3)]
    )
    flagged = values(
        duplicates.read_flagged_duplicates(warehouse),
        "line_id",
        "original_line_id",
        "company_id",
        "amount",
    )
    assert flagged == [(3, 2, "acme", 7), (5, 2, "acme", 7)]
    assert written_columns and not written_columns & {"company_id", "amount"}


def test_health_counts_each_delivery_once_by_utc_day(warehouse_with, arrive):
    warehouse = warehouse_with()
    run_batch = partial(
        arrive, deliveries.stream_delivery_health, warehouse, tables.REPORT_DELIVERIES
    )
    repeated_delivery = make_delivery(
        1,
        make_payload(make_item(), make_item()),
        received_at=make_timestamp(2, hour=23),
        force_refresh=True,
    )
    run_batch([repeated_delivery, make_delivery(2, None, day=20)])
    run_batch(
        [
            repeated_delivery,
            make_delivery(3, "ş"),
            make_delivery(4, repeated_delivery["body"], company_id=None),
        ]
    )
    health_df = warehouse.read(tables.DELIVERY_HEALTH)
    assert values(health_df, *health_df.columns) == [
        (
            make_timestamp(2).date(),
            "api",
            3,
            1,
            2,
            2,
            2 * len(repeated_delivery["body"]) + 2,
        ),
        (make_timestamp(20).date(), "api", 1, 0, 1, 0, 0),
    ]


def test_streamed_reports_match_batch_load(warehouse_with, arrive):
    warehouse = warehouse_with(
        raw_reports=[make_raw_report(1, status="processed")],
        ledger_lines=[make_line(100)],
    )
    run_batch = partial(
        arrive,
        partial(deliveries.stream_reports, run_time=NOW),
        warehouse,
        tables.REPORT_DELIVERIES,
    )

    def assert_results_up_to_date(expected_values):
        assert values(warehouse.read(tables.MONTHLY_KPIS), "value") == expected_values
        assert (
            diff_results(
                records(warehouse.read(tables.ANOMALIES)),
                records(Analysis(warehouse).anomalies),
            )
            == []
        )

    later_delivery = make_delivery(
        1, make_payload(make_item(900, "2022-02-01")), number=2, day=9
    )
    run_batch(
        [
            later_delivery,
            make_delivery(2, make_payload(make_item(5)), day=1, force_refresh=True),
            make_delivery(3, "[]", number=5),
        ]
    )
    assert_results_up_to_date([100, 900])
    run_batch(
        [
            later_delivery,
            make_delivery(
                4, make_payload(make_item(11), make_item(500, "2022-03-01")), number=3
            ),
            make_delivery(5, make_payload(7), number=4),
        ]
    )
    assert_results_up_to_date([111, 500, 900])
    run_batch([later_delivery])
    run_batch(
        [make_delivery(6, make_payload(make_item(112, "2022-02-01")), number=2, day=8)]
    )
    assert_results_up_to_date([111, 112, 500])

    assert values(read_reports(warehouse), "delivery_id", "status") == [
        (None, "processed"),
        (4, "processed"),
        (5, "error"),
        (6, "processed"),
    ]
    assert values(warehouse.read(tables.REJECTED_DELIVERIES), "delivery_id") == [3]
