from __future__ import annotations

from ledgerloom import Analysis, Scope, Warehouse, tables
from ledgerloom.plans import results
from ledgerloom.plans.maintenance import purge_anomalies
from ledgerloom.queries import anomalies
from tests.support import (
    NOW,
    diff_results,
    make_df,
    make_highlight,
    make_timestamp,
    month,
    make_monthly_lines,
    records,
    make_registered_anomaly,
    make_kpi_key,
    update,
    values,
)

RISING_LINES = make_monthly_lines([100, 200, 400, 800])


def test_anomaly_upsert_preserves_ids_and_statuses(spark, data_with, tmp_path):
    data_dir = data_with(
        ledger_lines=RISING_LINES,
        anomaly_register=[
            make_registered_anomaly(7, 1),
            make_registered_anomaly(8, 2, "muted"),
        ],
    )
    merged_df = anomalies.anomaly_upsert(spark, data_dir, str(tmp_path))
    assert values(
        merged_df, "month", "action", "stored_id", "status", "created_at", "curr_value"
    ) == [
        (month(1), "kept", 7, "open", make_timestamp(1), None),
        (month(2), "updated", 8, "muted", make_timestamp(1), 200),
        (month(3), "inserted", None, "open", NOW, 400),
        (month(4), "inserted", None, "open", NOW, 800),
    ]
    warehouse = Warehouse.over(spark, data_dir, str(tmp_path))
    stored_rows = records(warehouse.read(tables.ANOMALY_REGISTER))
    ids = sorted({row["anomaly_id"] for row in stored_rows})
    assert ids[:2] == [7, 8] and len(ids) == len(stored_rows) == 4

    anomalies.anomaly_upsert(spark, data_dir, str(tmp_path), run_time=make_timestamp(9))
    assert (
        diff_results(records(warehouse.read(tables.ANOMALY_REGISTER)), stored_rows)
        == []
    )


def test_latest_valid_status_update_is_retained_across_runs(spark, warehouse_with):
    warehouse = warehouse_with(
        anomaly_register=[make_registered_anomaly(n, n) for n in (1, 2, 3)]
    )
    first_batch = [
        update(2, 1, "muted", day=5),
        update(1, 1, "confirmed", day=5),
        update(3, 1, "MUTED", day=9),
    ]
    first_batch += [update(4, 2, None), update(5, 99, "open"), update(5, 99, "open")]
    for batch in (
        first_batch,
        [update(6, 1, "open", day=4), update(7, 3, "confirmed")],
        first_batch,
    ):
        with warehouse.transaction() as tx:
            results.apply_status_updates(
                tx, make_df(spark, tables.STATUS_UPDATES, batch)
            )
    assert values(
        warehouse.read(tables.ANOMALY_REGISTER), "anomaly_id", "status", "created_at"
    ) == [
        (1, "muted", make_timestamp(1)),
        (2, "open", make_timestamp(1)),
        (3, "confirmed", make_timestamp(1)),
    ]
    assert values(
        warehouse.read(tables.REJECTED_UPDATES), "update_id", "reject_reason"
    ) == [
        (3, "bad_status"),
        (4, "bad_status"),
        (5, "unknown_anomaly"),
    ]


def test_purge_deletes_stale_open_anomalies_and_child_rows(warehouse_with):
    warehouse = warehouse_with(
        ledger_lines=RISING_LINES,
        anomaly_register=[
            make_registered_anomaly(1, 1),
            make_registered_anomaly(2, 2),
            make_registered_anomaly(8, 8, "muted"),
        ],
        anomaly_highlights=[make_highlight(n, "de", "Text") for n in (1, 2, 8, 9)],
        anomaly_contributors=[make_kpi_key(n) | {"label": "x"} for n in (1, 2)],
    )
    result_df = purge_anomalies(warehouse, Analysis(warehouse))
    assert values(result_df, *result_df.columns) == [
        (1, "open", True, 1, 1, 0, 0),
        (2, "open", False, 0, 0, 1, 1),
        (8, "muted", False, 0, 0, 1, 0),
    ]
    assert values(warehouse.read(tables.ANOMALY_HIGHLIGHTS), "month") == [
        month(2),
        month(8),
    ]
    assert values(
        purge_anomalies(warehouse, Analysis(warehouse)), "anomaly_id", "deleted"
    ) == [(2, False), (8, False)]


def test_scoped_purge_does_not_affect_other_companies(spark, warehouse_with):
    warehouse = warehouse_with(
        anomaly_register=[
            make_registered_anomaly(1),
            make_registered_anomaly(2, company_id="other"),
        ],
        anomaly_highlights=[
            make_highlight(1, "tr", "a"),
            make_highlight(1, "tr", "b", company_id="other"),
        ],
    )
    purge_anomalies(
        warehouse, Analysis(warehouse, scope=Scope.of_companies(spark, ["acme"]))
    )
    assert values(warehouse.read(tables.ANOMALY_REGISTER), "anomaly_id") == [2]
    assert values(warehouse.read(tables.ANOMALY_HIGHLIGHTS), "text") == ["b"]


def test_month_filter_preserves_baseline_history(spark, data_with):
    data_dir = data_with(
        ledger_lines=RISING_LINES + make_monthly_lines([1, 1, 9], company_id="other")
    )
    anomalies_df = anomalies.anomalies_for_month(
        spark, data_dir, "acme", month(3).replace(day=17)
    )
    assert values(anomalies_df, "severity_rank", "curr_value", "pct_change") == [
        (1, 400, 100)
    ]


def test_inbox_applies_status_filter_before_limit(spark, data_with):
    data_dir = data_with(
        ledger_lines=RISING_LINES,
        anomaly_register=[
            make_registered_anomaly(1, 4),
            make_registered_anomaly(2, 4, "muted"),
        ],
    )
    assert values(
        anomalies.anomalies_for_company(spark, data_dir, limit=1), "month"
    ) == [month(3)]
    assert values(
        anomalies.anomalies_for_company(spark, data_dir, None, 2), "list_rank", "month"
    ) == [
        (1, month(4)),
        (2, month(3)),
    ]
