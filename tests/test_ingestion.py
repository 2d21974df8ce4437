"""Tests for report ingestion into the ledger. The malformed payloads and failing sources are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from ledgerloom import Service, tables
from ledgerloom.operators import payloads
from ledgerloom.operators.companies import company_statements, apply_latest_statements
from ledgerloom.operators.deliveries import get_fetch_requests
from ledgerloom.operators.payload_reader import as_text, read_payload
from ledgerloom.plans import ingest
from ledgerloom.sources.exports import write_text_files
from ledgerloom.sources.landing import landing_file_name, read_landing_folder
from tests.support import (
    NOW,
    company,
    make_delivery,
    diff_results,
    make_df,
    make_item,
    make_line,
    local_path,
    make_timestamp,
    money,
    month,
    make_payload,
    records,
    make_raw_report,
    values,
)


def drain_pending_reports(warehouse):
    with warehouse.transaction() as tx:
        return ingest.load_pending_reports(tx, NOW.date())


@pytest.fixture
def deliver(spark):
    def run_step(step, warehouse, deliveries):
        with warehouse.transaction() as tx:
            return step(tx, make_df(spark, tables.REPORT_DELIVERIES, deliveries))

    return run_step


def test_item_fields_are_cast_and_filled_with_defaults(warehouse_with):
    full_item = make_item(
        "-1.005",
        "2022-12-31T23:00:00-05:00",
        code="7",
        name="Ş",
        description=" d ",
        customerName="",
        extra=1,
    )
    warehouse = warehouse_with(
        raw_reports=[
            make_raw_report(
                1,
                make_payload(
                    full_item, {}, make_item("", "", accountName=None, Amount=5)
                ),
            )
        ]
    )
    drain_pending_reports(warehouse)
    assert values(
        warehouse.read(tables.LEDGER_LINES),
        "item_pos",
        "month",
        *tables.POSTING_COLUMNS,
    ) == [
        (
            0,
            month(12),
            date(2022, 12, 31),
            "2.2.1",
            "Marketing",
            "7",
            "Ş",
            " d ",
            "",
            money(-1.01),
        ),
        (1, date(2025, 4, 1), NOW.date(), "", "", "", "", "", None, 0),
        (2, date(2025, 4, 1), NOW.date(), "2.2.1", "", "", "", "", None, 0),
    ]


def test_numeric_amounts_are_parsed_without_precision_loss(warehouse_with):
    items_json = '[{"amount": 9999999999999999.99}, {"amount": 2.675}, {"amount": 1, "amount": 12e2}]'
    payload = '{"data": {"reportData": ' + items_json + "}}"
    warehouse = warehouse_with(raw_reports=[make_raw_report(1, payload)])
    drain_pending_reports(warehouse)
    assert values(warehouse.read(tables.LEDGER_LINES), "amount") == [
        money(2.68),
        1200,
        money("9999999999999999.99"),
    ]


def test_scientific_notation_preserves_cent_precision(spark):
    payload = '{"data": {"reportData": [{"amount": 1.23456789012345678e15}, {"amount": 1e400}]}}'
    items_df = payloads.parse_and_validate_items(
        make_df(spark, tables.RAW_REPORTS, [make_raw_report(1, payload)]), NOW.date()
    )
    assert values(items_df, "item_pos", "amount", "bad_amount") == [
        (None, 0, None),
        (0, money("1234567890123456.78"), None),
        (1, None, "1e400"),
    ]


JSON_FRAGMENTS = [
    '{"data":',
    '{"reportData":',
    *"[{}],: 1",
    "01",
    '"a"',
    '"data"',
    "null",
    "NaN",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(JSON_FRAGMENTS), max_size=4),
    strategies.integers(0, 37),
)
def test_payload_validation_matches_json_loads(fragments, offset):
    valid_payload = '{"data": {"reportData": [{}, 2]} }'
    payload = valid_payload[:offset] + "".join(fragments) + valid_payload[offset:]
    try:
        is_object = isinstance(json.loads(payload, parse_constant=int), dict)
    except ValueError:
        is_object = False
    assert read_payload(payload.encode(), list).is_valid == is_object


NESTED_VALUES = strategies.recursive(
    strategies.none()
    | strategies.booleans()
    | strategies.integers()
    | strategies.text(' ş"\\]\n', max_size=3),
    lambda children: strategies.lists(children)
    | strategies.dictionaries(strategies.text("a }", max_size=2), children),
    max_leaves=8,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    NESTED_VALUES,
    strategies.sampled_from(["", *JSON_FRAGMENTS]),
    strategies.integers(0, 60),
)
def test_nested_field_validation_and_serialization_match_stdlib_json(
    value, fragment, offset
):
    nested_json = json.dumps([value], indent=1)
    payload = (
        '{"data": {"reportData": [{"name": '
        + nested_json[:offset]
        + fragment
        + nested_json[offset:]
        + "}]}}"
    )
    result = read_payload(payload.encode(), list)
    try:
        expected = json.loads(payload, parse_constant=int)["data"]["reportData"][0][
            "name"
        ]
    except ValueError:
        assert not result.is_valid
    else:
        assert json.loads(result.items[0]["name"]) == expected
    if not fragment:
        assert as_text(result.items[0]["name"]).decode() == json.dumps(
            [value], ensure_ascii=False, separators=",:"
        )


def test_report_with_deeply_nested_values_is_valid_and_loads(warehouse_with):
    nested_json = '{"a":[' * 25_000 + "1.50" + "]}" * 25_000
    payload = make_payload(
        make_item(7, description="DEEP", unknown="DEEP"),
        companyName="Deep",
        logo="DEEP",
    ).replace('"DEEP"', nested_json)
    array_item_payload = make_payload("?").replace('"?"', f"[{nested_json}]")
    bodies = [
        f'{{"extra": {nested_json}, {payload[1:]}',
        payload.replace("1.50", "1.50,", 1),
        array_item_payload,
    ]
    deliveries = [
        make_delivery(number, body, number) for number, body in enumerate(bodies, 1)
    ]
    warehouse = warehouse_with(report_deliveries=deliveries)
    with warehouse.transaction() as tx:
        outcomes_df = ingest.append_deliveries(tx, tx.read(tables.REPORT_DELIVERIES))
    assert values(outcomes_df, "delivery_id", "outcome") == [
        (1, "stored"),
        (2, "rejected"),
        (3, "stored"),
    ]
    assert values(
        payloads.explode_items(warehouse.read(tables.RAW_REPORTS)), "description"
    ) == [None, nested_json]
    assert values(drain_pending_reports(warehouse), "status") == ["error", "processed"]
    assert values(warehouse.read(tables.LEDGER_LINES), "amount", "description") == [
        (7, nested_json)
    ]
    assert values(warehouse.read(tables.REJECTED_ITEMS), "problem", "raw_value") == [
        ("bad_item", f"[{nested_json}]")
    ]


def test_each_report_loads_atomically(warehouse_with):
    valid_payloads = [
        make_payload(make_item(), make_item()),
        "{}",
        '{"data": null}',
        '{"data": {"reportData": null}}',
        make_payload(),
    ]
    errors_by_payload = {
        make_payload(make_item(), make_item("abc", "2022-02-30")): [
            (1, "bad_amount", "abc"),
            (1, "bad_date", "2022-02-30"),
        ],
        make_payload(None, make_item(), "{}", [1]): [
            (0, "bad_item", "null"),
            (2, "bad_item", "{}"),
            (3, "bad_item", "[1]"),
        ],
        make_payload(make_item(True, 20220115)): [
            (0, "bad_amount", "true"),
            (0, "bad_date", "20220115"),
        ],
        make_payload(make_item(10**16)): [(0, "bad_amount", str(10**16))],
        '{"data": {"reportData": {}}}': [(-1, "bad_payload", "{}")],
        '{"data": {"reportData": "[]"}}': [(-1, "bad_payload", "[]")],
        '{"data": ""}': [(-1, "bad_payload", "")],
        **{
            payload: [(-1, "bad_payload", payload)]
            for payload in (
                "",
                "[]",
                "null",
                "{} trailing",
                make_payload(make_item())[:-1],
            )
        },
    }
    warehouse = warehouse_with(
        raw_reports=[
            make_raw_report(report_id, payload)
            for report_id, payload in enumerate(
                [*valid_payloads, *errors_by_payload], 1
            )
        ]
    )
    drain_pending_reports(warehouse)
    statuses = [
        status
        for _, status in values(ingest.read_reports(warehouse), "report_id", "status")
    ]
    assert statuses == ["processed"] * len(valid_payloads) + ["error"] * len(
        errors_by_payload
    )
    assert values(warehouse.read(tables.LEDGER_LINES), "source_report_id") == [1, 1]
    assert values(
        warehouse.read(tables.REJECTED_ITEMS),
        "report_id",
        "item_pos",
        "problem",
        "raw_value",
    ) == [
        (report_id, *error)
        for report_id, errors in enumerate(
            errors_by_payload.values(), len(valid_payloads) + 1
        )
        for error in errors
    ]


def test_loading_skips_already_loaded_reports_and_is_idempotent(warehouse_with):
    payload = make_payload(make_item(1), make_item(2))
    reports = [
        make_raw_report(1, payload),
        make_raw_report(2, payload),
        make_raw_report(3, payload, "error"),
        make_raw_report(4, payload, "PENDING"),
    ]
    warehouse = warehouse_with(
        raw_reports=reports, ledger_lines=[make_line(9, line_id=500)]
    )
    assert values(
        drain_pending_reports(warehouse), "report_id", "lines_added", "amount_added"
    ) == [(2, 2, 3)]
    assert (
        drain_pending_reports(warehouse).isEmpty()
        and not local_path(warehouse, "tables/raw_reports").exists()
    )
    assert [
        amount
        for _, amount in values(
            warehouse.read(tables.LEDGER_LINES), "line_id", "amount"
        )
    ] == [9, 1, 2]
    assert values(ingest.read_reports(warehouse), "report_id", "status", "payload") == [
        (report_id, status, payload)
        for report_id, status in enumerate(
            ["pending", "processed", "error", "PENDING"], 1
        )
    ]


def test_report_over_128_mib_is_stored_and_fully_loaded(warehouse_with):
    payload = make_payload(
        *(make_item(1, description=f"{i} {'x' * 7000}") for i in range(20_000)),
        companyName="Large",
    )
    assert len(payload) > 128 * 2**20
    warehouse = warehouse_with(
        companies=[company()],
        report_deliveries=[
            make_delivery(1, payload),
            make_delivery(2, payload + "]", 2),
        ],
    )
    with warehouse.transaction() as tx:
        outcomes_df = ingest.append_deliveries(tx, tx.read(tables.REPORT_DELIVERIES))
        ingest.enrich_companies(tx)
    assert values(outcomes_df, "delivery_id", "outcome") == [
        (1, "stored"),
        (2, "rejected"),
    ]
    assert values(drain_pending_reports(warehouse), "lines_added") == [20_000]
    assert values(warehouse.read(tables.COMPANIES), "name") == ["Large"]


def test_explode_items_preserves_raw_values(spark):
    payload = make_payload(
        make_item(" 1,5 "),
        "stray",
        make_item(120.5, description={"a": [1]}),
        make_item(None),
    )
    exploded_df = payloads.explode_items(
        make_df(
            spark,
            tables.RAW_REPORTS,
            [make_raw_report(1, payload), make_raw_report(2, "[]")],
        )
    )
    assert values(
        exploded_df, "item_pos", "account_name", "description", "amount_text"
    ) == [
        (0, "Marketing", None, " 1,5 "),
        (1, None, None, None),
        (2, "Marketing", '{"a":[1]}', "120.5"),
        (3, "Marketing", None, None),
    ]


def test_key_profile_counts_duplicate_keys_and_rows_once(spark):
    duplicated_delivery = make_delivery(
        1,
        '{"data": {"reportData": [{"amount": 1, "amount": "", "Tax": {"rate": 1}}, 5, {"amount": null}]}}',
    )
    deliveries = [
        duplicated_delivery,
        duplicated_delivery,
        make_delivery(2, make_payload({"amount": 0}), day=1, company_id=None),
        make_delivery(3, "<html>"),
    ]
    profile_df = payloads.profile_item_keys(
        make_df(spark, tables.REPORT_DELIVERIES, deliveries)
    )
    assert values(profile_df, *profile_df.columns) == [
        ("Tax", 1, 0, 1, make_timestamp(2), False),
        ("amount", 3, 2, 2, make_timestamp(1), True),
    ]


def test_append_stores_first_valid_delivery_per_new_period(warehouse_with, deliver):
    warehouse = warehouse_with(
        raw_reports=[make_raw_report(2, status="error")],
        ledger_lines=[make_line(1, source_report_id=90_000)],
    )
    first_valid_delivery = make_delivery(3, ' {"n": 3} ', day=3)
    deliveries = [
        make_delivery(1, "[]", day=1),
        make_delivery(2, day=4, force_refresh=True),
        first_valid_delivery,
        first_valid_delivery,
        make_delivery(4, day=3),
        make_delivery(5, number=2),
        make_delivery(6, None, period_end=None),
        make_delivery(7, ""),
    ]
    outcomes_df = deliver(ingest.append_deliveries, warehouse, deliveries)
    expected = [
        "rejected",
        "duplicate",
        "stored",
        "duplicate",
        "already_stored",
        "rejected",
        "rejected",
    ]
    assert values(outcomes_df, "delivery_id", "outcome") == list(enumerate(expected, 1))

    assert "stored" not in values(
        deliver(ingest.append_deliveries, warehouse, deliveries), "outcome"
    )
    new_reports_df = warehouse.read(tables.RAW_REPORTS).where("report_id > 90000")
    assert values(new_reports_df, "payload", "status", "ingested_at") == [
        (first_valid_delivery["body"], "pending", make_timestamp(3))
    ]
    assert values(
        warehouse.read(tables.REJECTED_DELIVERIES), "delivery_id", "reject_reason"
    ) == [
        (1, "bad_json"),
        (6, "missing_key"),
        (7, "no_body"),
    ]


def test_latest_forced_delivery_replaces_report_and_lines_idempotently(
    warehouse_with, deliver
):
    reports = [
        make_raw_report(1, status="processed"),
        make_raw_report(2, status="processed"),
    ]
    warehouse = warehouse_with(
        raw_reports=reports,
        ledger_lines=[make_line(10), make_line(20, source_report_id=2)],
    )
    deliveries = [
        make_delivery(1, make_payload(make_item(11)), force_refresh=True),
        make_delivery(2, make_payload(make_item(12)), force_refresh=True),
        make_delivery(3, make_payload(make_item(13)), day=9),
        make_delivery(4, "cut off", day=9, force_refresh=True),
        make_delivery(5, make_payload(make_item(21)), number=2),
        make_delivery(6, make_payload(make_item(31)), number=3),
    ]
    upserted_df = deliver(ingest.merge_deliveries, warehouse, deliveries)
    assert values(upserted_df, "delivery_id", "action") == [
        (2, "replaced"),
        (6, "added"),
    ]
    drain_pending_reports(warehouse)
    assert deliver(ingest.merge_deliveries, warehouse, deliveries).isEmpty()
    assert deliver(ingest.merge_deliveries, warehouse, deliveries[:1]).isEmpty()
    assert values(warehouse.read(tables.LEDGER_LINES), "amount") == [12, 20, 31]
    assert warehouse.read(tables.RAW_REPORTS).count() == 3


def test_register_companies_inserts_each_new_company_once(warehouse_with, deliver):
    warehouse = warehouse_with(companies=[company()])
    deliveries = [
        make_delivery(delivery_id, company_id=company_id)
        for delivery_id, company_id in enumerate(["acme", "ACME", "ACME", None])
    ]
    for _ in range(2):
        deliver(
            lambda tx, df: ingest.register_companies(tx, df, NOW), warehouse, deliveries
        )
    assert values(
        warehouse.read(tables.COMPANIES), "company_id", "name", "created_at"
    ) == [
        ("ACME", "Unknown", NOW),
        ("acme", "Acme", make_timestamp(1)),
    ]


def test_name_and_business_model_each_use_latest_non_empty_value(spark):
    reports = [
        make_raw_report(1, make_payload(companyName="Old", businessModelName="Retail")),
        make_raw_report(
            2,
            '{"data": {"companyInfo": {"companyName": " ", "businessModelName": ""}, "reportData": 5}}',
            "error",
        ),
        make_raw_report(3, make_payload(companyName=None)),
        make_raw_report(4, make_payload(companyName="Cut off")[:-1]),
    ]
    companies_df = make_df(
        spark, tables.COMPANIES, [company(), company("quiet", "Quiet")]
    )
    enriched_df = apply_latest_statements(
        companies_df, company_statements(make_df(spark, tables.RAW_REPORTS, reports))
    )
    assert values(enriched_df, "name", "business_model", "changed") == [
        (" ", "Retail", True),
        ("Quiet", None, False),
    ]


def test_fetch_deduplicates_calls_by_company_and_retries_failures_later(
    spark, warehouse_with, tmp_path
):
    call_log_path = tmp_path / "calls"

    def fake_fetch(company_id):
        with call_log_path.open("a") as log_file:
            log_file.write(f"{company_id}\n")
        if company_id == "down":
            raise ConnectionError("no route")
        return "{}"

    warehouse = warehouse_with(
        raw_reports=[make_raw_report(1, "old"), make_raw_report(2, "old")],
        ledger_lines=[make_line(1)],
    )
    deliveries = [
        make_delivery(1, force_refresh=True),
        make_delivery(2, number=2),
        make_delivery(3, number=3),
        make_delivery(4, company_id="down"),
    ]
    requests_df = get_fetch_requests(
        make_df(spark, tables.REPORT_DELIVERIES, deliveries)
    )
    outcomes_df = ingest.fetch_reports(
        warehouse, requests_df, Service(fake_fetch, attempts=2, pause_seconds=0), NOW
    )
    assert values(outcomes_df, "outcome") == ["failed", "fetched", "fetched", "skipped"]
    assert sorted(call_log_path.read_text().split()) == ["acme", "down", "down"]
    assert values(warehouse.read(tables.RAW_REPORTS), "payload") == ["old", "{}", "{}"]
    assert warehouse.read(tables.LEDGER_LINES).isEmpty()
    assert values(warehouse.read(tables.FAILED_FETCHES), "error") == [
        "ConnectionError: no route"
    ]

    ingest.fetch_reports(
        warehouse,
        warehouse.read(tables.FAILED_FETCHES),
        Service(lambda company_id: "{}"),
        NOW,
    )
    assert warehouse.read(tables.FAILED_FETCHES).isEmpty()
    assert values(warehouse.read(tables.COMPANIES), "company_id") == ["acme", "down"]


def test_deliveries_round_trip_through_landing_folder(spark, tmp_path):
    company_ids = ["a_b", "../up", "Şirket 100%+", "", "x.json"]
    bodies = ['{\r\n "a": "ş🙂"\n}\n', "<html>", "\N{BYTE ORDER MARK}{}", " ", "{}"]
    deliveries = [
        make_delivery(
            delivery_id,
            body,
            company_id=company_id,
            channel="file",
            force_refresh=False,
        )
        for delivery_id, (company_id, body) in enumerate(zip(company_ids, bodies), -1)
    ]
    deliveries[0]["received_at"] = make_timestamp(2).replace(microsecond=123456)
    deliveries_df = make_df(spark, tables.REPORT_DELIVERIES, deliveries)
    files_df = deliveries_df.select(
        landing_file_name().alias("path"), F.col("body").alias("text")
    )
    landing_dir = str(tmp_path / "landing zone")
    assert write_text_files(files_df, landing_dir).isEmpty()
    assert (
        diff_results(
            records(read_landing_folder(spark, landing_dir).drop("size_bytes")),
            records(deliveries_df),
        )
        == []
    )


def test_landing_folder_scan_tolerates_unexpected_files(warehouse_with, tmp_path):
    (tmp_path / "notes.json").write_text("{}")
    (tmp_path / "notes.txt").write_text("{}")
    (tmp_path / "1_2022-01-01_2022-01-28_0_acme.json").write_bytes(b'{"a": "\xff"}')
    files_df = ingest.inspect_landing_folder(
        warehouse_with(raw_reports=[make_raw_report(1)]), str(tmp_path)
    )
    assert values(
        files_df, "company_id", "size_bytes", "is_valid", "item_count", "already_stored"
    ) == [
        (None, 2, True, 0, False),
        ("acme", 10, False, None, True),
    ]
