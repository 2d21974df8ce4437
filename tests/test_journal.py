"""Tests for batching and crash recovery of external service calls. All services are fakes."""

from __future__ import annotations

import time

import pytest
from pyspark.errors import PythonException

from ledgerloom import HostedModel, Service, tables
from ledgerloom.plans.ingest import fetch_reports
from ledgerloom.sources.journal import Journal
from tests.support import (
    NOW,
    make_df,
    local_path,
    make_period_key,
    make_kpi_key,
    values,
)


def list_pointer_files(warehouse):
    return sorted(local_path(warehouse, "pointers").glob("*.json"))


def make_requests_df(spark, num_companies):
    rows = [
        {**make_period_key(1, f"company-{i}"), "forced": True}
        for i in range(num_companies)
    ]
    return make_df(spark, tables.FAILED_FETCHES, rows)


def make_fail_once_function(call_log_path, fatal_call):
    """Return a function that logs its calls and crashes its task on call number ``fatal_call``.

    It sleeps before crashing to give the concurrent chunk time to finish.
    """

    def fail_once(text):
        with call_log_path.open("a") as log_file:
            log_file.write(f"{text}\n")
        logged_calls = call_log_path.read_text().split()
        if (
            logged_calls[fatal_call - 1 : fatal_call] == [text]
            and logged_calls.count(text) == 1
        ):
            time.sleep(8)
            raise KeyboardInterrupt
        return "{}"

    return fail_once


def test_fetch_commits_once_with_same_pointer_size_regardless_of_batch_count(
    spark, warehouse_with
):
    pointer_sizes = []
    for chunk_size in (100, 2):
        warehouse = warehouse_with()
        source = Service(lambda company_id: "{}", concurrency=2, chunk_size=chunk_size)
        assert (
            values(
                fetch_reports(warehouse, make_requests_df(spark, 24), source, NOW),
                "outcome",
            )
            == ["fetched"] * 24
        )
        (pointer_file,) = list_pointer_files(warehouse)
        pointer_sizes.append(pointer_file.stat().st_size)
    journal_files = list(local_path(warehouse, "journals").rglob("*.parquet"))
    assert (
        pointer_sizes[0] == pointer_sizes[1]
        and len(journal_files) > 6
        and len({path.parent for path in journal_files}) == 1
    )


def test_interrupted_fetch_retries_only_the_unfinished_chunk(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with()
    requests_df = make_requests_df(spark, 8)
    call_log_path = tmp_path / "calls"
    source = Service(
        make_fail_once_function(call_log_path, fatal_call=8),
        concurrency=2,
        chunk_size=4,
    )
    with pytest.raises(PythonException, match="KeyboardInterrupt"):
        fetch_reports(warehouse, requests_df, source, NOW)
    journaled_ids = values(
        spark.read.parquet(warehouse.path("journals/fetched_reports/0")), "company_id"
    )
    assert 0 < len(journaled_ids) < 8 and not list_pointer_files(warehouse)

    assert (
        values(fetch_reports(warehouse, requests_df, source, NOW), "outcome")
        == ["fetched"] * 8
    )
    assert sorted(call_log_path.read_text().split()[8:] + journaled_ids) == values(
        requests_df, "company_id"
    )

    refetched_df = fetch_reports(
        warehouse, requests_df, Service(lambda company_id: '{"new": true}'), NOW
    )
    assert (
        values(refetched_df, "payload")
        == values(warehouse.read(tables.RAW_REPORTS), "payload")
        == ['{"new": true}'] * 8
    )


def test_interruption_loses_only_replies_from_the_in_flight_chunk(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with()
    call_log_path = tmp_path / "calls"
    prompts_df = make_df(
        spark,
        tables.PROMPTS,
        [{**make_kpi_key(i), "prompt": str(i)} for i in range(1, 41)],
    )
    model = HostedModel(
        Service(
            make_fail_once_function(call_log_path, fatal_call=25),
            concurrency=2,
            chunk_size=5,
        ),
        warehouse,
    )
    with pytest.raises(PythonException, match="KeyboardInterrupt"):
        model.answer(prompts_df, "detection")
    num_lost_replies = (
        len(call_log_path.read_text().split())
        - spark.read.parquet(warehouse.path("journals/detection_replies/0")).count()
    )

    assert values(model.answer(prompts_df, "detection"), "body") == ["{}"] * 40
    assert len(call_log_path.read_text().split()) == 40 + num_lost_replies < 50
    assert (
        len(list_pointer_files(warehouse))
        == len(warehouse.folders(tables.MODEL_REPLIES))
        == 1
    )
    assert len(set(values(warehouse.read(tables.MODEL_REPLIES), "reply_id"))) == 40


def run_and_count_chunks(spark, warehouse, num_requests, **options):
    """Send requests to an echo service, assert each has exactly one journaled response, and return the chunk count."""
    requests_df = spark.range(num_requests, numPartitions=7).selectExpr(
        "id", "string(id) AS question"
    )
    journal = Journal(warehouse, "echoes")
    responses_df = Service(lambda text: f"<{text}>", concurrency=2, **options).ask(
        requests_df, "question", journal
    )
    assert sorted(journal.read(responses_df.schema).collect()) == [
        (n, f"<{n}>", None) for n in range(num_requests)
    ]
    return len(list(local_path(warehouse, "journals").rglob("*.parquet")))


def test_fast_service_is_called_in_few_chunks(spark, warehouse_with):
    assert run_and_count_chunks(spark, warehouse_with(), 6000) <= 10


def test_chunks_stay_small_when_service_exceeds_chunk_seconds(spark, warehouse_with):
    assert run_and_count_chunks(spark, warehouse_with(), 600, chunk_seconds=0.001) == 6
