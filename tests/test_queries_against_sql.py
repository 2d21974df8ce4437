"""Check that every built-in query expressible in SQL returns the same rows as its reference SQL.

For queries with free-text columns, ``<query>_facts.sql`` covers the remaining columns.
"""

from __future__ import annotations

import inspect

import pytest

from ledgerloom.operators import scope
from ledgerloom.queries import (
    anomalies,
    audits,
    counterparties,
    explanations,
    ingestion,
    reports,
)
from ledgerloom.queries.plain_sql import SqlFiles
from tests.support import diff_against_sql

SQL = SqlFiles()

QUERIES = [
    function
    for module in (ingestion, audits, anomalies, counterparties, explanations, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and (name in SQL or f"{name}_facts" in SQL)
]

SCOPED_QUERIES = [
    audits.overlapping_reports,
    counterparties.anomaly_transactions,
    counterparties.change_drivers,
    counterparties.metric_drilldown,
    reports.anomaly_details,
    reports.month_view,
    ingestion.ledger_full_run,
    ingestion.changed_company_refresh,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert (
        diff_against_sql(query(spark, medium_data), SQL, query.__name__, medium_data)
        == []
    )


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(scope, "MAX_PUSHED_KEYS", 0)
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
