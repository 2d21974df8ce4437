"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerloom import Analysis, Scope, Warehouse
from ledgerloom.operators import scope, skew
from ledgerloom.operators.month_views import join_responses
from ledgerloom.operators.reconciliation import find_shared_postings
from ledgerloom.plans.maintenance import import_seeds
from ledgerloom.plans.results import apply_status_updates
from ledgerloom.queries import anomalies, audits, counterparties, ingestion, reports
from ledgerloom.sources.warehouse import Transaction
from ledgerloom.streaming.deliveries import stream_reports
from ledgerloom.tables import (
    LATEST_DECISIONS,
    LEDGER_LINES,
    MONTHLY_KPIS,
    REPORT_DELIVERIES,
    STATUS_UPDATES,
    all_tables,
)
from tests.support import (
    company,
    make_delivery,
    make_df,
    make_line,
    make_registered_anomaly,
    make_raw_report,
    make_kpi_series,
    list_table_files,
    update,
    values,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def with_settings(spark):
    original_settings = {}

    def apply_settings(settings):
        original_settings.update({name: spark.conf.get(name) for name in settings})
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def operators(plan):
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("query", [anomalies.kpi_signals, anomalies.anomaly_episodes])
def test_metrics_and_signals_use_one_column_pruned_scan_and_two_shuffles(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert (operators(plan).count("Scan"), operators(plan).count("Exchange")) == (1, 2)
    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "company_id",
        "month",
        "account_code",
        "account_name",
        "coa_name",
        "amount",
    ]


def test_company_filter_is_pushed_down_to_ledger_scan(spark, small_data, plan_of):
    scoped_df = Analysis(
        Warehouse.over(spark, small_data), scope=Scope.of_companies(spark, ["acme"])
    ).kpis
    for df in (scoped_df, anomalies.anomalies_for_month(spark, small_data, "acme")):
        assert re.search(
            r"ledger_lines.parquet\]\nPushedFilters: .*EqualTo\(company_id,acme\)",
            plan_of(df),
        )


def test_payload_is_parsed_once(spark, small_data, plan_of):
    assert (
        operators(plan_of(ingestion.payload_explode(spark, small_data))).count(
            "MapInArrow"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.report_markdown,
        reports.anomaly_details,
        audits.near_duplicate_postings,
        audits.overlapping_reports,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_products(
    spark, small_data, plan_of, query
):
    operator_names = " ".join(operators(plan_of(query(spark, small_data))))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator_names)


def test_window_group_limit_precedes_shuffle_without_broadcast(
    spark, small_data, plan_of, with_settings, monkeypatch
):
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 0)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    operator_names = operators(
        plan_of(counterparties.evidence_transactions(spark, small_data))
    )
    assert "BroadcastExchange" not in operator_names
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")


def test_only_shared_postings_are_candidates_for_pairing(spark):
    unique_lines = [
        make_line(number, source_report_id=number % 40) for number in range(400)
    ]
    lines = make_df(
        spark, LEDGER_LINES, [*unique_lines, make_line(7, source_report_id=9)]
    )
    shared_df = find_shared_postings(
        lines, lines.select("source_report_id", "company_id").distinct()
    )
    assert values(shared_df, "source_report_id", "amount") == [(7, 7), (9, 7)]


def test_status_update_batch_shuffles_only_affected_anomalies(
    spark, warehouse_with, plan_of, with_settings, monkeypatch
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = warehouse_with(
        anomaly_register=[make_registered_anomaly(1)],
        latest_decisions=[{"anomaly_id": 2}],
    )
    upserts = {}
    monkeypatch.setattr(
        Transaction,
        "upsert",
        lambda tx, table, rows, on=None: upserts.update({table: rows}),
    )
    with warehouse.transaction() as tx:
        apply_status_updates(
            tx,
            make_df(spark, STATUS_UPDATES, [update(n, n, "muted") for n in range(20)]),
        )
    operator_names = " ".join(operators(plan_of(upserts[LATEST_DECISIONS]))).replace(
        "LocalTableScan", ""
    )
    assert [
        ("BroadcastHashJoin" in scan.partition(" Exchange")[0])
        for scan in operator_names.split("Scan")[1:]
    ] == [True] * 2


def find_unpruned_shuffle_sources(node, is_shuffled=False):
    """Return the paths of Parquet scans that feed a shuffle with no broadcast join in between."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return find_unpruned_shuffle_sources(node.executedPlan())
    if node.nodeName().startswith("Scan parquet"):
        return (
            [node.relation().location().rootPaths().head().toString()]
            if is_shuffled
            else []
        )
    is_shuffled = node.nodeName() == "Exchange" or (
        is_shuffled and node.nodeName() != "BroadcastHashJoin"
    )
    children = map(node.children().apply, range(node.children().size()))
    return [
        path
        for child in children
        for path in find_unpruned_shuffle_sources(child, is_shuffled)
    ]


@pytest.fixture
def lopsided(spark, with_settings):
    """Return a skewed DataFrame in which a third of the rows share one key.

    Disables automatic broadcast joins and lowers the AQE size thresholds so Spark treats the data as large.
    """
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    return spark.range(90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 6) AS key"
    )


def max_partition_share(df):
    partition_counts = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("id")).collect()
    )
    assert sum(row[1] for row in partition_counts) == 90_000
    return max(row[1] for row in partition_counts) / 90_000


def test_salted_join_spreads_hot_key_across_partitions(lopsided):
    salted_df = skew.with_salt(lopsided, "id")
    groups_df = salted_df.groupBy("key").agg(skew.salt_bitmask())
    assert max_partition_share(skew.join_salted(salted_df, groups_df, ["key"])) < 0.06


def test_hot_key_is_split_in_lookup_join_and_scope_filter(lopsided, monkeypatch):
    assert (
        max_partition_share(
            lopsided.join(
                skew.prepare_for_skew_join(lopsided.groupBy("key").count()), "key"
            )
        )
        < 0.06
    )
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 0)
    assert max_partition_share(Scope.of(lopsided, ["key"]).keep(lopsided)) < 0.06


def test_join_responses_spreads_hot_key_without_aqe(lopsided, with_settings):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    responses_df = lopsided.select("key").distinct().withColumn("view", F.lit("{}"))
    assert (
        max_partition_share(
            join_responses(lopsided.withColumn("request_id", F.col("id")), responses_df)
        )
        < 0.06
    )


@pytest.mark.parametrize(
    ("ledger_bytes", "buckets", "shuffles"),
    [(1 << 26, 8, 0), (1 << 26, 64, 1), (1000, 8, 1)],
)
def test_result_write_skips_shuffle_for_large_ledger_with_few_buckets(
    spark, plan_of, monkeypatch, tmp_path, ledger_bytes, buckets, shuffles
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=buckets)
    plans = []
    original_write = DataFrameWriter.parquet
    warehouse.ledger_bytes = ledger_bytes
    rows = [
        row
        for number in range(12)
        for row in make_kpi_series([number], company_id=f"company-{number}")
    ]

    def capture_plan_and_write(writer, *args, **options):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with warehouse.transaction() as tx:
        tx.append(MONTHLY_KPIS, make_df(spark, MONTHLY_KPIS, rows))
        tx.upsert(
            MONTHLY_KPIS,
            make_df(spark, MONTHLY_KPIS, make_kpi_series([12], company_id="company-0")),
        )
    assert operators(plans[0]).count("Exchange") == shuffles
    assert sorted(values(warehouse.read(MONTHLY_KPIS), "value")) == list(range(1, 13))
    assert values(
        warehouse.lookup(MONTHLY_KPIS, Scope.of_companies(spark, ["company-7"])),
        "value",
    ) == [7]
    assert all(name.endswith(".zstd.parquet") for name in list_table_files(warehouse))
