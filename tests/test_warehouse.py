from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom import Scope, Warehouse
from ledgerloom.operators import merges
from ledgerloom.operators.identifiers import assign_ids, fill_ids, reserved_id
from ledgerloom.plans.maintenance import compact
from ledgerloom.session import materialize, get_checkpoint_dir
from ledgerloom.sources.partitions import compute_bucket_count
from ledgerloom.tables import COMPANIES, LEDGER_LINES, RAW_REPORTS
from tests.support import (
    company,
    make_df,
    make_line,
    month,
    make_monthly_lines,
    list_other_bucket_files,
    make_raw_report,
    started_jobs,
    list_table_files,
    unreadable,
    values,
)


def names(store):
    return values(store.read(COMPANIES), "company_id", "name")


def companies(spark, *pairs):
    return make_df(spark, COMPANIES, [company(*pair) for pair in pairs])


def test_table_is_initially_seeded_or_empty(warehouse_with):
    warehouse = warehouse_with(companies=[company("a", "A")])
    assert names(warehouse) == [("a", "A")]
    assert warehouse.read(LEDGER_LINES).columns == LEDGER_LINES.columns
    assert warehouse.read(LEDGER_LINES).isEmpty()


def test_missing_seed_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.over(spark, str(tmp_path / "mistyped"))


def test_writes_apply_in_order(spark, warehouse_with):
    warehouse = warehouse_with(
        companies=[company("a", "A"), company("b", "B"), company("c", "C")]
    )
    with warehouse.transaction() as tx:
        tx.upsert(COMPANIES, companies(spark, ("a", "A2"), ("d", "D")))
        tx.delete(COMPANIES, companies(spark, ("x", "B"), ("x", "D")).select("name"))
        tx.append(COMPANIES, companies(spark, ("e", "B")))
        assert names(tx) == [("a", "A2"), ("c", "C"), ("e", "B")]
        assert values(tx.written(COMPANIES), "company_id") == ["e"]
    with warehouse.transaction() as tx:
        tx.replace(
            COMPANIES,
            companies(spark, ("a", "A3")),
            companies(spark, ("a",), ("c",)).select("company_id"),
        )
    assert names(warehouse) == [("a", "A3"), ("e", "B")]
    with warehouse.transaction() as tx:
        tx.replace(COMPANIES, companies(spark, ("z", "Z")))
    assert names(warehouse) == [("z", "Z")]


def test_readers_have_snapshot_isolation(spark, warehouse_with):
    warehouse = warehouse_with(companies=[company("a", "A")])
    snapshot_df = warehouse.read(COMPANIES)
    with warehouse.transaction() as tx:
        tx.upsert(COMPANIES, companies(spark, ("a", "A2")))
        assert names(tx) == [("a", "A2")]
        assert names(warehouse) == [("a", "A")]
    assert names(warehouse) == [("a", "A2")]
    assert values(snapshot_df, "name") == ["A"]


def test_failed_write_rolls_back_transaction(spark, warehouse_with):
    warehouse = warehouse_with(companies=[company("a", "A")])
    failing_df = make_df(spark, RAW_REPORTS, [make_raw_report(1)]).withColumn(
        "status", F.raise_error("no room").cast("string")
    )
    with pytest.raises(Exception, match="no room"), warehouse.transaction() as tx:
        tx.append(COMPANIES, companies(spark, ("b", "B")))
        tx.append(RAW_REPORTS, failing_df)
    assert names(warehouse) == [("a", "A")]

    with warehouse.transaction() as tx:
        tx.upsert(COMPANIES, companies(spark, ("c", "C")))
    assert names(warehouse) == [("a", "A"), ("c", "C")]


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse_with):
    warehouse = warehouse_with()
    with warehouse.transaction() as outer_tx:
        outer_tx.append(RAW_REPORTS, make_df(spark, RAW_REPORTS, [make_raw_report(1)]))
        with warehouse.transaction() as inner_tx:
            inner_tx.append(COMPANIES, companies(spark, ("a", "A")))
    assert names(warehouse) == [("a", "A")]
    assert warehouse.read(RAW_REPORTS).count() == 1


def test_append_rejects_missing_columns(spark, warehouse_with):
    with pytest.raises(ValueError, match="name"), warehouse_with().transaction() as tx:
        tx.append(COMPANIES, companies(spark, ("a", "A")).drop("name"))


def test_merges_work_as_standalone_dataframe_transforms(spark):
    def make_amounts_df(*rows):
        return spark.createDataFrame(rows, "name string, amount int")

    target_df = make_amounts_df(
        ("a", 1), ("a", 2), ("b", 3), ("b", None), ("c", 4), (None, 5)
    )
    source_df = make_amounts_df(("a", 7), ("d", 8))
    keys = Scope(make_amounts_df(("a", 0), ("a", 0), ("b", 3), (None, 5)))
    predicate = F.col("amount") > 1
    assert values(
        merges.upsert_rows(target_df, Scope(source_df), ["name"]), "amount"
    ) == [None, 3, 4, 5, 7, 8]
    assert values(merges.delete_rows(target_df, keys), "amount") == [None, 1, 2, 4, 5]
    assert values(
        merges.replace_rows(target_df, source_df, keys, ["name"]), "amount"
    ) == [4, 5, 7, 8]
    assert values(
        merges.replace_rows(target_df, source_df, keys, ["name"], where=predicate),
        "amount",
    ) == [None, 1, 4, 5, 7, 8]
    assert values(
        merges.replace_rows(target_df, source_df, None, where=predicate), "amount"
    ) == [None, 1, 7, 8]
    assert values(merges.replace_rows(target_df, source_df, None), "amount") == [7, 8]


def test_upsert_rewrites_only_affected_partition_and_reads_remain_plain_scans(
    spark, warehouse_with
):
    warehouse = warehouse_with()
    lines = [
        make_line(1, month(1), line_id=5),
        make_line(2, month(2)),
        make_line(3, month(13)),
        make_line(4, company_id="other"),
    ]
    with warehouse.transaction() as tx:
        tx.append(LEDGER_LINES, make_df(spark, LEDGER_LINES, lines))
    files_before = list_table_files(warehouse)
    (affected_file,) = [
        path
        for path in files_before - list_other_bucket_files(warehouse, "acme")
        if "year=2022" in path
    ]
    corrected_df = make_df(spark, LEDGER_LINES, [make_line(6, month(9), line_id=5)])
    with unreadable(files_before - {affected_file}), warehouse.transaction() as tx:
        tx.upsert(LEDGER_LINES, corrected_df)
    with started_jobs(spark) as jobs:
        ledger_df = warehouse.read(LEDGER_LINES)
    assert (
        files_before - list_table_files(warehouse) == {affected_file}
        and values(ledger_df, "amount") == [2, 3, 4, 6]
        and not jobs
    )

    pruned_df = warehouse.read(LEDGER_LINES, Scope(corrected_df))
    plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2022[^]]*bucket#\d+ = ", plan
    )
    assert values(pruned_df, "amount") == [2, 6]


def test_bucket_count_scales_with_ledger_size_and_is_fixed_after_creation(
    spark, tmp_path
):
    assert [compute_bucket_count(size) for size in (0, 100 << 30, 100 << 40)] == [
        8,
        100,
        4096,
    ]
    with Warehouse(spark, str(tmp_path), buckets=2).transaction() as tx:
        tx.append(COMPANIES, companies(spark, *"abcdefgh"))
    reopened = Warehouse(spark, str(tmp_path))
    assert reopened.buckets == len(list_table_files(reopened)) == 2
    with pytest.raises(ValueError, match="buckets"):
        Warehouse(spark, str(tmp_path), buckets=3)


def test_rebucketing_preserves_rows_and_rejects_stale_bucket_count(spark, tmp_path):
    original = Warehouse(spark, str(tmp_path), buckets=1)
    with original.transaction() as tx:
        tx.append(COMPANIES, companies(spark, *((name, "Old") for name in "abcdefgh")))
    rows_before = names(original)
    assert names(original.rebucketed(4)) == rows_before

    reopened = Warehouse(spark, str(tmp_path))
    with unreadable(
        list_other_bucket_files(reopened, "a")
    ), reopened.transaction() as tx:
        tx.upsert(COMPANIES, companies(spark, ("a", "New")))
    assert reopened.buckets == 4 and names(reopened) == [("a", "New"), *rows_before[1:]]
    with pytest.raises(RuntimeError, match="4 buckets"):
        original.read(COMPANIES)


def test_rebucketing_aborts_on_concurrent_commit(spark, tmp_path):
    class ConcurrentCommitWarehouse(Warehouse):
        def write_folder(self, table, df, path):
            with other_warehouse.transaction() as tx:
                tx.append(COMPANIES, companies(spark, ("b", "B")))
            super().write_folder(table, df, path)

    other_warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    with other_warehouse.transaction() as tx:
        tx.append(COMPANIES, companies(spark, ("a", "A")))
    with pytest.raises(RuntimeError, match="2 buckets"):
        ConcurrentCommitWarehouse(spark, str(tmp_path)).rebucketed(5)
    reopened = Warehouse(spark, str(tmp_path))
    assert reopened.buckets == 2 and names(reopened) == [("a", "A"), ("b", "B")]


def test_compaction_leaves_one_directory_per_partition(spark, warehouse_with):
    warehouse = warehouse_with(ledger_lines=[make_line(1)])
    with warehouse.transaction() as tx:
        for _ in range(2):
            tx.append(
                LEDGER_LINES, make_df(spark, LEDGER_LINES, make_monthly_lines([2, 3]))
            )
    compact(warehouse)
    assert len(list_table_files(warehouse)) == 1 and values(
        warehouse.read(LEDGER_LINES), "amount"
    ) == [1, 2, 2, 3, 3]


def test_max_id_is_updated_on_append(spark, warehouse_with):
    warehouse = warehouse_with(
        ledger_lines=[make_line(1, line_id=7, source_report_id=3)]
    )
    with warehouse.transaction() as tx:
        assert (
            tx.highest(LEDGER_LINES, "line_id"),
            tx.highest(RAW_REPORTS, "report_id"),
        ) == (7, 0)
        with started_jobs(spark) as jobs:
            assert tx.highest(LEDGER_LINES, "source_report_id") == 3
        tx.append(LEDGER_LINES, make_df(spark, LEDGER_LINES, [make_line(1, line_id=9)]))
        assert tx.highest(LEDGER_LINES, "line_id") == 9 and not jobs
    with started_jobs(spark) as jobs, Warehouse(
        spark, warehouse.path("")
    ).transaction() as tx:
        assert tx.highest(LEDGER_LINES, "line_id") == 9
    assert not jobs


def test_assigned_ids_are_unused_distinct_and_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn("size", F.col("id") % 3 + 1)

    def collect_assigned_ids(num_partitions):
        assigned_df = assign_ids(
            df.repartition(num_partitions),
            "first",
            ["id"],
            after=500,
            count=F.col("size"),
        )
        exploded_df = assigned_df.selectExpr(
            "*", "explode(sequence(0, size - 1)) AS index"
        )
        return values(
            exploded_df.withColumn("new", reserved_id(F.col("first"), F.col("index"))),
            "new",
            "id",
        )

    ids = collect_assigned_ids(1)
    assert ids == collect_assigned_ids(7)
    assert (
        len({new_id for new_id, _ in ids})
        == len(ids)
        == sum(n % 3 + 1 for n in range(20_000))
    )
    assert ids[0][0] > 500


def test_fill_ids_preserves_existing_ids(spark):
    df = spark.createDataFrame([("a", 3), ("b", None)], "key string, id bigint")
    (_, existing_id), (_, new_id) = values(
        fill_ids(df, "id", ["key"], after=3), "key", "id"
    )
    assert existing_id == 3 < new_id


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
