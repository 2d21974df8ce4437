"""Tests that task count scales with ledger size while task size stays bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom import Warehouse, session
from ledgerloom.streaming.kpis import stream_kpis
from ledgerloom.streaming.sink import read_file_stream
from ledgerloom.tables import LEDGER_LINES, MONTHLY_KPIS
from tests.support import make_monthly_lines, values, write_rows


@pytest.fixture
def own_session(spark, monkeypatch):
    """Return an isolated session, lowering the task size so that a ledger of a few megabytes counts as large."""
    monkeypatch.setattr(session, "TASK_BYTES", 256 << 10)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    return isolated_spark


def max_partition_row_count(df):
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_task_size_stays_bounded_as_ledger_grows(own_session, tmp_path):
    def measure_max_task_sizes(row_count):
        lines_df = own_session.range(row_count, numPartitions=1).selectExpr(
            "id AS line_id", "md5(string(id)) AS description"
        )
        lines_df.write.option("parquet.block.size", 64 << 10).parquet(
            f"{tmp_path}/{row_count}/ledger_lines.parquet"
        )
        stored_df = Warehouse.over(own_session, f"{tmp_path}/{row_count}").read(
            LEDGER_LINES
        )
        return max_partition_row_count(stored_df), max_partition_row_count(
            stored_df.select("description").distinct()
        )

    assert all(
        large < 2 * small
        for small, large in zip(
            measure_max_task_sizes(60_000), measure_max_task_sizes(300_000)
        )
    )


def test_task_sizing_skips_small_ledger_and_preserves_smaller_user_setting(own_session):
    own_session.conf.set("spark.sql.files.maxPartitionBytes", "100KB")
    conf_before = own_session.conf.getAll
    session.configure_task_size(own_session, session.TASK_BYTES)
    assert own_session.conf.getAll == conf_before
    session.configure_task_size(own_session, 100 * session.TASK_BYTES)
    assert own_session.conf.get("spark.sql.files.maxPartitionBytes") == "100KB"


def test_small_files_are_packed_into_shared_partitions_for_large_ledger(
    spark, tmp_path
):
    isolated_spark = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    for file_id in range(20 * cores):
        (tmp_path / f"{file_id}.json").write_text("{}")
    session.configure_task_size(isolated_spark, 2 * session.TASK_BYTES)
    assert (
        isolated_spark.read.format("binaryFile")
        .load(str(tmp_path))
        .rdd.getNumPartitions()
        <= 2 * cores
    )


def test_streaming_state_partitions_scale_with_ledger_size(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with()
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    warehouse.ledger_bytes = (default_partitions + 3) * session.TASK_BYTES
    write_rows(tmp_path / "lines.parquet", LEDGER_LINES, make_monthly_lines([1, 2]))
    query = stream_kpis(warehouse, read_file_stream(spark, LEDGER_LINES, str(tmp_path)))
    query.awaitTermination()
    assert (
        query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        == default_partitions + 3
    )
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == default_partitions
    assert values(warehouse.read(MONTHLY_KPIS), "value") == [1, 2]
