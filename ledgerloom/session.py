"""Spark session defaults and scratch storage in the checkpoint directory shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

COMPRESSION = "zstd"
"""Codec for tables and scratch data. It compresses their repetitive keys and text better than Parquet's default."""

TASK_BYTES = 16 << 20
"""Target input or shuffle bytes per task. Ledger rows are about 20 times larger in memory than on disk."""

SHUFFLE_BYTES_PER_INPUT_BYTE = 4
"""Shuffle data is row-oriented, so it is several times larger than the same data in columnar Parquet."""

MAX_SHUFFLE_PARTITIONS = 8192

SMALL_FILES_PER_TASK = 128
"""Spark's default file open cost of 4 MiB would limit a task of ``TASK_BYTES`` to just four small files."""

_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One company can dominate a table, so split skewed join partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams keep state for every delivery and KPI, which would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The driver can list a few hundred partition directories without launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # A run or micro-batch generates several hundred classes; cache them to avoid recompiling on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgerloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def configure_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Configure the session to split ``input_bytes`` into tasks of ``TASK_BYTES``, so task count scales with the data.

    By default Spark reads up to 128 MiB of Parquet per core before adding tasks. That is millions of ledger lines,
    so aggregations and sorts use gigabytes and spill. The settings are not restored, because results are evaluated
    lazily. Settings that already give smaller tasks are preserved. This is a no-op if the input fits in one task.
    """
    if input_bytes <= TASK_BYTES:
        return
    for conf_key, default in _TASK_SIZE_DEFAULTS.items():
        if _parse_byte_size(spark.conf.get(conf_key, None) or default) > TASK_BYTES:
            spark.conf.set(conf_key, TASK_BYTES)
    if (
        _parse_byte_size(spark.conf.get(_OPEN_COST_SETTING, None) or "4m")
        > TASK_BYTES // SMALL_FILES_PER_TASK
    ):
        spark.conf.set(_OPEN_COST_SETTING, TASK_BYTES // SMALL_FILES_PER_TASK)
    # AQE coalesces small shuffle partitions but does not split large ones for aggregations or windows.
    num_partitions = min(
        SHUFFLE_BYTES_PER_INPUT_BYTE * input_bytes // TASK_BYTES, MAX_SHUFFLE_PARTITIONS
    )
    if num_partitions > int(
        spark.conf.get(_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_PARTITIONS_SETTING, num_partitions)


@contextmanager
def state_for(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Give streams started in this block one state store partition per ``TASK_BYTES`` of ``input_bytes``.

    AQE does not apply to streaming state, whose partition count is fixed when the stream first starts.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key,
        max(
            int(original_value), min(input_bytes // TASK_BYTES, MAX_SHUFFLE_PARTITIONS)
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back to a temporary folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and return a DataFrame that reads it back.

    Use it when several consumers share an expensive or non-repeatable step. Unlike a cache, the result survives
    executor loss, and the planner knows its actual size when choosing join strategies.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently. A failure is raised only after all steps have finished."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
