"""Streaming file source and exactly-once warehouse sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.session import COMPRESSION, new_scratch_path
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.tables import Table

BatchHandler = Callable[[Transaction, DataFrame, int], None]


def read_file_stream(
    spark: SparkSession,
    table: Table,
    source_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from the append-only ``source_dir`` using the schema of ``table``."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of ``df`` to the warehouse with ``batch_handler``, in one transaction per batch.

    The batch id is committed atomically with the batch's writes, so batches that Spark replays after a restart are
    skipped. ``every`` is the trigger interval, such as ``"1 minute"``; without it the query processes all available
    data and stops. The checkpoint is stored in the warehouse under ``name``.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once, which Spark requires even on replay. Reading
        # it back outside the streaming session enables adaptive query execution for the handler.
        staging_path = new_scratch_path(warehouse.spark, f"{name}-batch")
        batch_df.write.parquet(staging_path, compression=COMPRESSION)
        if batch_id > warehouse.mark(f"batches.{name}", -1):
            with warehouse.transaction() as tx:
                batch_handler(
                    tx,
                    warehouse.spark.read.schema(batch_df.schema).parquet(staging_path),
                    batch_id,
                )
                tx.new_marks[f"batches.{name}"] = batch_id

    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.path(f"streams/{name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(apply_batch).start()
