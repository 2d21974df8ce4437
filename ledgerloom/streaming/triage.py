"""Anomaly triage statuses, updated from a stream of analyst decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import tables
from ledgerloom.operators.triage import summarize_statuses
from ledgerloom.plans.results import apply_status_updates
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.sink import start_stream


def stream_decisions(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply status updates to ``anomaly_register`` and quarantine invalid ones in ``rejected_updates``."""

    def process_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        apply_status_updates(tx, batch_df)

    return start_stream(warehouse, "decisions", updates, process_batch, every)


def count_anomalies_by_status(warehouse: Warehouse) -> DataFrame:
    """Count anomalies by company and current status, as of the last batch."""
    return summarize_statuses(
        warehouse.read(tables.ANOMALY_REGISTER), warehouse.read(tables.LATEST_DECISIONS)
    )
