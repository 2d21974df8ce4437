"""Streaming jobs for the report delivery feed: report ingestion and feed health monitoring."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import tables
from ledgerloom.operators.deliveries import daily_health, earliest_winners
from ledgerloom.operators.kpis import with_detection_results
from ledgerloom.operators.scope import Scope
from ledgerloom.plans import ingest
from ledgerloom.plans.analysis import Analysis, Settings, load_catalog
from ledgerloom.plans.maintenance import import_seeds
from ledgerloom.plans.results import refresh_results
from ledgerloom.session import run_concurrently
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.sink import start_stream
from ledgerloom.tables import COMPANY_KEY


def stream_reports(
    warehouse: Warehouse,
    deliveries: DataFrame,
    settings: Settings = Settings(),
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new report once and refresh its company's KPIs and anomalies in the same transaction.

    The earliest delivery per company and period is kept, ordered by received time rather than processing time. A
    report loaded by this stream is therefore replaced if an earlier delivery arrives late. Reports stored by other
    jobs are never modified.

    Seed tables are imported before the first batch. After that, each batch reads and writes only its own companies'
    buckets, parses each body once, and aggregates only the months where lines were added or removed. ``run_time``
    overrides the clock; by default each batch uses the current time.
    """
    import_seeds(warehouse)
    catalog = load_catalog(warehouse, settings)

    def process_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        now = run_time or datetime.now(timezone.utc)
        incoming = ingest.receive_deliveries(tx, batch_df, now.date())
        streamed_reports = tx.lookup(
            tables.STREAMED_REPORTS, incoming.scope, COMPANY_KEY
        )
        incoming = ingest.store_winners(
            tx, incoming, partial(earliest_winners, provisional=streamed_reports)
        )
        company_scope = Scope(incoming.winners.select(*COMPANY_KEY))
        if company_scope.size:
            run_concurrently(
                tx.spark,
                lambda: ingest.load_reports(tx, incoming.winners, now.date(), incoming),
                lambda: ingest.register_companies(
                    tx, company_scope.keys, now, company_scope
                ),
                lambda: tx.append(tables.STREAMED_REPORTS, incoming.winners),
            )
            analysis = Analysis(tx, settings, company_scope, catalog=catalog)
            refresh_results(
                tx, analysis, now, with_contributors=tx.has(tables.ANOMALY_CONTRIBUTORS)
            )

    return start_stream(warehouse, "reports", deliveries, process_batch, every)


def stream_delivery_health(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``delivery_health`` up to date. Each delivery is counted once, however late its duplicates arrive."""

    def process_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        tx.upsert(tables.DELIVERY_HEALTH, batch_df)

    return start_stream(
        warehouse, "delivery_health", daily_health(deliveries), process_batch, every
    )


def read_streamed_kpis(warehouse: Warehouse) -> DataFrame:
    """Return stored KPIs and anomaly detection results for companies with a report loaded by ``stream_reports``."""
    companies = warehouse.read(tables.STREAMED_REPORTS).select("company_id").distinct()
    kpis = warehouse.read(tables.MONTHLY_KPIS).join(companies, "company_id")
    return with_detection_results(kpis, warehouse.read(tables.ANOMALIES))
