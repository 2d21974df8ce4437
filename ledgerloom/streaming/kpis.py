"""KPIs and anomaly alerts from a stream of ledger lines.

Running sums use Spark's built-in streaming aggregation, with one state row per KPI. Each batch emits only the updated
KPIs. The number of state partitions is determined by the size of the warehouse's ledger when the stream first starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import tables
from ledgerloom.catalog import Catalog
from ledgerloom.operators import triage
from ledgerloom.operators.detection import detect_anomalies
from ledgerloom.operators.kpis import monthly_sums, tag_lines
from ledgerloom.operators.scope import Scope
from ledgerloom.plans.analysis import Settings, load_catalog
from ledgerloom.plans.results import upsert_kpis
from ledgerloom.session import state_for
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.sink import start_stream
from ledgerloom.tables import KPI_KEY, SERIES_KEY


def _compute_running_sums(
    lines: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    if settings.with_totals or settings.latest_only:
        raise ValueError(
            "A stream of single lines supports neither with_totals nor latest_only"
        )
    return monthly_sums(tag_lines(lines, catalog))


def _store_sums(
    tx: Transaction, updated_kpis: DataFrame, catalog: Catalog
) -> DataFrame:
    """Upsert each sum into either ``monthly_kpis`` or ``overflowing_kpis``, never both, and return the valid sums."""
    valid_kpis = updated_kpis.where("value IS NOT NULL")
    overflowing_kpis = updated_kpis.where("value IS NULL")
    upsert_kpis(tx, valid_kpis, catalog)
    tx.delete(tables.OVERFLOWING_KPIS, valid_kpis.select(*KPI_KEY))
    if not overflowing_kpis.isEmpty():
        tx.upsert(tables.OVERFLOWING_KPIS, overflowing_kpis)
        tx.delete(tables.MONTHLY_KPIS, overflowing_kpis.select(*KPI_KEY))
    return valid_kpis


def stream_kpis(
    warehouse: Warehouse,
    lines: DataFrame,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``monthly_kpis`` as a running aggregate of all lines the stream has processed.

    As in a batch run, a sum that overflows the money type moves to ``overflowing_kpis`` until it is back in range.
    """
    catalog = load_catalog(warehouse, settings)

    def process_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        _store_sums(tx, batch_df, catalog)

    with state_for(lines.sparkSession, warehouse.ledger_bytes):
        return start_stream(
            warehouse,
            "monthly_kpis",
            _compute_running_sums(lines, catalog, settings),
            process_batch,
            every,
        )


def alert_events(desired_alerts: DataFrame, active_alerts: DataFrame) -> DataFrame:
    """Diff ``desired_alerts`` against ``active_alerts`` and return the raised, updated and withdrawn events."""
    alert_struct = F.struct(
        *(name for name in tables.ACTIVE_ALERTS.columns if name not in KPI_KEY)
    )
    event_expr = "CASE WHEN before IS NULL THEN 'raised' WHEN after IS NULL THEN 'withdrawn' ELSE 'updated' END AS event"
    return (
        desired_alerts.select(*KPI_KEY, alert_struct.alias("after"))
        .join(
            active_alerts.select(*KPI_KEY, alert_struct.alias("before")),
            KPI_KEY,
            "full",
        )
        .where("before IS DISTINCT FROM after")
        .selectExpr(event_expr, *KPI_KEY, "coalesce(after, before) AS alert")
        .select("event", *KPI_KEY, "alert.*")
    )


def stream_alerts(
    warehouse: Warehouse,
    lines: DataFrame,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain KPIs like ``stream_kpis``, and keep ``active_alerts`` in sync with the unmuted anomalies.

    Each batch reruns detection only on series with an updated KPI, but over their full history, since a backdated line
    shifts later baselines. Every raised, updated or withdrawn alert is logged once in ``alert_events``.
    """
    catalog = load_catalog(warehouse, settings)

    def process_batch(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        affected_series = Scope(batch_df.select(*SERIES_KEY).distinct())
        unchanged = tx.lookup(tables.MONTHLY_KPIS, affected_series).join(
            batch_df, KPI_KEY, "left_anti"
        )
        valid_kpis = _store_sums(tx, batch_df, catalog)

        anomalies = detect_anomalies(
            valid_kpis.unionByName(unchanged.select(*batch_df.columns)),
            settings.thresholds,
        )
        register = affected_series.prune(
            tx.read(tables.ANOMALY_REGISTER, affected_series)
        )
        desired_alerts = triage.with_status(anomalies, register).where(
            F.col("status") != triage.MUTED
        )
        events = alert_events(
            desired_alerts, tx.lookup(tables.ACTIVE_ALERTS, affected_series)
        )
        tx.append(tables.ALERT_EVENTS, events.withColumn("batch_id", F.lit(batch_id)))
        events = tx.written(tables.ALERT_EVENTS)
        stale_keys = events.where("event != 'raised'").select(*KPI_KEY)
        tx.replace(
            tables.ACTIVE_ALERTS,
            events.where("event != 'withdrawn'"),
            Scope(stale_keys),
        )

    with state_for(lines.sparkSession, warehouse.ledger_bytes):
        return start_stream(
            warehouse,
            "anomaly_alerts",
            _compute_running_sums(lines, catalog, settings),
            process_batch,
            every,
        )
