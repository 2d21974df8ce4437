"""Standalone maintenance jobs for a warehouse that already contains results. Each job commits once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import month_views
from ledgerloom.operators.contributors import diff_contributors
from ledgerloom.operators.kpis import diff_kpis
from ledgerloom.plans import ledger, results
from ledgerloom.plans.analysis import Analysis
from ledgerloom.session import run_concurrently
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import KPI_KEY


def import_seeds(warehouse: Warehouse) -> None:
    """Copy the seeded tables into their partitions and build the ledger index, if not already done.

    After this one-time full scan of the ledger, jobs scoped to specific companies read only those companies' buckets.
    """
    with warehouse.transaction() as tx:
        seeded_tables = [
            table
            for table in tables.all_tables()
            if table.partitions and tx.is_seeded(table)
        ]
        copy_tasks = (
            partial(tx.replace, table, tx.read(table)) for table in seeded_tables
        )
        run_concurrently(
            tx.spark, lambda: ledger.bootstrap_ledger_index(tx), *copy_tasks
        )


def compact(warehouse: Warehouse) -> None:
    """Rewrite tables fragmented by appends so that each partition has a single folder."""

    def is_fragmented(table: tables.Table) -> bool:
        partitions = [
            folder.partition("/")[2] for folder in warehouse.folders(table) or []
        ]
        return len(set(partitions)) < len(partitions)

    with warehouse.transaction() as tx:
        fragmented_tables = filter(is_fragmented, tables.all_tables())
        run_concurrently(
            tx.spark,
            *(
                partial(tx.replace, table, tx.read(table))
                for table in fragmented_tables
            ),
        )


def refresh_kpis(warehouse: Warehouse, analysis: Analysis) -> DataFrame:
    """Upsert recomputed KPIs and return every stored KPI with its previous value and ``action``."""
    before = warehouse.read(tables.MONTHLY_KPIS)
    with warehouse.transaction() as tx:
        results.upsert_kpis(tx, analysis.kpis, analysis.catalog)
    return diff_kpis(before, warehouse.read(tables.MONTHLY_KPIS))


def refresh_contributors(
    warehouse: Warehouse, analysis: Analysis, only_missing: bool = False
) -> DataFrame:
    """Recompute contributors for all registered anomalies, or backfill those without any, and return the diff."""
    table = tables.ANOMALY_CONTRIBUTORS
    before = warehouse.read(table)
    with warehouse.transaction() as tx:
        write_contributors = (
            results.backfill_contributors
            if only_missing
            else results.replace_contributors
        )
        write_contributors(tx, analysis)
    register = warehouse.read(tables.ANOMALY_REGISTER)
    return diff_contributors(register, before, warehouse.read(table), tx.written(table))


def purge_anomalies(warehouse: Warehouse, analysis: Analysis) -> DataFrame:
    """Delete stale open anomalies and return the deleted and remaining child row counts for each anomaly."""
    child_tables = {
        "highlights": tables.ANOMALY_HIGHLIGHTS,
        "contributors": tables.ANOMALY_CONTRIBUTORS,
    }
    before = {
        f"{name}_before": warehouse.read(table) for name, table in child_tables.items()
    }
    with warehouse.transaction() as tx:
        purge_results = results.purge_stale_anomalies(tx, analysis)
    remaining = {
        f"{name}_left": warehouse.read(table) for name, table in child_tables.items()
    }
    counts = month_views.count_rows_by_key(KPI_KEY, **before, **remaining)
    results_with_counts = purge_results.join(counts, KPI_KEY, "left").fillna(
        0, [*before, *remaining]
    )
    return results_with_counts.select(
        "anomaly_id",
        "status",
        F.col("is_stale").alias("deleted"),
        *(
            F.expr(f"{name}_before - {name}_left AS {name}_deleted")
            for name in child_tables
        ),
        *remaining,
    )
