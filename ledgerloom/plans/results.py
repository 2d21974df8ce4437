"""Maintain the derived tables: KPIs, anomalies, the anomaly register and contributors.

``anomalies`` holds the current detections and stays in sync with the ledger. ``anomaly_register`` retains every
anomaly ever raised for review, with its id and review status.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.catalog import TOTALS, Catalog
from ledgerloom.operators import contributors, history, merges, triage
from ledgerloom.operators.detection import detect_anomalies
from ledgerloom.operators.identifiers import fill_ids
from ledgerloom.operators.kpis import (
    with_metric_details,
    tag_lines,
    tag_lines_and_accounts,
    compute_total_kpis,
)
from ledgerloom.operators.scope import Scope
from ledgerloom.plans import ledger
from ledgerloom.plans.analysis import Analysis
from ledgerloom.session import materialize, run_concurrently
from ledgerloom.sources.warehouse import Store, Transaction
from ledgerloom.tables import COMPANY_KEY, KPI_KEY, MONTH_KEY, Table


def upsert_kpis(tx: Transaction, kpis: DataFrame, catalog: Catalog) -> None:
    """Upsert ``kpis`` with their metric details. No KPI is deleted."""
    tx.upsert(tables.MONTHLY_KPIS, with_metric_details(kpis, catalog))


def upsert_totals(tx: Transaction, catalog: Catalog) -> None:
    """Compute total revenue and total expenses from the stored KPIs and upsert them."""
    upsert_kpis(
        tx,
        compute_total_kpis(tx.read(tables.MONTHLY_KPIS), catalog.total_members()),
        catalog,
    )


def register_anomalies(
    tx: Transaction, detected: DataFrame, run_time: datetime, scope: Scope | None = None
) -> None:
    """Upsert detections into the register: new ones are open, existing ones get new signals but keep their status.

    Pass ``scope`` to limit the register lookup to its companies. It must cover all detections.
    """
    table = tables.ANOMALY_REGISTER
    changed = triage.merge_detections(
        detected, tx.lookup(table, scope, COMPANY_KEY), run_time, how="left"
    )
    changed = changed.where("differs").withColumnRenamed("stored_id", "anomaly_id")
    tx.upsert(
        table, fill_ids(changed, "anomaly_id", KPI_KEY, tx.highest(table, "anomaly_id"))
    )


def _current_sums(
    tx: Transaction, analysis: Analysis, changed: Scope | None, renew_totals: bool
) -> DataFrame:
    """Return all KPI sums for the companies in scope. If ``changed`` is given, other months reuse their stored sums."""
    catalog = analysis.catalog
    with_totals = analysis.settings.with_totals
    is_total = F.col("metric_name").isin(*TOTALS)
    stored = tx.lookup(tables.MONTHLY_KPIS, analysis.companies)
    if changed:
        recomputed = analysis.sums_of(changed)
        overflowing = tx.lookup(tables.OVERFLOWING_KPIS, analysis.companies)
        is_summed = F.when(is_total, with_totals).otherwise(
            F.col("metric_name").isin(catalog.names)
        )
        existing = (
            stored.unionByName(overflowing, allowMissingColumns=True)
            .where(is_summed)
            .select(*recomputed.columns)
        )
        sums = materialize(merges.replace_rows(existing, recomputed, changed), "kpis")
    else:
        sums = materialize(analysis.sums, "kpis")
    if renew_totals and not with_totals and not stored.where(is_total).isEmpty():
        totals = compute_total_kpis(
            sums.join(stored.where(is_total), COMPANY_KEY, "left_semi"),
            catalog.total_members(),
        )
        sums = materialize(sums.unionByName(totals), "kpis")
    return sums


def _refresh_root_causes(
    tx: Transaction,
    analysis: Analysis,
    previous_anomalies: DataFrame,
    detected: DataFrame,
    changed: Scope | None = None,
    from_scratch: bool = False,
) -> None:
    """Refresh contributors and evidence for anomalies that were added, removed, or fall in a ``changed`` month.

    Without ``changed``, all anomalies are refreshed.
    """
    current_keys = detected.selectExpr(*KPI_KEY, "true AS holds")
    affected = previous_anomalies.selectExpr(*KPI_KEY, "true AS held").join(
        current_keys, KPI_KEY, "full"
    )
    if changed:
        affected = affected.join(
            changed.keys.withColumn("is_changed", F.lit(True)), MONTH_KEY, "left"
        )
        affected = affected.where("is_changed OR held IS NULL OR holds IS NULL")
    affected = materialize(affected.select(*KPI_KEY, "holds"), "retraced-anomalies")
    recompute_scope = Scope(affected.where("holds").select(*KPI_KEY))
    replace_scope = (
        analysis.companies if from_scratch else Scope(affected.select(*KPI_KEY))
    )
    # Materialize contributors and evidence as one DataFrame so they reuse the same shuffle of ledger lines.
    top_contributors, evidence = map(
        recompute_scope.settle, analysis.causes_of(recompute_scope)
    )
    causes = materialize(
        top_contributors.unionByName(evidence, allowMissingColumns=True), "causes"
    )
    run_concurrently(
        tx.spark,
        lambda: tx.replace(
            tables.ANOMALY_CONTRIBUTORS,
            causes.where("contributor_rank IS NOT NULL"),
            replace_scope,
        ),
        lambda: tx.replace(
            tables.ANOMALY_EVIDENCE,
            causes.where("evidence_rank IS NOT NULL"),
            replace_scope,
        ),
    )


def rebuild_results(
    tx: Transaction,
    analysis: Analysis,
    run_time: datetime,
    with_contributors: bool = True,
    from_scratch: bool = False,
    changed: Scope | None = None,
) -> None:
    """Recompute and store the KPIs, anomalies, contributors and evidence for the companies in ``analysis``.

    If ``changed`` is given, only those months are aggregated, and root causes are computed only for those months and
    for new anomalies. Detection always runs on the full history, since a back-dated posting shifts the baselines of
    the following year. An anomaly that is no longer detected loses its root causes but stays in the register.

    Totals are recomputed for companies that have them stored. Unless ``from_scratch`` is set, rows the analysis does
    not cover are preserved: metrics outside its catalog, and contributors of anomalies that only ever existed in the
    register. Sums that overflow the money type go to ``overflowing_kpis``.
    """
    companies = analysis.companies
    is_analysed = F.lit(from_scratch) | F.col("metric_name").isin(
        *analysis.catalog.names, *TOTALS
    )
    previous_anomalies = tx.lookup(tables.ANOMALIES, companies).where(is_analysed)
    sums = _current_sums(tx, analysis, changed, renew_totals=not from_scratch)
    kpis = sums.where("value IS NOT NULL")
    overflowing = sums.where("value IS NULL")

    def write_kpis() -> None:
        tx.replace(
            tables.MONTHLY_KPIS,
            with_metric_details(kpis, analysis.catalog),
            companies,
            where=is_analysed,
        )
        if tx.has(tables.OVERFLOWING_KPIS) or not overflowing.isEmpty():
            tx.replace(
                tables.OVERFLOWING_KPIS, overflowing, companies, where=is_analysed
            )

    def write_anomalies() -> None:
        detected = materialize(
            detect_anomalies(kpis, analysis.settings.thresholds), "anomalies"
        )
        steps = [
            lambda: tx.replace(
                tables.ANOMALIES, detected, companies, where=is_analysed
            ),
            lambda: register_anomalies(tx, detected, run_time, companies),
        ]
        if with_contributors:
            steps.append(
                lambda: _refresh_root_causes(
                    tx, analysis, previous_anomalies, detected, changed, from_scratch
                )
            )
        run_concurrently(tx.spark, *steps)

    run_concurrently(tx.spark, write_kpis, write_anomalies)


def _find_outdated_months(
    tx: Transaction, analysis: Analysis, config_hash: str
) -> Scope:
    """Return the months in scope whose lines changed or that were last analysed with a different configuration."""
    changed = tx.lookup(tables.CHANGED_COMPANIES, analysis.companies)
    analysed = tx.lookup(tables.ANALYSED_MONTHS, analysis.companies)
    outdated = analysed.where(F.col("recipe") != config_hash)
    if analysis.settings.latest_only:
        # A new report supersedes all earlier ones, even for months in which it has no lines.
        outdated = outdated.unionByName(
            analysed.join(changed, COMPANY_KEY, "left_semi")
        )
    return Scope.of(changed.unionByName(outdated.select(*MONTH_KEY)), MONTH_KEY)


def _backfill_missing_contributors(tx: Transaction, analysis: Analysis) -> None:
    """Backfill root causes for companies last refreshed without contributors. Their KPIs are not rewritten."""
    pending_months = tx.lookup(tables.ANALYSED_MONTHS, analysis.companies).where(
        "NOT is_traced"
    )
    if not pending_months.isEmpty():
        companies = Scope.of(pending_months, COMPANY_KEY)
        anomalies_with_evidence = tx.lookup(tables.ANOMALY_EVIDENCE, companies).where(
            "evidence_rank = 1"
        )
        _refresh_root_causes(
            tx,
            analysis,
            anomalies_with_evidence,
            tx.lookup(tables.ANOMALIES, companies),
        )
        tx.upsert(
            tables.ANALYSED_MONTHS, pending_months.withColumn("is_traced", F.lit(True))
        )


def refresh_results(
    tx: Transaction,
    analysis: Analysis,
    run_time: datetime,
    with_contributors: bool = True,
) -> None:
    """Incrementally rebuild results for the loads and withdrawals logged in ``changed_companies``, then clear them.

    Every month counts as changed on the first refresh, or when the catalog or settings differ from the last run.
    Reports for the refreshed companies are marked as due. If nothing has changed, no ledger lines are read and nothing
    is written.
    """
    config_hash = sha256(
        repr((analysis.settings, analysis.catalog)).encode()
    ).hexdigest()

    def record_analysed_months(months: Scope | None) -> None:
        lines = tx.read(tables.LEDGER_LINES, months)
        by_month = (months.prune(lines) if months else lines).groupBy(*MONTH_KEY)
        totals = by_month.agg(
            F.count("*").alias("line_count"), F.sum("amount").alias("amount_total")
        )
        totals = totals.withColumns(
            {"recipe": F.lit(config_hash), "is_traced": F.lit(with_contributors)}
        )
        tx.replace(
            tables.ANALYSED_MONTHS, months.settle(totals) if months else totals, months
        )
        refreshed = months.keys if months else tx.read(tables.ANALYSED_MONTHS)
        tx.append(tables.DUE_REPORTS, refreshed.select(*COMPANY_KEY).distinct())

    if not (analysis.scope or tx.has(tables.ANALYSED_MONTHS)):
        run_concurrently(
            tx.spark,
            lambda: rebuild_results(tx, analysis, run_time, with_contributors),
            lambda: record_analysed_months(None),
            lambda: ledger.bootstrap_ledger_index(tx),
        )
        tx.clear(tables.CHANGED_COMPANIES)
        return

    ledger.bootstrap_ledger_index(tx)
    if with_contributors:
        _backfill_missing_contributors(tx, analysis)
    months = _find_outdated_months(tx, analysis, config_hash)
    if months.size:
        companies = Scope.of(months.keys, COMPANY_KEY)
        run_concurrently(
            tx.spark,
            lambda: rebuild_results(
                tx,
                analysis.within(companies),
                run_time,
                with_contributors,
                changed=months,
            ),
            lambda: record_analysed_months(months),
            lambda: tx.delete(tables.CHANGED_COMPANIES, companies),
        )


def read_stored_results(
    store: Store, companies: Scope | None
) -> history.ResultsSnapshot:
    """Return a snapshot of the KPIs, anomalies and contributors for ``companies``, unaffected by later writes."""
    result_tables = (tables.MONTHLY_KPIS, tables.ANOMALIES, tables.ANOMALY_CONTRIBUTORS)
    return history.ResultsSnapshot(
        *(store.lookup(table, companies) for table in result_tables)
    )


def rebuild_history(tx: Transaction, analysis: Analysis, run_time: datetime) -> None:
    """Rebuild ``kpi_history`` for the companies in ``analysis`` by replaying every load. Others are left unchanged.

    The history is derived from the current ledger, so it excludes withdrawn reports. Lines with an unknown source
    report are treated as loaded at ``run_time``.
    """
    if analysis.settings.with_totals or analysis.settings.latest_only:
        raise ValueError("The history supports neither with_totals nor latest_only")
    companies = analysis.companies
    lines = (
        companies.prune(analysis.lines_around(companies))
        if companies
        else analysis.lines
    )
    amounts = history.amounts_by_load(
        tag_lines(lines, analysis.catalog), tx.read(tables.RAW_REPORTS), run_time
    )
    amounts = materialize(
        companies.settle(amounts) if companies else amounts, "amounts-by-load"
    )
    tx.replace(
        tables.KPI_HISTORY,
        history.build_kpi_versions(amounts, analysis.settings.thresholds),
        companies,
    )


def get_kpis_as_of(
    store: Store, timestamp: datetime, companies: Scope | None = None
) -> DataFrame:
    """Return each KPI's value and detection result as of ``timestamp``, from the stored history."""
    return history.as_of(store.lookup(tables.KPI_HISTORY, companies), timestamp)


def _build_line_tagger(
    analysis: Analysis, anomalies: Scope
) -> Callable[[DataFrame], DataFrame]:
    tagger = partial(tag_lines_and_accounts, catalog=analysis.catalog)
    if anomalies.is_small:
        return tagger
    # Even a large set of anomalies has few distinct metric names, and pruning on them drops most raw account names.
    metric_names = Scope.of(anomalies.keys, ["metric_name"])
    return lambda lines: metric_names.prune(tagger(lines))


def get_registered_label_totals(analysis: Analysis, anomalies: Scope) -> DataFrame:
    """Return label totals covering the given registered anomalies, whose names may be metrics or raw account names."""
    tagger = _build_line_tagger(analysis, anomalies)
    return contributors.sum_by_label(anomalies.prune(tagger(analysis.lines)))


def _compute_registered_contributors(analysis: Analysis, anomalies: Scope) -> DataFrame:
    tagger = _build_line_tagger(analysis, anomalies)
    rule = analysis.settings.contributor_rule
    return anomalies.settle(
        contributors.find_root_causes(
            analysis.lines, tagger, anomalies, rule
        ).contributors
    )


def backfill_contributors(tx: Transaction, analysis: Analysis) -> None:
    """Compute contributors for the registered anomalies that have none. Existing contributors are left unchanged."""
    pending = Scope(
        materialize(
            find_anomalies_without_contributors(tx).select(*KPI_KEY),
            "waiting-anomalies",
        )
    )
    tx.append(
        tables.ANOMALY_CONTRIBUTORS, _compute_registered_contributors(analysis, pending)
    )


def replace_contributors(tx: Transaction, analysis: Analysis) -> None:
    """Recompute the contributors of all registered anomalies. An anomaly whose new set is empty keeps its old one."""
    registered = Scope(tx.read(tables.ANOMALY_REGISTER).select(*KPI_KEY))
    tx.upsert(
        tables.ANOMALY_CONTRIBUTORS,
        _compute_registered_contributors(analysis, registered),
        on=KPI_KEY,
    )


def find_anomalies_without_contributors(store: Store) -> DataFrame:
    """Return the registered anomalies that have no stored contributors."""
    return triage.find_without_children(
        store.read(tables.ANOMALY_REGISTER), store.read(tables.ANOMALY_CONTRIBUTORS)
    )


def apply_status_updates(tx: Transaction, updates: DataFrame) -> None:
    """Apply the latest status decision to each registered anomaly and quarantine invalid updates.

    Nothing else in the register changes. The latest decision is stored in ``latest_decisions``, so an older,
    late-arriving update cannot overwrite it.
    """
    update_scope = Scope(updates.select("anomaly_id"))
    register = update_scope.prune(tx.read(tables.ANOMALY_REGISTER))
    decisions = triage.apply_new_decisions(
        register, updates, update_scope.prune(tx.read(tables.LATEST_DECISIONS))
    )
    run_concurrently(
        tx.spark,
        lambda: tx.upsert(
            tables.REJECTED_UPDATES, triage.find_rejected_updates(updates, register)
        ),
        lambda: tx.upsert(tables.LATEST_DECISIONS, decisions),
        lambda: tx.upsert(
            tables.ANOMALY_REGISTER, decisions.where("status != old_status")
        ),
    )


def purge_stale_anomalies(tx: Transaction, analysis: Analysis) -> DataFrame:
    """Delete open anomalies that ``analysis`` does not detect, along with all orphaned contributors and highlights.

    Rows outside the scope of ``analysis`` are left unchanged. Returns the in-scope register rows from before the
    purge, with ``is_stale`` marking the deleted ones.
    """
    register = tx.lookup(tables.ANOMALY_REGISTER, analysis.scope).select(
        "anomaly_id", *KPI_KEY, "status"
    )
    marked_register = materialize(
        triage.with_staleness(register, analysis.anomalies), "judged-anomalies"
    )

    def delete_orphans(table: Table) -> None:
        child_keys = tx.lookup(table, analysis.scope).select(*KPI_KEY)
        tx.delete(
            table,
            triage.find_without_children(
                child_keys, marked_register.where("NOT is_stale")
            ),
        )

    child_tables = (
        tables.ANOMALY_CONTRIBUTORS,
        tables.ANOMALY_HIGHLIGHTS,
        tables.FAILED_HIGHLIGHTS,
    )
    run_concurrently(
        tx.spark,
        lambda: tx.delete(
            tables.ANOMALY_REGISTER,
            Scope(marked_register.where("is_stale")),
            on=["anomaly_id"],
        ),
        *(partial(delete_orphans, table) for table in child_tables),
    )
    return marked_register
