"""Report ingestion: register companies, store deliveries as raw reports, and load those into the ledger.

A job that both stores and loads a delivery parses its body once to validate it and extract its company block and items.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import companies, payloads
from ledgerloom.operators.deliveries import (
    ENVELOPE_COLUMNS,
    as_pending_reports,
    resolve_first_write_wins,
    forced_winners,
    validate_deliveries,
    select_winner_items,
    screen_deliveries,
    screen_unpacked,
    get_previously_screened,
    unpack,
    with_already_stored,
    deduplicate_deliveries,
)
from ledgerloom.operators.identifiers import assign_ids
from ledgerloom.operators.restatements import diff_restatements
from ledgerloom.operators.scope import Scope
from ledgerloom.plans import ledger
from ledgerloom.plans.analysis import load_catalog
from ledgerloom.session import materialize, run_concurrently
from ledgerloom.sources.journal import Journal
from ledgerloom.sources.landing import read_landing_folder
from ledgerloom.sources.report_sources import ReportSource
from ledgerloom.sources.warehouse import Store, Transaction, Warehouse
from ledgerloom.tables import COMPANY_KEY, PERIOD_KEY

_REPORT_ID = ["report_id"]
_REPORT_LOCATION_COLUMNS = ["report_id", "company_id", "period_start"]
"""``report_id`` uniquely identifies a report. The other two columns locate its partition."""


class DeliveryBatch(NamedTuple):
    """A batch of deliveries being ingested.

    ``screened`` has one summary row per delivery, ``scope`` covers their companies and periods, and ``stored_reports``
    includes at least the raw reports in that scope. ``unpacked`` holds the items of new deliveries, if they were
    parsed, and ``winners`` holds the deliveries stored as reports, once they have been selected.
    """

    deliveries: DataFrame
    screened: DataFrame
    scope: Scope
    stored_reports: DataFrame
    unpacked: DataFrame | None
    winners: DataFrame | None = None


def read_reports(store: Store, scope: Scope | None = None) -> DataFrame:
    """Read raw reports with their current ``status``, optionally limited to the companies in ``scope``.

    Avoid selecting ``payload`` from the result, as it would be shuffled by the join.
    """
    statuses = store.lookup(tables.REPORT_STATUSES, scope).selectExpr(
        "report_id", "status AS later_status"
    )
    reports = store.lookup(tables.RAW_REPORTS, scope).join(
        statuses, "report_id", "left"
    )
    return reports.withColumn("status", F.coalesce("later_status", "status")).drop(
        "later_status"
    )


def read_report_payloads(tx: Transaction, reports: DataFrame) -> DataFrame:
    """Look up the stored rows of ``reports`` by ID, so that no other payloads are shuffled or parsed."""
    return tx.lookup(
        tables.RAW_REPORTS, Scope.of(reports, _REPORT_LOCATION_COLUMNS), _REPORT_ID
    )


def register_companies(
    tx: Transaction, df: DataFrame, run_time: datetime, scope: Scope | None = None
) -> None:
    """Insert a placeholder for each unregistered company in ``df``, leaving existing companies unchanged.

    Pass a ``scope`` that covers every company in ``df`` to limit the lookup to those companies.
    """
    registered = tx.lookup(tables.COMPANIES, scope, COMPANY_KEY)
    tx.append(
        tables.COMPANIES,
        companies.build_placeholder_companies(df, registered, run_time),
    )
    ledger.mark_reports_due(tx, tx.written(tables.COMPANIES))


def enrich_companies(tx: Transaction, scope: Scope | None = None) -> None:
    """Update company names and business models from stored reports, optionally limited to ``scope``.

    Parsed values are saved in ``company_statements`` when a payload is first read. Only changed companies are upserted.
    """
    unparsed = tx.lookup(tables.RAW_REPORTS, scope)
    if scope or tx.has(tables.COMPANY_STATEMENTS):
        unparsed = read_report_payloads(
            tx,
            unparsed.join(
                tx.lookup(tables.COMPANY_STATEMENTS, scope), "report_id", "left_anti"
            ),
        )
    tx.append(tables.COMPANY_STATEMENTS, companies.company_statements(unparsed))
    enriched = companies.apply_latest_statements(
        tx.lookup(tables.COMPANIES, scope), tx.lookup(tables.COMPANY_STATEMENTS, scope)
    )
    tx.upsert(tables.COMPANIES, enriched.where("changed"))
    ledger.mark_reports_due(tx, tx.written(tables.COMPANIES))


def receive_deliveries(
    tx: Transaction, deliveries: DataFrame, load_date: date | None = None
) -> DeliveryBatch:
    """Validate previously unseen deliveries and quarantine the invalid ones.

    Duplicates with the same ID, period and receipt time, within or across batches, are not parsed again. Pass
    ``load_date`` if the winning deliveries will be loaded, so that their items are parsed in the same pass.
    """
    envelope_counts = materialize(
        deliveries.groupBy(*ENVELOPE_COLUMNS).count(), "envelopes"
    )
    scope = Scope(envelope_counts.drop("count"))
    unseen = deduplicate_deliveries(
        deliveries, Scope(envelope_counts.where("count > 1").select("delivery_id"))
    )
    seen = get_previously_screened(
        tx.lookup(tables.SCREENED_DELIVERIES, scope, ["delivery_id"]), scope.keys
    )
    if tx.has(tables.SCREENED_DELIVERIES):
        seen = materialize(seen, "known-deliveries")
        if not seen.isEmpty():
            unseen = Scope.of(
                scope.keys.join(seen, "delivery_id", "left_anti"), ["delivery_id"]
            ).keep(unseen)
    unpacked = (
        materialize(unpack(unseen, load_date), "unpacked-deliveries")
        if load_date
        else None
    )
    screened = materialize(
        screen_unpacked(unpacked) if load_date else screen_deliveries(unseen),
        "screened-deliveries",
    )
    run_concurrently(
        tx.spark,
        lambda: tx.append(tables.SCREENED_DELIVERIES, screened),
        lambda: tx.append(
            tables.REJECTED_DELIVERIES, screened.where("reject_reason IS NOT NULL")
        ),
    )
    stored_reports = scope.prune(tx.read(tables.RAW_REPORTS, scope), COMPANY_KEY)
    return DeliveryBatch(
        deliveries, screened.unionByName(seen), scope, stored_reports, unpacked
    )


def with_report_ids(tx: Transaction, df: DataFrame) -> DataFrame:
    """Assign a new ``report_id`` per company and period, never reusing one referenced by an orphaned ledger line."""
    max_id = max(
        tx.highest(tables.RAW_REPORTS, "report_id"),
        tx.highest(tables.LEDGER_LINES, "source_report_id"),
    )
    return assign_ids(df, "report_id", PERIOD_KEY, max_id)


def delete_reports(
    tx: Transaction, periods: DataFrame, replacements: DataFrame | None = None
) -> None:
    """Delete the reports for the given companies and periods, cascading to their ledger lines and other child rows.

    ``replacements`` are raw reports to insert in the same merge, for these periods or for new ones.
    """
    period_scope = Scope(periods.select(*PERIOD_KEY))
    delete_scope = Scope.of(
        tx.lookup(tables.RAW_REPORTS, period_scope), _REPORT_LOCATION_COLUMNS
    )

    def merge_reports() -> None:
        if replacements is None:
            tx.delete(tables.RAW_REPORTS, delete_scope, _REPORT_ID)
        else:
            tx.replace(tables.RAW_REPORTS, replacements, delete_scope, _REPORT_ID)

    child_tables = (
        tables.REPORT_STATUSES,
        tables.COMPANY_STATEMENTS,
        tables.REJECTED_ITEMS,
    )
    run_concurrently(
        tx.spark,
        merge_reports,
        lambda: ledger.delete_lines(tx, delete_scope),
        *(
            partial(tx.delete, table, delete_scope, _REPORT_ID)
            for table in child_tables
        ),
    )


def _store_reports(
    tx: Transaction, reports: DataFrame, replaced_periods: DataFrame
) -> None:
    if replaced_periods.isEmpty():
        tx.append(tables.RAW_REPORTS, reports)
    else:
        delete_reports(tx, replaced_periods, reports)


def store_winners(
    tx: Transaction,
    batch: DeliveryBatch,
    select_winners: Callable[[DataFrame, DataFrame], DataFrame] = forced_winners,
) -> DeliveryBatch:
    """Store the deliveries chosen by ``select_winners(screened, stored_reports)`` as pending reports.

    A delivery whose ``action`` is ``replaced`` overwrites the stored report and deletes its ledger lines.
    """
    winners = with_report_ids(tx, select_winners(batch.screened, batch.stored_reports))
    winners = materialize(winners, "winning-deliveries")
    _store_reports(
        tx,
        as_pending_reports(winners, batch.deliveries),
        winners.where("action = 'replaced'"),
    )
    return batch._replace(winners=winners)


def first_winners(screened: DataFrame, reports: DataFrame) -> DataFrame:
    """Select the first valid delivery for each company and period not yet stored. Used with ``store_winners``."""
    return (
        resolve_first_write_wins(screened, reports)
        .where("outcome = 'stored'")
        .withColumn("action", F.lit("added"))
    )


def select_restatement_winners(screened: DataFrame, reports: DataFrame) -> DataFrame:
    """Select only the forced deliveries that replace a stored report. Used with ``store_winners``."""
    return forced_winners(screened, reports).where("action = 'replaced'")


def append_deliveries(tx: Transaction, deliveries: DataFrame) -> DataFrame:
    """Store the first valid delivery for each new company and period as a pending report, and return all outcomes."""
    batch = store_winners(tx, receive_deliveries(tx, deliveries), first_winners)
    return resolve_first_write_wins(batch.screened, batch.stored_reports)


def merge_deliveries(tx: Transaction, deliveries: DataFrame) -> DataFrame:
    """Like ``append_deliveries``, but forced deliveries replace stored reports and their lines. Returns the winners."""
    return store_winners(tx, receive_deliveries(tx, deliveries)).winners


def fetch_reports(
    warehouse: Warehouse, requests: DataFrame, source: ReportSource, run_time: datetime
) -> DataFrame:
    """Fetch the requested periods that are missing or ``forced``, and store them as pending reports.

    The source is queried by company ID only, so it is called once per company regardless of the number of periods.
    Responses are checkpointed in a journal and committed once at the end; an interrupted fetch resumes from the
    journal. Failures are written to ``failed_fetches``, which can be passed as ``requests`` to a later run. Returns
    each request with its ``outcome``, ``payload`` and ``error``.
    """
    scope = Scope.of(requests, [*PERIOD_KEY, "forced"])
    requests = with_already_stored(
        scope.keys, warehouse.lookup(tables.RAW_REPORTS, scope, PERIOD_KEY)
    )
    needs_fetch = F.col("forced") | ~F.col("already_stored")
    to_fetch = requests.where(needs_fetch)
    journal = Journal(warehouse, "fetched_reports")
    responses = source.ask(
        to_fetch.selectExpr("company_id", "company_id AS asked").distinct(),
        "asked",
        journal,
    )
    responses = responses.withColumnRenamed("body", "payload").hint("merge")
    fetch_results = materialize(
        to_fetch.join(responses, "company_id"), "fetched-reports"
    )

    fetched = fetch_results.where("error IS NULL")
    failed = fetch_results.where("error IS NOT NULL").withColumn(
        "failed_at", F.lit(run_time)
    )
    with warehouse.transaction() as tx:
        reports = with_report_ids(tx, fetched).withColumns(
            {
                "ingested_at": F.lit(run_time),
                "status": F.lit("pending"),
                "delivery_id": F.lit(None),
            }
        )
        run_concurrently(
            tx.spark,
            lambda: register_companies(tx, fetched, run_time, scope),
            lambda: _store_reports(tx, reports, fetched.where("already_stored")),
            lambda: tx.replace(
                tables.FAILED_FETCHES, failed, Scope(fetch_results.select(*PERIOD_KEY))
            ),
        )
        journal.close(tx)

    outcome_expr = "if(already_stored AND NOT forced, 'skipped', if(error IS NULL, 'fetched', 'failed'))"
    all_requests = fetch_results.unionByName(
        requests.where(~needs_fetch), allowMissingColumns=True
    )
    return all_requests.selectExpr(
        *PERIOD_KEY, "forced", f"{outcome_expr} AS outcome", "payload", "error"
    )


def find_unloaded_reports(
    tx: Transaction, reports: DataFrame, scope: Scope | None = None
) -> DataFrame:
    """Return the ``reports`` with no ledger lines, regardless of status. Any ``scope`` must cover their companies."""
    return reports.join(ledger.loaded_reports(tx, scope), "report_id", "left_anti")


def _items_to_load(
    tx: Transaction, reports: DataFrame, run_date: date, batch: DeliveryBatch | None
) -> DataFrame:
    def parse_items(report_scope: Scope) -> DataFrame:
        items = payloads.parse_and_validate_items(
            tx.lookup(tables.RAW_REPORTS, report_scope, _REPORT_ID), run_date
        )
        return materialize(items, "report-items")

    if batch is None:
        return parse_items(Scope.of(reports, _REPORT_LOCATION_COLUMNS))
    parsed_winners = batch.winners.where("copy_id IS NOT NULL")
    items = select_winner_items(batch.unpacked, parsed_winners)
    unparsed_scope = Scope.of(
        reports.join(parsed_winners, "report_id", "left_anti"), _REPORT_LOCATION_COLUMNS
    )
    return (
        items.unionByName(parse_items(unparsed_scope)) if unparsed_scope.size else items
    )


def load_reports(
    tx: Transaction,
    reports: DataFrame,
    run_date: date,
    batch: DeliveryBatch | None = None,
) -> DataFrame:
    """Load stored ``reports`` into the ledger and update their status. They must not have ledger lines yet.

    Pass ``batch`` to avoid reparsing its winners, which must all be in ``reports``. Each report is either loaded in
    full and marked ``processed``, or skipped and marked ``error`` with its validation errors quarantined. Lines and
    statuses are committed atomically, so an interruption cannot leave them inconsistent. Returns each report's
    ``status``, ``lines_added`` and ``amount_added``.
    """
    items = _items_to_load(tx, reports, run_date, batch)
    outcomes = materialize(payloads.load_outcomes(items), "load-outcomes")
    report_scope = Scope(outcomes.select("report_id", "company_id"))
    if report_scope.size:
        lines = payloads.build_ledger_lines(
            items, outcomes, tx.highest(tables.LEDGER_LINES, "line_id")
        )
        run_concurrently(
            tx.spark,
            lambda: ledger.append_lines(tx, lines),
            lambda: tx.replace(tables.REPORT_STATUSES, outcomes, report_scope),
            lambda: tx.replace(
                tables.COMPANY_STATEMENTS, payloads.heads(items), report_scope
            ),
            lambda: tx.replace(
                tables.REJECTED_ITEMS, payloads.item_problems(items), report_scope
            ),
        )
    return outcomes.drop("company_id")


def load_pending_reports(tx: Transaction, run_date: date) -> DataFrame:
    """Load all pending reports, skipping any that already have ledger lines."""
    return load_reports(
        tx,
        find_unloaded_reports(tx, read_reports(tx).where("status = 'pending'")),
        run_date,
    )


def quarantine_problems(tx: Transaction, run_date: date) -> None:
    """Write all validation errors in pending and failed reports to ``rejected_items`` without loading the reports."""
    unprocessed = read_report_payloads(
        tx, read_reports(tx).where("status IN ('pending', 'error')")
    )
    tx.replace(
        tables.REJECTED_ITEMS,
        payloads.item_problems(
            payloads.parse_and_validate_items(unprocessed, run_date)
        ),
    )


def preview_restatements(
    tx: Transaction, deliveries: DataFrame, run_date: date
) -> None:
    """Write a dry-run diff of the forced ``deliveries`` to ``restated_postings``. Reports and lines are unchanged."""
    reports = tx.read(tables.RAW_REPORTS)
    unpacked = materialize(
        unpack(deliveries.where("force_refresh"), run_date), "unpacked-deliveries"
    )
    winners = select_restatement_winners(screen_unpacked(unpacked), reports)
    winners = materialize(
        winners.withColumn("report_id", F.col("delivery_id")), "winning-deliveries"
    )
    superseded = reports.select("report_id", *PERIOD_KEY).join(
        winners.drop("report_id"), PERIOD_KEY
    )
    superseded = materialize(
        superseded.select("report_id", "company_id", "delivery_id"), "displaced-reports"
    )
    items = select_winner_items(unpacked, winners)
    lines = tx.read(tables.LEDGER_LINES)
    tx.replace(
        tables.RESTATED_POSTINGS,
        diff_restatements(superseded, lines, items, load_catalog(tx)),
    )


def inspect_landing_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """List each landing file's keys, size, validity, item count and ``already_stored`` flag without loading it."""
    files = validate_deliveries(read_landing_folder(warehouse.spark, folder))
    return with_already_stored(files, warehouse.read(tables.RAW_REPORTS)).selectExpr(
        "delivery_id",
        *PERIOD_KEY,
        "received_at",
        "size_bytes",
        "is_valid",
        "if(is_valid, item_count, NULL) AS item_count",
        "already_stored",
    )
