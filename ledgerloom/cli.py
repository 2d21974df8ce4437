"""Entry point for running jobs from the command line or with ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date, datetime, timezone
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from ledgerloom import tables
from ledgerloom.operators.deliveries import get_fetch_requests
from ledgerloom.operators.kpis import available_months
from ledgerloom.operators.scope import Scope
from ledgerloom.operators.triage import summarize_update_outcomes
from ledgerloom.plans import ingest, maintenance, results, runs, serving
from ledgerloom.plans.analysis import Analysis, StoredAnalysis
from ledgerloom.plans.checks import check_integrity
from ledgerloom.session import build_session
from ledgerloom.sources.models import HostedModel, TextModel
from ledgerloom.sources.services import Service
from ledgerloom.sources.warehouse import Warehouse

Options = argparse.Namespace


def _build_service(function_path: str, options: Options) -> Service:
    return Service(resolve_name(function_path), concurrency=options.concurrency)


def _build_model(warehouse: Warehouse, options: Options) -> TextModel | None:
    return (
        HostedModel(_build_service(options.model, options), warehouse)
        if options.model
        else None
    )


def _build_selection(options: Options) -> runs.Selection:
    return runs.Selection(
        tuple(options.company) or None, options.period_start, options.period_end
    )


def _load_view_requests(warehouse: Warehouse, options: Options) -> DataFrame:
    """Read the view request feed, or build one request per ``--company`` if ``--month`` is set."""
    if not options.month:
        return _build_selection(options).companies(warehouse.read(tables.VIEW_REQUESTS))
    flags = (options.skip_compute, options.no_highlights, options.run_time)
    rows = [
        (request_id, company_id, options.month, *flags)
        for request_id, company_id in enumerate(options.company, 1)
    ]
    return warehouse.spark.createDataFrame(rows, tables.VIEW_REQUESTS.schema)


def _build_fetch_requests(warehouse: Warehouse, options: Options) -> DataFrame:
    if not (options.company and options.period_start and options.period_end):
        return get_fetch_requests(
            _build_selection(options).periods(warehouse.read(tables.REPORT_DELIVERIES))
        )
    rows = [
        (company, options.period_start, options.period_end, options.refresh)
        for company in set(options.company)
    ]
    return warehouse.spark.createDataFrame(rows, [*tables.PERIOD_KEY, "forced"])


def run(warehouse: Warehouse, options: Options) -> DataFrame:
    """take the delivery feed through every stage"""
    deliveries_df = warehouse.read(tables.REPORT_DELIVERIES)
    model = _build_model(warehouse, options)
    run_kwargs = {
        "selection": _build_selection(options),
        "report_folder": options.report_folder,
    }
    return runs.full_run(
        warehouse, deliveries_df, options.run_time, model, **run_kwargs
    )


def restate(warehouse: Warehouse, options: Options) -> DataFrame:
    """apply the forced deliveries that replace a stored report, and list the KPIs that change"""
    deliveries_df = _build_selection(options).periods(
        warehouse.read(tables.REPORT_DELIVERIES)
    )
    model = _build_model(warehouse, options)
    return runs.apply_restatements(
        warehouse,
        deliveries_df,
        options.run_time,
        model,
        report_folder=options.report_folder,
    )


def fetch(warehouse: Warehouse, options: Options) -> DataFrame:
    """fetch from --source the given companies and period, or else what the delivery feed asks for"""
    requests_df = _build_fetch_requests(warehouse, options)
    source = _build_service(options.source, options)
    return ingest.fetch_reports(warehouse, requests_df, source, options.run_time).drop(
        "payload"
    )


def fetch_and_run(warehouse: Warehouse, options: Options) -> DataFrame:
    """fetch, and then take those companies through every stage"""
    requests_df = _build_fetch_requests(warehouse, options)
    source = _build_service(options.source, options)
    model = _build_model(warehouse, options)
    return runs.fetch_and_run(
        warehouse,
        requests_df,
        source,
        options.run_time,
        model,
        report_folder=options.report_folder,
    )


def load_files(warehouse: Warehouse, options: Options) -> DataFrame:
    """load the report files in --folder and list their companies' anomalies"""
    return runs.load_folder(warehouse, options.folder, options.run_time).anomalies


def view(warehouse: Warehouse, options: Options) -> DataFrame:
    """answer requests for month views"""
    requests_df = _load_view_requests(warehouse, options)
    model = _build_model(warehouse, options)
    return serving.serve_month_views(warehouse, requests_df, options.run_time, model)


def export_prompts(warehouse: Warehouse, options: Options) -> DataFrame:
    """export the model inputs of the requested months"""
    return serving.export_prompts(
        warehouse, StoredAnalysis(warehouse), _load_view_requests(warehouse, options)
    )


def months(warehouse: Warehouse, options: Options) -> DataFrame:
    """list the months that have stored KPIs"""
    kpis_df = _build_selection(options).companies(warehouse.read(tables.MONTHLY_KPIS))
    return available_months(kpis_df).orderBy("company_id", "month_rank")


def history(warehouse: Warehouse, options: Options) -> DataFrame:
    """replay all loads into versions of each KPI, or look up the stored versions --as-of a time"""
    analysis = Analysis.of_companies(warehouse, options.company or None)
    if options.as_of:
        return results.get_kpis_as_of(warehouse, options.as_of, analysis.scope)
    with warehouse.transaction() as tx:
        results.rebuild_history(tx, analysis, options.run_time)
    return analysis.stored(tables.KPI_HISTORY)


def apply_updates(warehouse: Warehouse, options: Options) -> DataFrame:
    """apply the feed of status updates to the anomaly register"""
    register_df = warehouse.read(tables.ANOMALY_REGISTER)
    updates_df = warehouse.read(tables.STATUS_UPDATES)
    with warehouse.transaction() as tx:
        results.apply_status_updates(tx, updates_df)
    return summarize_update_outcomes(updates_df, register_df)


def purge(warehouse: Warehouse, options: Options) -> DataFrame:
    """delete open anomalies that the last run over their company did not find"""
    analyzed_scope = Scope.of(
        _build_selection(options).companies(warehouse.read(tables.MONTHLY_KPIS)),
        tables.COMPANY_KEY,
    )
    return maintenance.purge_anomalies(
        warehouse, StoredAnalysis(warehouse, scope=analyzed_scope)
    ).where("deleted")


def retry_reports(warehouse: Warehouse, options: Options) -> DataFrame:
    """ask --model again for the reports that fell back, and write the report files that failed"""
    retry_kwargs = {
        "company_ids": options.company or None,
        "report_folder": options.report_folder,
    }
    return runs.retry_reports(
        warehouse, _build_model(warehouse, options), **retry_kwargs
    )


def check(warehouse: Warehouse, options: Options) -> DataFrame:
    """test keys and foreign keys"""
    with warehouse.transaction() as tx:
        return check_integrity(tx)


def compact(warehouse: Warehouse, options: Options) -> None:
    """merge the folders that appends have left in each partition"""
    maintenance.compact(warehouse)


def rebucket(warehouse: Warehouse, options: Options) -> None:
    """deal the companies --into another number of buckets"""
    warehouse.rebucketed(options.into)


_LOAD_COMMANDS = (run, restate, fetch, fetch_and_run, load_files)
_READ_COMMANDS = (view, export_prompts, months, history)
_MAINTENANCE_COMMANDS = (apply_updates, purge, retry_reports, check, compact, rebucket)
COMMANDS = {
    command.__name__.replace("_", "-"): command
    for command in (*_LOAD_COMMANDS, *_READ_COMMANDS, *_MAINTENANCE_COMMANDS)
}
_REQUIRED_OPTIONS = {
    fetch: "source",
    fetch_and_run: "source",
    load_files: "folder",
    retry_reports: "model",
    rebucket: "into",
}


def parse_options(argv: Sequence[str] | None) -> Options:
    command_help = "\n".join(
        f"  {name:<16}{command.__doc__}" for name, command in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        "ledgerloom",
        epilog=f"commands:\n{command_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=COMMANDS, metavar="command")
    parser.add_argument(
        "--warehouse", required=True, help="folder in which the tables are kept"
    )
    parser.add_argument(
        "--data", help="read-only folder with the feeds and the tables' starting state"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="company buckets of a new warehouse; by default by size of --data",
    )
    parser.add_argument(
        "--into", type=int, help="with rebucket: the new number of company buckets"
    )
    parser.add_argument(
        "--report-folder",
        help="folder for the report files; by default inside the warehouse",
    )
    parser.add_argument(
        "--output",
        help="new folder for the command's result as JSON lines; by default it is shown",
    )
    parser.add_argument(
        "--company",
        action="append",
        default=[],
        help="only this company; may be repeated",
    )
    parser.add_argument(
        "--period-start", type=date.fromisoformat, help="only reports from this date on"
    )
    parser.add_argument(
        "--period-end", type=date.fromisoformat, help="only reports up to this date"
    )
    parser.add_argument(
        "--refresh",
        action="store_true",
        help="fetch the given period even if it is stored",
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a time such as 2024-07-01T00:00Z"
    )
    parser.add_argument(
        "--month",
        help="YYYY-MM to ask for, instead of reading the feed of view requests",
    )
    parser.add_argument(
        "--skip-compute",
        action="store_true",
        help="with --month: use stored results only",
    )
    parser.add_argument(
        "--no-highlights", action="store_true", help="with --month: write no new texts"
    )
    parser.add_argument("--folder", help="landing folder of report files")
    parser.add_argument(
        "--source",
        metavar="MODULE:FUNCTION",
        help="function from a company id to its report",
    )
    parser.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="function from a prompt to a text model's reply",
    )
    parser.add_argument(
        "--concurrency",
        type=int,
        default=8,
        help="calls to --source or --model at a time",
    )
    parser.set_defaults(run_time=datetime.now(timezone.utc))
    options = parser.parse_args(argv)
    required_option = _REQUIRED_OPTIONS.get(COMMANDS[options.command])
    if required_option and not getattr(options, required_option):
        parser.error(f"{options.command} needs --{required_option}")
    if options.month and not options.company:
        parser.error("--month needs --company")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    warehouse = Warehouse(
        build_session(), options.warehouse, seed=options.data, buckets=options.buckets
    )
    result_df = COMMANDS[options.command](warehouse, options)
    if result_df is None:
        return
    if options.output:
        result_df.write.json(options.output, ignoreNullFields=False)
    else:
        result_df.show(100, truncate=60)
