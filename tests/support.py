"""Builders for small test inputs and helpers for order-independent result comparison. All test data is synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom import STANDARD_CATALOG, Warehouse, tables
from ledgerloom.queries.plain_sql import SqlFiles
from ledgerloom.tables import Table

NOW = datetime(2025, 4, 30, tzinfo=timezone.utc)

_ids = count(1000)


def month(number: int, year: int = 2022) -> date:
    """Return the first day of month ``number`` of ``year``; 13 rolls over to January of the next year."""
    return date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


def money(amount: object) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def company(company_id: str = "acme", name: str = "Acme", **fields) -> dict:
    return {
        "company_id": company_id,
        "name": name,
        "created_at": make_timestamp(1),
        **fields,
    }


def make_line(
    amount: object, tx_date: date = month(1), account_name: str = "Marketing", **fields
) -> dict:
    return {
        "line_id": next(_ids),
        "company_id": "acme",
        "tx_date": tx_date,
        "month": tx_date.replace(day=1),
        "account_code": "2.2.1",
        "account_name": account_name,
        "amount": money(amount),
        "source_report_id": 1,
        **fields,
    }


def make_monthly_lines(amounts: Iterable[object], **fields) -> list[dict]:
    """Build one ledger line per month, starting in January 2022; ``None`` skips a month."""
    return [
        make_line(amount, month(number), **fields)
        for number, amount in enumerate(amounts, 1)
        if amount is not None
    ]


def make_kpi_series(
    amounts: Iterable[object], metric_name: str = "marketing", company_id: str = "acme"
) -> list[dict]:
    """Build one KPI row per month, starting in January 2022; ``None`` skips a month."""
    return [
        {
            "company_id": company_id,
            "month": month(number),
            "metric_name": metric_name,
            "value": money(amount),
        }
        for number, amount in enumerate(amounts, 1)
        if amount is not None
    ]


def make_item(
    amount: object = 100, receipt_date: str | None = "2022-01-15T00:00:00", **fields
) -> dict:
    return {
        "accountCode": "2.2.1",
        "accountName": "Marketing",
        "receiptDate": receipt_date,
        "amount": amount,
        **fields,
    }


def make_payload(*items: object, **company_info: object) -> str:
    return json.dumps(
        {"data": {"companyInfo": company_info, "reportData": list(items)}}
    )


def make_period_key(number: int = 1, company_id: str | None = "acme") -> dict:
    return {
        "company_id": company_id,
        "period_start": month(number),
        "period_end": month(number).replace(day=28),
    }


def make_raw_report(
    report_id: int, text: str = "{}", status: str = "pending", **fields
) -> dict:
    """Build a raw report row, using ``report_id`` as the default month number."""
    defaults = {
        "report_id": report_id,
        "payload": text,
        "status": status,
        "ingested_at": make_timestamp(1),
    }
    return {**make_period_key(report_id), **defaults, **fields}


def make_delivery(
    delivery_id: int, body: str | None = "{}", number: int = 1, day: int = 2, **fields
) -> dict:
    """Build a delivery row for month ``number``, received on ``day``."""
    defaults = {
        "delivery_id": delivery_id,
        "body": body,
        "channel": "api",
        "received_at": make_timestamp(day),
    }
    return {**make_period_key(number), **defaults, **fields}


def make_kpi_key(
    number: int = 1, metric_name: str | None = "marketing", company_id: str = "acme"
) -> dict:
    return {
        "company_id": company_id,
        "month": month(number),
        "metric_name": metric_name,
    }


def make_registered_anomaly(
    anomaly_id: int, number: int = 1, status: str = "open", **fields
) -> dict:
    return {
        "anomaly_id": anomaly_id,
        **make_kpi_key(number),
        "status": status,
        "created_at": make_timestamp(1),
        **fields,
    }


def make_highlight(number: int, language: str, text: str, **fields) -> dict:
    defaults = {
        "highlight_id": next(_ids),
        "language": language,
        "text": text,
        "created_at": make_timestamp(1),
    }
    return {**make_kpi_key(number), **defaults, **fields}


def make_reply(
    reply_id: int,
    body: str | None,
    number: int = 1,
    kind: str = "highlight",
    day: int = 2,
    **fields,
) -> dict:
    kpi_key = make_kpi_key(number, None if kind == "executive" else "marketing")
    return {
        "reply_id": reply_id,
        "kind": kind,
        **kpi_key,
        "body": body,
        "received_at": make_timestamp(day),
        **fields,
    }


def update(update_id: int, anomaly_id: int, status: str | None, day: int = 2) -> dict:
    return {
        "update_id": update_id,
        "anomaly_id": anomaly_id,
        "status": status,
        "changed_at": make_timestamp(day),
    }


def make_view_request(
    request_id: int, month_text: str, company_id: str = "acme", **flags: bool
) -> dict:
    request = {
        "request_id": request_id,
        "company_id": company_id,
        "month_text": month_text,
        "requested_at": make_timestamp(3),
    }
    return {**request, "skip_compute": False, "no_highlights": False, **flags}


def catalog_rows() -> list[dict]:
    """Return the standard catalog as ``metric_catalog`` rows."""
    return [
        asdict(metric) | {"metric_name": metric.name, "metric_name_tr": metric.name_tr}
        for metric in STANDARD_CATALOG.metrics
    ]


def local_path(warehouse: Warehouse, name: str) -> Path:
    return Path(warehouse.path(name).removeprefix("file:"))


def list_table_files(warehouse: Warehouse, *selected_tables: Table) -> set[str]:
    """Return the current data files of the given tables, defaulting to all partitioned tables."""
    selected_tables = selected_tables or [
        table for table in tables.all_tables() if table.partitions
    ]
    return {
        uri for table in selected_tables for uri in warehouse.read(table).inputFiles()
    }


def list_other_bucket_files(warehouse: Warehouse, company_id: str) -> set[str]:
    """Return the data files of all partitioned tables, excluding the given company's bucket."""
    company_df = warehouse.spark.sql("SELECT :id AS company_id", {"id": company_id})
    bucket = company_df.selectExpr(tables.BUCKET.sql(warehouse.buckets)).first()[0]
    return {
        uri for uri in list_table_files(warehouse) if f"/bucket={bucket}/" not in uri
    }


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily overwrite a test's own files with zero bytes so that any job that reads them fails."""
    contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in files)
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


def _to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write input tables to ``folder`` as Parquet, e.g. ``write_tables(folder, ledger_lines=[...])``."""
    folder.mkdir(parents=True, exist_ok=True)
    tables_by_name = {table.name: table for table in tables.all_tables()}
    for name, rows in rows_by_table.items():
        write_rows(folder / f"{name}.parquet", tables_by_name[name], rows)
    return str(folder)


def _sort_key(value: object) -> str:
    """Build a string sort key. Floats are excluded so that approximately equal results sort in the same order."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return f"[{','.join(map(_sort_key, value))}]"
    if isinstance(value, datetime):
        return str(value.timestamp())
    return "" if isinstance(value, float) else repr(value)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted ascending with nulls first."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def diff_results(
    actual: pa.Table | list[dict], expected: pa.Table | list[dict]
) -> list:
    """Return the first few differences between two results, ignoring row order, or an empty list if they match.

    Floats are compared with a 1e-9 tolerance. Everything else must match exactly, including column names and order.
    """
    actual, expected = (
        sorted(rows.to_pylist() if isinstance(rows, pa.Table) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    mismatches = [
        {"actual": left, "expected": right}
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ][:2]
    return (
        mismatches
        if len(actual) == len(expected)
        else [f"{len(actual)} rows instead of {len(expected)}", *mismatches]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def diff_against_sql(
    result_df: DataFrame, files: SqlFiles, name: str, data_dir: str
) -> list:
    """Compare a result with the reference SQL ``name``, falling back to ``<name>_facts`` and only its columns."""
    has_full_query = name in files
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(
            files.statement(name if has_full_query else f"{name}_facts")
        ).to_arrow_table()
    if not expected.num_rows:
        return ["The SQL gives no rows, so the comparison shows nothing"]
    actual = result_df.toArrow()
    return diff_results(
        actual if has_full_query else actual.select(expected.column_names), expected
    )


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = f"watched-{next(_ids)}"
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))
