"""Parse the JSON payloads of raw reports into typed ledger lines.

A payload is ``{"data": {"companyInfo": {...}, "reportData": [item, ...]}}``. Keys are case-sensitive, unknown keys
are ignored, and nulls are treated as missing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import evaluate_once
from ledgerloom.functions.money import MONEY_TOTAL
from ledgerloom.functions.text import coalesce_text, parse_amount, parse_date
from ledgerloom.operators.identifiers import assign_ids, reserved_id
from ledgerloom.operators.payload_reader import as_text, read_payload
from ledgerloom.tables import PERIOD_KEY

# Maps each JSON key of a report item to its output column.
ITEM_COLUMNS = {
    "accountCode": "account_code",
    "accountName": "account_name",
    "code": "coa_code",
    "name": "coa_name",
    "description": "description",
    "customerName": "customer_name",
    "receiptDate": "receipt_date",
    "amount": "amount_text",
}

PROBLEM_TYPES = ("bad_payload", "bad_item", "bad_date", "bad_amount")
REPORT_COLUMNS = ("report_id", *PERIOD_KEY, "ingested_at")

_BLANK_IF_MISSING = (
    "account_code",
    "account_name",
    "coa_code",
    "coa_name",
    "description",
)
_ITEMS_PER_BATCH = 8192


def outline(text: str) -> Column:
    """Summarize a payload column as a struct of ``is_valid``, ``item_count``, ``stated_name`` and ``stated_model``."""
    arrow_type = pa.struct(
        {
            "is_valid": "bool",
            "item_count": "int64",
            "stated_name": "string",
            "stated_model": "string",
        }
    )

    def summarize_payload(text: pa.Scalar) -> tuple:
        payload = read_payload(text.as_py(), lambda items: sum(1 for _ in items))
        return payload.is_valid, payload.items, *payload.stated()

    @F.arrow_udf(
        "is_valid boolean, item_count bigint, stated_name string, stated_model string"
    )
    def summarize_payloads_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(list(map(summarize_payload, payloads)), arrow_type)

    return evaluate_once(summarize_payloads_udf(F.col(text).cast("binary")))


def _read_items(reports: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Return one header row per payload (null ``item_pos``) and one row per item, with its fields as strings."""
    item_keys = list(ITEM_COLUMNS)
    string_columns = [
        "stated_name",
        "stated_model",
        "bad_payload",
        "bad_item",
        *ITEM_COLUMNS.values(),
    ]
    arrow_type = pa.struct(
        {
            "item_pos": "int32",
            "is_valid": "bool",
            **dict.fromkeys(string_columns, "string"),
        }
    )
    null_header_fields = [None] * 4
    null_item_fields = [None] * len(item_keys)

    def to_row(position: int, item: object) -> tuple:
        if isinstance(item, dict):
            return (
                position,
                *null_header_fields,
                None,
                *map(as_text, map(item.get, item_keys)),
            )
        return (
            position,
            *null_header_fields,
            b"null" if item is None else as_text(item),
            *null_item_fields,
        )

    def to_arrow_chunks(items: Iterator[object]) -> list[pa.Array]:
        rows = (to_row(position, item) for position, item in enumerate(items))
        return [
            pa.array(chunk, arrow_type)
            for chunk in iter(lambda: list(islice(rows, _ITEMS_PER_BATCH)), [])
        ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, chunks = [], []
            for index, text in enumerate(batch["payload"]):
                payload = read_payload(text.as_py(), to_arrow_chunks)
                header = (
                    None,
                    payload.is_valid,
                    *payload.stated(),
                    payload.misshapen,
                    None,
                    *null_item_fields,
                )
                for chunk in (pa.array([header], arrow_type), *payload.items):
                    source_indices += [index] * len(chunk)
                    chunks.append(chunk)
                    if len(source_indices) >= _ITEMS_PER_BATCH or index + 1 == len(
                        batch
                    ):
                        yield batch.drop_columns("payload").take(
                            source_indices
                        ).append_column("item", pa.concat_arrays(chunks))
                        source_indices, chunks = [], []

    fields_ddl = ", ".join(
        [
            "item_pos: int",
            "is_valid: boolean",
            *(f"{name}: string" for name in string_columns),
        ]
    )
    schema = f"{reports.select(*carried).schema.toNullable().toDDL()}, item struct<{fields_ddl}>"
    payloads = reports.select(*carried, F.col("payload").cast("binary"))
    return payloads.mapInArrow(parse_batches, schema).select(*carried, "item.*")


def explode_items(reports: DataFrame) -> DataFrame:
    """Explode payloads into one row of raw strings per item. Non-object items produce null fields.

    Array and object values are returned as JSON strings, regardless of nesting depth.
    """
    items = _read_items(reports, ["report_id", "company_id"]).where(
        "item_pos IS NOT NULL"
    )
    return items.select("report_id", "item_pos", "company_id", *ITEM_COLUMNS.values())


def parse_and_validate_items(
    reports: DataFrame, default_date: date, carried: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Validate each payload, extract its company info, cast its items and record problems in a single pass.

    Returns one row per item and one header row per payload (see ``heads``), all with the ``carried`` columns. Each
    ``PROBLEM_TYPES`` column holds the invalid raw value, or null. Missing dates default to ``default_date`` and
    missing amounts to 0.
    """
    typed_items = _read_items(reports, carried).withColumns(
        {
            **{name: coalesce_text(name) for name in _BLANK_IF_MISSING},
            "tx_date": F.when(
                F.col("receipt_date") != "", parse_date("receipt_date")
            ).otherwise(default_date),
            "amount": F.when(
                F.col("amount_text") != "", parse_amount("amount_text")
            ).otherwise(0),
        }
    )
    return typed_items.selectExpr(
        "* EXCEPT (receipt_date, amount_text)",
        "CASE WHEN tx_date IS NULL THEN receipt_date END AS bad_date",
        "CASE WHEN amount IS NULL THEN amount_text END AS bad_amount",
    )


def heads(items: DataFrame) -> DataFrame:
    """Return each payload's header row from the output of ``parse_and_validate_items``.

    Header rows hold ``is_valid``, ``stated_name`` and ``stated_model``.
    """
    return items.where("item_pos IS NULL")


def item_problems(items: DataFrame) -> DataFrame:
    """Return one row per problem found by ``parse_and_validate_items``. Payload-level problems have position -1."""
    return (
        items.unpivot(
            ["report_id", "company_id", "item_pos"],
            list(PROBLEM_TYPES),
            "problem",
            "raw_value",
        )
        .where("raw_value IS NOT NULL")
        .selectExpr(
            "report_id",
            "coalesce(item_pos, -1) AS item_pos",
            "problem",
            "company_id",
            "raw_value",
        )
    )


def load_outcomes(items: DataFrame) -> DataFrame:
    """Compute each validated report's new ``status`` and the line count and amount it adds to the ledger.

    A single problem rejects the whole report. ``amount_added`` uses a wider decimal type because a sum of valid
    amounts can overflow the type of a single amount.
    """
    totals = items.groupBy("report_id", "company_id").agg(
        F.bool_and(F.coalesce(*PROBLEM_TYPES).isNull()).alias("is_sound"),
        F.count("item_pos").alias("item_count"),
        F.sum("amount").alias("amount"),
    )
    return totals.selectExpr(
        "report_id",
        "company_id",
        "if(is_sound, 'processed', 'error') AS status",
        "if(is_sound, item_count, 0) AS lines_added",
        f"cast(if(is_sound, amount, 0) AS {MONEY_TOTAL}) AS amount_added",
    )


def build_ledger_lines(
    items: DataFrame, outcomes: DataFrame, after_line_id: int
) -> DataFrame:
    """Convert the items of valid reports to ledger lines, assigning new ids that increase within each report."""
    loaded_reports = outcomes.where("lines_added > 0")
    first_ids = assign_ids(
        loaded_reports,
        "first_line_id",
        ["report_id"],
        after_line_id,
        count=F.col("lines_added"),
    )
    loaded_items = items.where("item_pos IS NOT NULL").join(
        first_ids.select("report_id", "first_line_id"), "report_id"
    )
    return loaded_items.withColumns(
        {
            "line_id": reserved_id(F.col("first_line_id"), F.col("item_pos")),
            "month": F.trunc("tx_date", "month"),
            "source_report_id": F.col("report_id"),
        }
    )


def profile_item_keys(deliveries: DataFrame) -> DataFrame:
    """Profile item keys across deliveries: how often each occurs, how often it is blank, and when it was first seen."""
    arrow_type = pa.list_(
        pa.struct({"item_key": "string", "items": "int64", "blanks": "int64"})
    )

    def count_keys(items: Iterator[object]) -> list[tuple]:
        key_counts, blank_counts = Counter(), Counter()
        for item in items:
            if isinstance(item, dict):
                key_counts.update(item.keys())
                blank_counts.update(
                    key for key, value in item.items() if value is None or value == ""
                )
        return [
            (as_text(key), count, blank_counts[key])
            for key, count in key_counts.items()
        ]

    @F.arrow_udf("array<struct<item_key: string, items: bigint, blanks: bigint>>")
    def count_keys_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [read_payload(body.as_py(), count_keys).items for body in bodies],
            arrow_type,
        )

    return (
        deliveries.select(
            "delivery_id",
            "received_at",
            F.inline_outer(count_keys_udf(F.col("body").cast("binary"))),
        )
        .where("item_key IS NOT NULL")
        .distinct()
        .groupBy("item_key")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("blanks").alias("blank_count"),
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_seen"),
        )
        .withColumn("is_known", F.col("item_key").isin(*ITEM_COLUMNS))
    )
