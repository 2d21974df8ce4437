"""Preview the ledger changes that forced deliveries would make before they replace any data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.catalog import Catalog
from ledgerloom.functions.money import to_money_or_zero
from ledgerloom.functions.text import coalesce_text
from ledgerloom.operators.payloads import load_outcomes
from ledgerloom.operators.scope import Scope
from ledgerloom.tables import POSTING_COLUMNS

_TEXT_COLUMNS = POSTING_COLUMNS[1:-1]
_POSTING_KEY = ["tx_date", *_TEXT_COLUMNS]


def _aggregate_postings(lines: DataFrame, id_column: str, prefix: str) -> DataFrame:
    postings = lines.withColumns(
        {name: coalesce_text(name) for name in _TEXT_COLUMNS}
    ).groupBy(id_column, *_POSTING_KEY)
    return postings.agg(
        F.count("*").alias(f"{prefix}_lines"), F.sum("amount").alias(f"{prefix}_amount")
    )


def diff_restatements(
    replacements: DataFrame, lines: DataFrame, items: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return postings whose count or total differs between a stored report and the delivery that would replace it.

    ``replacements`` maps each ``report_id`` and its ``company_id`` to a ``delivery_id``. ``items`` holds the validated
    items of those deliveries, with the delivery id as ``report_id``. An invalid report loads no lines, so all existing
    lines show as removed.
    """
    outcomes = load_outcomes(items).selectExpr(
        "report_id AS delivery_id", "status = 'error' AS bad_report"
    )
    restatements = replacements.join(outcomes, "delivery_id")
    stored_lines = Scope(replacements.select("report_id")).prune(
        lines.withColumnRenamed("source_report_id", "report_id")
    )
    old_postings = _aggregate_postings(stored_lines, "report_id", "old").join(
        restatements, "report_id"
    )
    incoming_items = items.where("item_pos IS NOT NULL").withColumnRenamed(
        "report_id", "delivery_id"
    )
    new_postings = _aggregate_postings(incoming_items, "delivery_id", "new")
    all_postings = old_postings.unionByName(
        new_postings.join(restatements.where("NOT bad_report"), "delivery_id"),
        allowMissingColumns=True,
    )
    posting_totals = all_postings.groupBy(*restatements.columns, *_POSTING_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("old_lines", "new_lines")),
        *(
            to_money_or_zero(F.sum(name)).alias(name)
            for name in ("old_amount", "new_amount")
        ),
    )
    change_type_sql = "CASE WHEN old_lines = 0 THEN 'added' WHEN new_lines = 0 THEN 'removed' ELSE 'amended' END"
    return posting_totals.where(
        "old_lines != new_lines OR old_amount IS DISTINCT FROM new_amount"
    ).withColumns(
        {
            "change": F.expr(change_type_sql),
            "metrics": F.sort_array(
                F.array_compact(F.array(*catalog.tags).cast("array<string>"))
            ),
        }
    )
