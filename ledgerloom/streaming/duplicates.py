"""Streaming detection of duplicate postings.

A duplicate can arrive at any time after its original, so the stream must track every posting it has seen. That state
has as many rows as the ledger, too many for executor state stores, so it is kept in a table keyed by fingerprint. Each
batch reads only the month partitions that its postings are dated in. Duplicates are matched to their original with a
salted join, so a posting repeated millions of times does not cause task skew. For postings without duplicates, only
the fingerprint, date and ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import tables
from ledgerloom.functions.columns import FINGERPRINT, fingerprint
from ledgerloom.operators.scope import Scope
from ledgerloom.operators.skew import (
    join_salted,
    join_salted_with_prefilter,
    salt_bitmask,
    with_salt,
)
from ledgerloom.session import materialize
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.sink import start_stream
from ledgerloom.tables import POSTING_COLUMNS


def _flag_duplicates(tx: Transaction, postings: DataFrame, batch_id: int) -> None:
    """Flag duplicates. The lowest line id per fingerprint is the original, so a late line can replace a stored one."""
    common_cols = [*FINGERPRINT, "company_id", "tx_date", "amount"]
    batch_scope = Scope(postings.select(*FINGERPRINT, "tx_date"))
    existing = batch_scope.prune(
        tx.read(tables.ORIGINAL_POSTINGS, batch_scope), FINGERPRINT
    )
    existing = existing.selectExpr(
        *FINGERPRINT, "line_id AS known_id", "source_report_id AS known_report_id"
    )
    salted = with_salt(postings, "line_id")
    fingerprint_groups = (
        salted.groupBy(*FINGERPRINT)
        .agg(
            F.min("tx_date").alias("tx_date"),
            F.min("line_id").alias("line_id"),
            F.min_by("source_report_id", "line_id").alias("source_report_id"),
            F.count("*").alias("lines"),
            salt_bitmask(),
        )
        .join(existing, FINGERPRINT, "left")
    )
    fingerprint_groups = materialize(fingerprint_groups, "posting-sets")
    tx.upsert(tables.ORIGINAL_POSTINGS, fingerprint_groups.where("line_id < known_id"))
    tx.append(tables.ORIGINAL_POSTINGS, fingerprint_groups.where("known_id IS NULL"))

    duplicate_groups = fingerprint_groups.where("lines > 1 OR known_id IS NOT NULL")
    originals = duplicate_groups.selectExpr(
        *FINGERPRINT,
        "salts",
        "known_id",
        "known_report_id",
        "least(line_id, known_id) AS original_id",
    )
    matched_postings = join_salted_with_prefilter(salted, originals, FINGERPRINT)
    duplicates = matched_postings.where("line_id != original_id")
    new_originals = matched_postings.where(
        "line_id = original_id AND line_id < known_id"
    )
    superseded = new_originals.select(
        *common_cols, "known_id", "known_report_id"
    ).distinct()
    tx.append(
        tables.COPIED_POSTINGS,
        duplicates.select(*common_cols, "line_id", "source_report_id").union(
            superseded
        ),
    )


def stream_duplicates(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write every line that duplicates one with a lower id to ``copied_postings``. The ledger is not modified."""
    postings = lines.select(
        *fingerprint("company_id", *POSTING_COLUMNS),
        "line_id",
        "source_report_id",
        "company_id",
        "tx_date",
        "amount",
    )
    return start_stream(
        warehouse, "duplicate_postings", postings, _flag_duplicates, every
    )


def read_flagged_duplicates(warehouse: Warehouse) -> DataFrame:
    """Return each duplicate with its original. ``same_report`` distinguishes double booking from a reloaded period."""
    duplicates = warehouse.read(tables.COPIED_POSTINGS)
    originals = Scope(duplicates.select(*FINGERPRINT)).prune(
        warehouse.read(tables.ORIGINAL_POSTINGS)
    )
    originals = originals.selectExpr(
        *FINGERPRINT,
        "line_id AS original_line_id",
        "source_report_id AS original_report",
    )
    salted = with_salt(duplicates, "line_id")
    originals_with_salts = (
        salted.groupBy(*FINGERPRINT).agg(salt_bitmask()).join(originals, FINGERPRINT)
    )
    return join_salted(salted, originals_with_salts, FINGERPRINT).selectExpr(
        "line_id",
        "original_line_id",
        "company_id",
        "tx_date",
        "amount",
        "source_report_id = original_report AS same_report",
    )
