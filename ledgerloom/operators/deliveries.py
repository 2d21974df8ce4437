"""Validation and deduplication of deliveries for the raw store, which holds one report per company and period.

Conflicts are resolved on a few metadata columns per delivery. Bodies are shuffled only once, when they are stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.merges import delete_rows
from ledgerloom.operators.payloads import parse_and_validate_items, heads, outline
from ledgerloom.operators.scope import Scope
from ledgerloom.operators.skew import (
    join_salted,
    prepare_for_skew_join,
    salt_bitmask,
    with_salt,
)
from ledgerloom.tables import PERIOD_KEY

ENVELOPE_COLUMNS = ["delivery_id", *PERIOD_KEY, "received_at", "force_refresh"]
"""Delivery metadata that is available without reading the body."""

_VALIDATION_COLUMNS = [*ENVELOPE_COLUMNS, "body_bytes", "reject_reason"]
_SCREENED_COLUMNS = [*_VALIDATION_COLUMNS, "copy_id"]
_NULL_COPY_ID = "bigint(NULL) AS copy_id"
_BODY_BYTES = "bigint(coalesce(octet_length(body), 0)) AS body_bytes"
_REJECT_REASON = """CASE
    WHEN company_id IS NULL OR period_start IS NULL OR period_end IS NULL THEN 'missing_key'
    WHEN body_bytes = 0 THEN 'no_body'
    WHEN NOT is_valid THEN 'bad_json'
END AS reject_reason"""


def deduplicate_deliveries(deliveries: DataFrame, duplicate_ids: Scope) -> DataFrame:
    """Deduplicate deliveries on their envelope columns, given the IDs that occur more than once.

    If ``duplicate_ids`` is small, only those deliveries' bodies are shuffled, after map-side deduplication.
    """
    if not duplicate_ids.size:
        return deliveries
    if not duplicate_ids.is_small:
        return deliveries.dropDuplicates(ENVELOPE_COLUMNS)
    return delete_rows(deliveries, duplicate_ids).unionByName(
        duplicate_ids.keep(deliveries).dropDuplicates(ENVELOPE_COLUMNS)
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add ``body_bytes``, ``is_valid``, ``item_count`` and ``reject_reason`` (null if validation passes).

    A delivery passes if it has a company and period and its entire body is a single JSON object. The object's
    contents are validated later, when the report is loaded.
    """
    with_outline = deliveries.withColumn("outline", outline("body"))
    with_stats = with_outline.selectExpr(
        "* EXCEPT (outline)", _BODY_BYTES, "outline.is_valid", "outline.item_count"
    )
    return with_stats.selectExpr("*", _REJECT_REASON)


def screen_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery, without its body, with the ``reject_reason`` from ``validate_deliveries``."""
    return (
        validate_deliveries(deliveries)
        .select(*_VALIDATION_COLUMNS)
        .distinct()
        .selectExpr("*", _NULL_COPY_ID)
    )


def unpack(deliveries: DataFrame, default_date: date) -> DataFrame:
    """Apply ``parse_and_validate_items`` to the delivery bodies.

    Duplicate rows are distinguished by a nondeterministic ``copy_id``, so materialize the result before using it.
    """
    copy_id = "monotonically_increasing_id() AS copy_id"
    bodies = deliveries.selectExpr(
        *ENVELOPE_COLUMNS, _BODY_BYTES, copy_id, "body AS payload"
    )
    return parse_and_validate_items(bodies, default_date, carried=bodies.columns[:-1])


def screen_unpacked(unpacked: DataFrame) -> DataFrame:
    """Like ``screen_deliveries``, but without reparsing. ``copy_id`` identifies the duplicate whose items are used."""
    return (
        heads(unpacked)
        .selectExpr("*", _REJECT_REASON)
        .groupBy(*_VALIDATION_COLUMNS)
        .agg(F.min("copy_id").alias("copy_id"))
    )


def get_previously_screened(
    screening_log: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the logged screening results that match ``deliveries`` on every envelope column."""
    envelope = F.struct(*ENVELOPE_COLUMNS).alias("envelope")
    matched = screening_log.select("*", envelope).join(
        deliveries.select(envelope), "envelope", "left_semi"
    )
    return matched.selectExpr(*_VALIDATION_COLUMNS, _NULL_COPY_ID)


def select_winner_items(unpacked: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the unpacked rows of ``winners``, matching the ``parse_and_validate_items`` output for their reports."""
    items = unpacked.join(winners.select("copy_id", "report_id"), "copy_id")
    return items.withColumnRenamed("received_at", "ingested_at").drop(
        *set(_SCREENED_COLUMNS) - set(PERIOD_KEY)
    )


def with_already_stored(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``already_stored``, which is true if the row's company and period exist in ``reports``."""
    stored_keys = (
        reports.select(*PERIOD_KEY).distinct().withColumn("already_stored", F.lit(True))
    )
    return df.join(prepare_for_skew_join(stored_keys), PERIOD_KEY, "left").fillna(
        False, "already_stored"
    )


def resolve_first_write_wins(screened: DataFrame, reports: DataFrame) -> DataFrame:
    """Assign each screened delivery an ``outcome`` using first-write-wins per company and period."""
    valid = with_salt(screened.where("reject_reason IS NULL"), "delivery_id")
    earliest = valid.groupBy(*PERIOD_KEY).agg(
        F.min_by("delivery_id", F.struct("received_at", "delivery_id")).alias(
            "first_id"
        ),
        salt_bitmask(),
    )
    outcome = """CASE
        WHEN already_stored THEN 'already_stored'
        WHEN delivery_id = first_id THEN 'stored'
        ELSE 'duplicate'
    END AS outcome"""
    resolved = join_salted(
        valid, with_already_stored(earliest, reports), PERIOD_KEY
    ).selectExpr(*_SCREENED_COLUMNS, outcome)
    return resolved.unionByName(
        screened.where("reject_reason IS NOT NULL").withColumn(
            "outcome", F.lit("rejected")
        )
    )


def _collect_candidates(screened: DataFrame, reports: DataFrame) -> DataFrame:
    """Find the earliest and the latest forced valid delivery per company and period, and join any stored report."""
    arrival = F.struct("received_at", "delivery_id", "body_bytes", "copy_id")
    candidates = (
        screened.where("reject_reason IS NULL")
        .groupBy(*PERIOD_KEY)
        .agg(
            F.min(arrival).alias("first"),
            F.max(F.when(F.col("force_refresh"), arrival)).alias("forced"),
        )
    )
    stored = reports.groupBy(*PERIOD_KEY).agg(
        F.expr("max(struct(ingested_at, delivery_id, report_id)) AS stored")
    )
    return candidates.join(stored, PERIOD_KEY, "left")


def _select_winners(candidates: DataFrame, winner_sql: str) -> DataFrame:
    return (
        candidates.withColumn("winner", F.expr(winner_sql))
        .where("winner IS NOT NULL")
        .selectExpr(
            *PERIOD_KEY, "if(stored IS NULL, 'added', 'replaced') AS action", "winner.*"
        )
    )


def forced_winners(screened: DataFrame, reports: DataFrame) -> DataFrame:
    """Select the latest forced delivery per company and period, falling back to the earliest if no report is stored.

    A report that came from the same or a later delivery is not replaced, so reprocessing the same rows is idempotent.
    """
    return _select_winners(
        _collect_candidates(screened, reports),
        """CASE
            WHEN stored IS NULL THEN coalesce(forced, first)
            WHEN stored.delivery_id IS NULL THEN forced
            WHEN (forced.received_at, forced.delivery_id) > (stored.ingested_at, stored.delivery_id) THEN forced
        END""",
    )


def earliest_winners(
    screened: DataFrame, reports: DataFrame, provisional: DataFrame
) -> DataFrame:
    """Select the deliveries to store under first-write-wins when deliveries are processed out of order.

    ``provisional`` lists the ``report_id`` of reports that were stored under this same rule. Only those reports can
    be replaced by a delivery that was received earlier.
    """
    candidates = _collect_candidates(screened, reports)
    provisional_ids = provisional.selectExpr("report_id AS provisional_id")
    return _select_winners(
        candidates.join(
            provisional_ids,
            F.col("stored.report_id") == F.col("provisional_id"),
            "left",
        ),
        """CASE
            WHEN stored IS NULL THEN first
            WHEN provisional_id IS NULL THEN NULL
            WHEN (first.received_at, first.delivery_id) < (stored.ingested_at, stored.delivery_id) THEN first
        END""",
    )


def as_pending_reports(winners: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build pending raw report rows from ``winners``, which maps each ``delivery_id`` to its new ``report_id``."""
    bodies = (
        Scope(winners.select("delivery_id"))
        .prune(deliveries)
        .select("delivery_id", "body")
    )
    # The merge hint reuses the partitioning from the deduplication shuffle. The bodies must never be broadcast.
    return (
        bodies.dropDuplicates(["delivery_id"])
        .hint("merge")
        .join(winners, "delivery_id")
        .selectExpr(
            "report_id",
            *PERIOD_KEY,
            "body AS payload",
            "received_at AS ingested_at",
            "'pending' AS status",
            "delivery_id",
        )
    )


def summarize_refresh(
    winners: DataFrame, reports: DataFrame, lines: DataFrame
) -> DataFrame:
    """Summarize, per company and period, how storing ``winners`` affects the existing ``reports`` and ``lines``."""
    line_counts = lines.groupBy(F.col("source_report_id").alias("report_id")).agg(
        F.count("*").alias("lines")
    )
    stored = (
        reports.selectExpr(
            "report_id",
            *PERIOD_KEY,
            "ingested_at",
            "status",
            "bigint(octet_length(payload)) AS bytes",
        )
        .join(line_counts, "report_id", "left")
        .groupBy(*PERIOD_KEY)
        .agg(
            F.expr("max(struct(ingested_at, report_id, status, bytes)) AS stored"),
            F.sum("lines").alias("lines"),
        )
    )
    return winners.join(stored, PERIOD_KEY, "full").selectExpr(
        *PERIOD_KEY,
        "coalesce(action, 'kept') AS action",
        "delivery_id",
        "if(action IS NULL, stored.status, 'pending') AS status",
        "coalesce(received_at, stored.ingested_at) AS ingested_at",
        "coalesce(body_bytes, stored.bytes) AS payload_bytes",
        "if(action = 'replaced', coalesce(lines, 0), 0) AS lines_dropped",
    )


def get_fetch_requests(deliveries: DataFrame) -> DataFrame:
    """Return the distinct companies and periods requested via the API, with ``forced`` set if any request was."""
    return (
        deliveries.where("channel = 'api'")
        .dropna(subset=PERIOD_KEY)
        .groupBy(*PERIOD_KEY)
        .agg(F.expr("bool_or(force_refresh IS TRUE) AS forced"))
    )


def daily_health(deliveries: DataFrame) -> DataFrame:
    """Aggregate volume, forced refreshes and rejections per UTC day and channel. Supports batch and streaming input."""
    delivery_stats = validate_deliveries(deliveries).select(
        "delivery_id",
        utc_day("received_at").alias("received_day"),
        "channel",
        "force_refresh",
        "item_count",
        "body_bytes",
        F.col("reject_reason").isNotNull().alias("is_rejected"),
    )
    return (
        delivery_stats.dropDuplicates(["delivery_id"])
        .groupBy("received_day", "channel")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if("force_refresh").alias("forced"),
            F.count_if("is_rejected").alias("rejected"),
            F.expr("sum(if(is_rejected, 0, item_count)) AS item_count"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )
