"""Schemas and keys for the warehouse tables and input feeds.

Schemas are never inferred from files. A declared column that is missing from a file is read as null, so tables written
by other systems only need to include the columns they know about.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql.types import StructType

COMPANY_KEY = ["company_id"]
MONTH_KEY = ["company_id", "month"]
SERIES_KEY = ["company_id", "metric_name"]
KPI_KEY = ["company_id", "month", "metric_name"]
PERIOD_KEY = ["company_id", "period_start", "period_end"]

# Business columns of a posting, excluding the company id and ingestion metadata.
POSTING_COLUMNS = [
    "tx_date",
    "account_code",
    "account_name",
    "coa_code",
    "coa_name",
    "description",
    "customer_name",
    "amount",
]


class PartitionColumn(NamedTuple):
    """An integer partition column derived from the ``source`` column."""

    name: str
    source: str
    formula: str

    def sql(self, buckets: int) -> str:
        return f"int(coalesce({self.formula.format(self.source, buckets=buckets)}, 0)) AS {self.name}"


BUCKET = PartitionColumn("bucket", "company_id", "pmod(xxhash64({0}), {buckets})")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, primary key columns and DDL schema.

    Tables updated per company are partitioned by company bucket, and also by year if they are as large as the ledger.
    ``ids`` lists the surrogate key columns for which jobs allocate new values.
    """

    name: str
    key: list[str]
    ddl: str
    partitions: tuple[PartitionColumn, ...] = ()
    ids: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


_COMPANY_PARTITIONING = (BUCKET,)
_KPI_KEY_DDL = "company_id string, month date, metric_name string"
_PERIOD_KEY_DDL = "company_id string, period_start date, period_end date"
_RULES_DDL = "array<struct<field: string, test: string, pattern: string>>"
_POSTING_DDL = """tx_date date, account_code string, account_name string, coa_code string, coa_name string,
    description string, customer_name string, amount decimal(18,2)"""
_SIGNALS_DDL = """prev_value decimal(18,2), curr_value decimal(18,2), pct_change double, yoy_value decimal(18,2),
    yoy_pct double, rolling_3m_avg double, rolling_pct double, zscore double, severity_score double,
    detection_reason string"""

# Master data

COMPANIES = Table(
    "companies",
    COMPANY_KEY,
    "company_id string, name string, business_model string, created_at timestamp",
    _COMPANY_PARTITIONING,
)
METRIC_CATALOG = Table(
    "metric_catalog",
    ["metric_name"],
    f"metric_name string, metric_name_tr string, description string, is_revenue boolean, rules {_RULES_DDL}",
)

# Input feeds. These may contain duplicate rows.

REPORT_DELIVERIES = Table(
    "report_deliveries",
    ["delivery_id"],
    f"delivery_id bigint, {_PERIOD_KEY_DDL}, force_refresh boolean, channel string, received_at timestamp, body string",
)
STATUS_UPDATES = Table(
    "status_updates",
    ["update_id"],
    "update_id bigint, anomaly_id bigint, status string, changed_at timestamp",
)
MODEL_REPLIES = Table(
    "model_replies",
    ["reply_id"],
    f"reply_id bigint, kind string, {_KPI_KEY_DDL}, body string, error string, received_at timestamp, prompt_digest string",
    ids=("reply_id",),
)
VIEW_REQUESTS = Table(
    "view_requests",
    ["request_id"],
    """request_id bigint, company_id string, month_text string, skip_compute boolean, no_highlights boolean,
    requested_at timestamp""",
)

# Bronze and silver: raw reports, and their items parsed into typed ledger lines.

SCREENED_DELIVERIES = Table(
    "screened_deliveries",
    ["delivery_id"],
    f"""delivery_id bigint, {_PERIOD_KEY_DDL}, received_at timestamp, force_refresh boolean, body_bytes bigint,
    reject_reason string""",
    _COMPANY_PARTITIONING,
)
"""Deliveries whose bodies have been parsed, tracked to avoid parsing them again on redelivery."""
RAW_REPORTS = Table(
    "raw_reports",
    ["report_id"],
    f"report_id bigint, {_PERIOD_KEY_DDL}, payload string, ingested_at timestamp, status string, delivery_id bigint",
    (PartitionColumn("year", "period_start", "year({0})"), BUCKET),
    ids=("report_id",),
)
"""``status`` is the report's status at ingestion. ``report_statuses`` overrides it once the report is processed."""
REPORT_STATUSES = Table(
    "report_statuses",
    ["report_id"],
    "report_id bigint, company_id string, status string",
    _COMPANY_PARTITIONING,
)
COMPANY_STATEMENTS = Table(
    "company_statements",
    ["report_id"],
    f"report_id bigint, {_PERIOD_KEY_DDL}, ingested_at timestamp, stated_name string, stated_model string",
    _COMPANY_PARTITIONING,
)
LEDGER_LINES = Table(
    "ledger_lines",
    ["line_id"],
    """line_id bigint, company_id string, tx_date date, month date, account_code string, account_name string,
    coa_code string, coa_name string, description string, customer_name string, amount decimal(18,2),
    source_report_id bigint, item_pos int""",
    (PartitionColumn("year", "month", "year({0})"), BUCKET),
    ids=("line_id", "source_report_id"),
)

# Change tracking: lets jobs tell what is stale and what is up to date without scanning the ledger.

LOADED_REPORTS = Table(
    "loaded_reports",
    ["report_id", "posted_to", "month"],
    "report_id bigint, company_id string, posted_to string, month date, line_count bigint",
    _COMPANY_PARTITIONING,
)
"""Index of each report's lines. ``company_id`` is the report's company; ``posted_to`` is the company on the lines."""
CHANGED_COMPANIES = Table(
    "changed_companies",
    MONTH_KEY,
    "company_id string, month date",
    _COMPANY_PARTITIONING,
)
"""Company-months with lines added or removed since results were last refreshed. May contain duplicates."""
ANALYSED_MONTHS = Table(
    "analysed_months",
    MONTH_KEY,
    "company_id string, month date, line_count bigint, amount_total decimal(38,2), recipe string, is_traced boolean",
    _COMPANY_PARTITIONING,
)
"""Months covered by the stored results, with a catalog and settings digest and whether root cause analysis ran."""
DUE_REPORTS = Table(
    "due_reports", COMPANY_KEY, "company_id string", _COMPANY_PARTITIONING
)
"""Companies whose results, name or highlights changed after their latest executive report. May contain duplicates."""

# Gold: results derived from the ledger, plus analyst and model annotations.

MONTHLY_KPIS = Table(
    "monthly_kpis",
    KPI_KEY,
    f"""{_KPI_KEY_DDL}, value decimal(18,2), line_count bigint, last_tx_date date, description string, is_revenue boolean,
    definition string""",
    _COMPANY_PARTITIONING,
)
ANOMALIES = Table(
    "anomalies",
    KPI_KEY,
    f"{_KPI_KEY_DDL}, {_SIGNALS_DDL}, prev_month date",
    _COMPANY_PARTITIONING,
)
KPI_HISTORY = Table(
    "kpi_history",
    [*KPI_KEY, "version"],
    f"""{_KPI_KEY_DDL}, version int, valid_from timestamp, valid_to timestamp, value decimal(18,2), detection_reason string,
    change string""",
    _COMPANY_PARTITIONING,
)
ANOMALY_REGISTER = Table(
    "anomaly_register",
    ["anomaly_id"],
    f"anomaly_id bigint, {_KPI_KEY_DDL}, status string, created_at timestamp, {_SIGNALS_DDL}",
    _COMPANY_PARTITIONING,
    ids=("anomaly_id",),
)
ANOMALY_CONTRIBUTORS = Table(
    "anomaly_contributors",
    [*KPI_KEY, "label"],
    f"{_KPI_KEY_DDL}, label string, contributor_rank int, amount decimal(18,2), share_of_total double, line_count bigint",
    _COMPANY_PARTITIONING,
)
ANOMALY_EVIDENCE = Table(
    "anomaly_evidence",
    [*KPI_KEY, "evidence_rank"],
    f"{_KPI_KEY_DDL}, evidence_rank int, line_id bigint, {_POSTING_DDL}",
    _COMPANY_PARTITIONING,
)
ANOMALY_HIGHLIGHTS = Table(
    "anomaly_highlights",
    [*KPI_KEY, "language"],
    f"highlight_id bigint, {_KPI_KEY_DDL}, language string, text string, created_at timestamp, prompt_digest string",
    _COMPANY_PARTITIONING,
    ids=("highlight_id",),
)
PROMPTS = Table(
    "prompts",
    [*KPI_KEY, "kind"],
    f"{_KPI_KEY_DDL}, kind string, anomaly_count bigint, prompt string",
)
EXECUTIVE_REPORTS = Table(
    "executive_reports",
    [*MONTH_KEY, "language"],
    """company_id string, month date, language string, anomalies bigint, source string, title string,
    overview string, entries array<struct<metric: string, change: string, why_anomaly: string, root_cause: string>>,
    actions array<string>, narrative string, error string, prompt_digest string""",
    _COMPANY_PARTITIONING,
)
REPORT_FILES = Table(
    "report_files",
    [*MONTH_KEY, "language"],
    """company_id string, month date, language string, anomalies bigint, source string, file_name string,
    markdown string, prompt_digest string, edition int""",
    _COMPANY_PARTITIONING,
)
QUESTIONED_REPORTS = Table(
    "questioned_reports",
    [*MONTH_KEY, "language"],
    """company_id string, month date, language string, entry_count bigint, unrecognised bigint, covered array<string>,
    omitted array<string>, invented array<string>""",
)
RESTATED_POSTINGS = Table(
    "restated_postings",
    ["report_id", *POSTING_COLUMNS[:-1]],
    """report_id bigint, company_id string, delivery_id bigint, bad_report boolean, tx_date date, account_code string,
    account_name string, coa_code string, coa_name string, description string, customer_name string, change string,
    old_lines bigint, new_lines bigint, old_amount decimal(18,2), new_amount decimal(18,2), metrics array<string>""",
)
COUNTERPARTY_SKETCHES = Table(
    "counterparty_sketches",
    ["metric_name", "month"],
    "metric_name string, month date, line_count bigint, sketch binary",
)

# Quarantine: records that a job could not process, with the reason.

REJECTED_DELIVERIES = Table(
    "rejected_deliveries",
    ["delivery_id"],
    f"delivery_id bigint, {_PERIOD_KEY_DDL}, received_at timestamp, reject_reason string",
    _COMPANY_PARTITIONING,
)
REJECTED_ITEMS = Table(
    "rejected_items",
    ["report_id", "item_pos", "problem"],
    "report_id bigint, item_pos int, problem string, company_id string, raw_value string",
    _COMPANY_PARTITIONING,
)
REJECTED_UPDATES = Table(
    "rejected_updates",
    ["update_id"],
    "update_id bigint, anomaly_id bigint, status string, changed_at timestamp, reject_reason string",
)
UNMATCHED_REPLIES = Table(
    "unmatched_replies",
    ["reply_id"],
    f"reply_id bigint, {_KPI_KEY_DDL}, received_at timestamp",
)
FAILED_FETCHES = Table(
    "failed_fetches",
    PERIOD_KEY,
    f"{_PERIOD_KEY_DDL}, forced boolean, error string, failed_at timestamp",
)
FAILED_HIGHLIGHTS = Table(
    "failed_highlights",
    KPI_KEY,
    f"{_KPI_KEY_DDL}, error string, failed_at timestamp, prompt_digest string",
    _COMPANY_PARTITIONING,
)
FAILED_EXPORTS = Table("failed_exports", ["path"], "path string, error string")
OVERFLOWING_KPIS = Table(
    "overflowing_kpis", KPI_KEY, f"{_KPI_KEY_DDL}, line_count bigint, last_tx_date date"
)
INTEGRITY_VIOLATIONS = Table(
    "integrity_violations",
    ["rule", "row_id"],
    "rule string, row_id bigint, occurrences bigint",
)

# Tables maintained by streaming jobs.

STREAMED_REPORTS = Table(
    "streamed_reports",
    ["report_id"],
    "report_id bigint, company_id string",
    _COMPANY_PARTITIONING,
)
ACTIVE_ALERTS = Table(
    "active_alerts",
    KPI_KEY,
    f"{_KPI_KEY_DDL}, curr_value decimal(18,2), detection_reason string, severity_score double, status string",
    _COMPANY_PARTITIONING,
)
ALERT_EVENTS = Table(
    "alert_events",
    ["batch_id", *KPI_KEY],
    f"""batch_id bigint, event string, {_KPI_KEY_DDL}, curr_value decimal(18,2), detection_reason string,
    severity_score double, status string""",
)
LATEST_DECISIONS = Table(
    "latest_decisions",
    ["anomaly_id"],
    "anomaly_id bigint, company_id string, status string, changed_at timestamp, update_id bigint, first_status string",
    _COMPANY_PARTITIONING,
)
ORIGINAL_POSTINGS = Table(
    "original_postings",
    ["tx_date", "fingerprint_high", "fingerprint_low"],
    "tx_date date, fingerprint_high bigint, fingerprint_low bigint, line_id bigint, source_report_id bigint",
    (PartitionColumn("year_month", "tx_date", "year({0}) * 100 + month({0})"),),
)
COPIED_POSTINGS = Table(
    "copied_postings",
    ["line_id"],
    f"{ORIGINAL_POSTINGS.ddl}, company_id string, amount decimal(18,2)",
)
DELIVERY_HEALTH = Table(
    "delivery_health",
    ["received_day", "channel"],
    """received_day date, channel string, deliveries bigint, forced bigint, rejected bigint, item_count bigint,
    body_bytes bigint""",
)

# Trained models stored as tables.

ACCOUNT_RULES = Table(
    "account_rules",
    ["context"],
    "context bigint, account_name string, confidence double, support bigint",
)
PEER_GROUP_MIXES = Table(
    "peer_group_mixes",
    ["peer_group", "metric_name"],
    "peer_group int, metric_name string, share double, group_size bigint",
)
MODEL_QUALITY = Table(
    "model_quality",
    ["model"],
    "model string, measure string, score double, baseline_score double, scored_rows bigint",
)


def all_tables() -> list[Table]:
    return [value for value in globals().values() if isinstance(value, Table)]
