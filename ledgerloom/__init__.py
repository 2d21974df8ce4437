"""General-ledger analytics on Spark: JSON report ingestion, KPIs, anomaly detection, root causes and reporting."""

from ledgerloom.catalog import STANDARD_CATALOG, Catalog, Metric, Rule
from ledgerloom.operators.contributors import ContributorRule
from ledgerloom.operators.detection import Thresholds
from ledgerloom.operators.scope import Scope
from ledgerloom.plans.analysis import Analysis, Settings, StoredAnalysis
from ledgerloom.plans.serving import register_sql_views, serve_month_views
from ledgerloom.session import build_session
from ledgerloom.sources.models import HostedModel, RecordedModel
from ledgerloom.sources.report_sources import RecordedSource
from ledgerloom.sources.services import Service
from ledgerloom.sources.warehouse import Warehouse

__all__ = [
    "STANDARD_CATALOG",
    "Analysis",
    "Catalog",
    "ContributorRule",
    "HostedModel",
    "Metric",
    "RecordedModel",
    "RecordedSource",
    "Rule",
    "Scope",
    "Service",
    "Settings",
    "StoredAnalysis",
    "Thresholds",
    "Warehouse",
    "build_session",
    "register_sql_views",
    "serve_month_views",
]
