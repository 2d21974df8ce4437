"""The analysis pipeline shared across jobs, from ledger lines to KPIs, anomalies and anomaly details."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.catalog import STANDARD_CATALOG, Catalog, Metric
from ledgerloom.operators import contributors, details, detection, kpis
from ledgerloom.operators.contributors import RootCauses, ContributorRule
from ledgerloom.operators.detection import Thresholds
from ledgerloom.operators.distortions import get_latest_loaded_reports
from ledgerloom.operators.month_views import build_metrics_overview
from ledgerloom.operators.scope import Scope
from ledgerloom.session import materialize
from ledgerloom.sources.warehouse import Store, Warehouse
from ledgerloom.tables import COMPANY_KEY, KPI_KEY, POSTING_COLUMNS, Table


@dataclass(frozen=True)
class Settings:
    """User-configurable analysis settings.

    ``extra_metrics`` are added to the warehouse's catalog. ``with_totals`` adds total revenue and total expenses as
    separate KPIs. ``latest_only`` is for sources that send a full ledger snapshot with every report: it uses only each
    company's latest report instead of summing all of them.
    """

    thresholds: Thresholds = Thresholds()
    contributor_rule: ContributorRule = ContributorRule()
    extra_metrics: tuple[Metric, ...] = ()
    with_totals: bool = False
    latest_only: bool = False


def load_catalog(store: Store, settings: Settings = Settings()) -> Catalog:
    """Load the warehouse's metric catalog, falling back to the standard one, and add the user's extra metrics."""
    has_catalog = store.has(tables.METRIC_CATALOG)
    catalog = (
        Catalog.from_table(store.read(tables.METRIC_CATALOG))
        if has_catalog
        else STANDARD_CATALOG
    )
    return catalog.extended(*settings.extra_metrics)


@dataclass(eq=False)
class Analysis:
    """Analysis results computed lazily from the ledger.

    ``scope`` restricts the results by company, or by company and month; detection still uses those companies' full
    history. ``ledger`` overrides the stored ledger, for example with an earlier snapshot. Pass ``catalog`` or
    ``known_kpis`` (the KPIs of the companies in scope) to reuse values that are already available.
    """

    store: Store
    settings: Settings = Settings()
    scope: Scope | None = None
    ledger: DataFrame | None = None
    catalog: Catalog | None = None
    known_kpis: DataFrame | None = None

    def __post_init__(self) -> None:
        self.catalog = self.catalog or load_catalog(self.store, self.settings)

    @classmethod
    def of_companies(
        cls, warehouse: Warehouse, company_ids: Sequence[str] | None
    ) -> Analysis:
        """Create an analysis scoped to the given companies, or to all companies if ``company_ids`` is ``None``."""
        return cls(
            warehouse,
            scope=(
                None
                if company_ids is None
                else Scope.of_companies(warehouse.spark, company_ids)
            ),
        )

    @cached_property
    def companies(self) -> Scope | None:
        """The companies in scope, or ``None`` for all."""
        return self.scope and self.scope.companies

    def within(self, scope: Scope) -> Analysis:
        """Return a copy restricted to ``scope``, which must be a subset of the current scope."""
        known_kpis = (
            None
            if self.known_kpis is None
            else scope.keep(self.known_kpis, COMPANY_KEY)
        )
        return replace(self, scope=scope, known_kpis=known_kpis)

    def with_pinned_kpis(self) -> Analysis:
        """Return a copy with the KPIs materialized, to avoid re-aggregating the ledger on every use."""
        return replace(self, known_kpis=materialize(self.kpis, "kpis"))

    def read_pruned(self, table: Table) -> DataFrame:
        """Read a lookup table, pruning out-of-scope rows where that is cheap."""
        return (
            self.scope.prune(self.store.read(table, self.scope))
            if self.scope
            else self.store.read(table)
        )

    def stored(self, table: Table, on: list[str] | None = None) -> DataFrame:
        """Read exactly the in-scope rows of a table, scanning only the buckets of their companies."""
        return self.store.lookup(table, self.scope, on)

    def in_scope(self, rows: DataFrame, on: list[str] | None = None) -> DataFrame:
        """Filter ``rows`` to exactly those in scope."""
        return self.scope.keep(rows, on) if self.scope else rows

    def lines_around(self, keys: Scope | None) -> DataFrame:
        """Read the ledger lines to analyze, pruning stored partitions that match none of ``keys``."""

        def read_ledger(scope: Scope | None) -> DataFrame:
            return (
                self.store.read(tables.LEDGER_LINES, scope)
                if self.ledger is None
                else self.ledger
            )

        if self.settings.latest_only:
            companies = keys and keys.companies
            latest_reports = get_latest_loaded_reports(
                read_ledger(companies), self.store.read(tables.RAW_REPORTS, companies)
            )
            return Scope.of(latest_reports, latest_reports.columns).keep(
                read_ledger(keys)
            )
        return read_ledger(keys)

    def _tagged_for(self, keys: Scope) -> DataFrame:
        return keys.prune(kpis.tag_lines(self.lines_around(keys), self.catalog))

    @cached_property
    def lines(self) -> DataFrame:
        """The ledger lines to analyze, before scope filtering."""
        return self.lines_around(None)

    @cached_property
    def tagged(self) -> DataFrame:
        """One row per line and metric, before scope filtering."""
        return kpis.tag_lines(self.lines, self.catalog)

    @cached_property
    def kpis(self) -> DataFrame:
        """The full KPI history of the companies in scope."""
        return self.sums.where("value IS NOT NULL")

    @cached_property
    def sums(self) -> DataFrame:
        """``kpis`` plus the sums that overflow the money type, which have a null value."""
        return (
            self.sums_of(self.companies) if self.known_kpis is None else self.known_kpis
        )

    def sums_of(self, keys: Scope | None) -> DataFrame:
        """Compute monthly sums for the given companies or company-months, or for all if ``keys`` is ``None``."""
        if keys:
            tagged_lines = kpis.tag_lines(
                keys.prune(self.lines_around(keys)), self.catalog
            )
            monthly = keys.settle(kpis.monthly_sums(tagged_lines))
        else:
            monthly = kpis.monthly_sums(self.tagged)
        if self.settings.with_totals:
            return monthly.unionByName(
                kpis.compute_total_kpis(monthly, self.catalog.total_members())
            )
        return monthly

    @cached_property
    def anomalies(self) -> DataFrame:
        return self.in_scope(
            detection.detect_anomalies(self.kpis, self.settings.thresholds)
        )

    @cached_property
    def pinned_anomalies(self) -> DataFrame:
        """Materialized ``anomalies``, for callers that read them more than once."""
        return materialize(self.anomalies, "anomalies")

    @cached_property
    def anomalous(self) -> Scope:
        """The KPI keys of the anomalies."""
        return Scope(self.pinned_anomalies.select(*KPI_KEY))

    def causes_of(
        self,
        anomaly_keys: Scope,
        limit: int | None = contributors.EVIDENCE_LIMIT,
        columns: Sequence[str] = tuple(POSTING_COLUMNS),
    ) -> RootCauses:
        """Find contributors and up to ``limit`` postings per KPI key, shuffling lines once. May include extra keys."""
        lines = self.lines_around(anomaly_keys)
        tag_fn = partial(kpis.tag_lines, catalog=self.catalog)
        return contributors.find_root_causes(
            lines, tag_fn, anomaly_keys, self.settings.contributor_rule, limit, columns
        )

    def contributors_of(self, anomaly_keys: Scope) -> DataFrame:
        """Return the contributors for the given KPI keys."""
        return anomaly_keys.settle(
            self.causes_of(anomaly_keys, limit=None).contributors
        )

    def evidence_of(
        self, anomaly_keys: Scope, limit: int = contributors.EVIDENCE_LIMIT
    ) -> DataFrame:
        """Return the largest postings for the given KPI keys."""
        return anomaly_keys.settle(
            contributors.select_largest_postings(self._tagged_for(anomaly_keys), limit)
        )

    @cached_property
    def contributors(self) -> DataFrame:
        return self.contributors_of(self.anomalous)

    def payloads(self, anomalies: DataFrame | None = None) -> DataFrame:
        """Build the payloads a model uses to explain ``anomalies`` (default: all), which should be a plain scan."""
        anomaly_keys = (
            self.anomalous if anomalies is None else Scope(anomalies.select(*KPI_KEY))
        )
        causes = self._payload_causes(anomaly_keys)
        return self._payloads(
            self.pinned_anomalies if anomalies is None else anomalies, causes
        )

    def payloads_and_digest(self) -> tuple[DataFrame, DataFrame]:
        """Return all ``payloads`` and the ``digest``, so that a query reading both computes root causes only once."""
        causes = self._payload_causes(self.anomalous)
        return self._payloads(self.pinned_anomalies, causes), self._digest(
            causes.contributors
        )

    def _payload_causes(self, anomaly_keys: Scope) -> RootCauses:
        return self.causes_of(
            anomaly_keys,
            details.PAYLOAD_EVIDENCE_LIMIT,
            details.PAYLOAD_EVIDENCE_COLUMNS,
        )

    def _payloads(self, anomalies: DataFrame, causes: RootCauses) -> DataFrame:
        return details.build_anomaly_payloads(
            anomalies,
            *causes,
            self.store.read(tables.COMPANIES, self.scope),
            self.catalog,
        )

    def _digest(self, all_contributors: DataFrame) -> DataFrame:
        top_contributors = all_contributors.where(
            f"contributor_rank <= {details.DIGEST_CONTRIBUTOR_LIMIT}"
        )
        return details.build_executive_digest(self._displayed(top_contributors))

    def _displayed(self, selected_contributors: DataFrame) -> DataFrame:
        highlights = self.read_pruned(tables.ANOMALY_HIGHLIGHTS)
        return details.format_for_display(
            self.pinned_anomalies, selected_contributors, highlights, self.catalog
        )

    @cached_property
    def details(self) -> DataFrame:
        register = self.read_pruned(tables.ANOMALY_REGISTER)
        causes = self.causes_of(self.anomalous)
        return details.build_anomaly_details(
            self._displayed(causes.contributors), causes.evidence, register
        )

    @cached_property
    def digest(self) -> DataFrame:
        return self._digest(self.contributors)

    @cached_property
    def overview(self) -> DataFrame:
        scored_kpis = detection.with_detection_reason(
            self.kpis.select(*KPI_KEY, "value"), self.settings.thresholds
        )
        return self.in_scope(build_metrics_overview(scored_kpis, self.catalog))


class StoredAnalysis(Analysis):
    """Analysis results read from the tables persisted by the last run instead of recomputed from the ledger."""

    @cached_property
    def kpis(self) -> DataFrame:
        return self.stored(tables.MONTHLY_KPIS, COMPANY_KEY)

    @cached_property
    def anomalies(self) -> DataFrame:
        return self.stored(tables.ANOMALIES)

    @property
    def pinned_anomalies(self) -> DataFrame:
        return self.anomalies

    def causes_of(
        self,
        anomaly_keys: Scope,
        limit: int | None = contributors.EVIDENCE_LIMIT,
        columns: Sequence[str] = tuple(POSTING_COLUMNS),
    ) -> RootCauses:
        return RootCauses(
            self.contributors_of(anomaly_keys),
            None if limit is None else self.evidence_of(anomaly_keys, limit),
        )

    def contributors_of(self, anomaly_keys: Scope) -> DataFrame:
        return self.store.lookup(tables.ANOMALY_CONTRIBUTORS, anomaly_keys)

    def evidence_of(
        self, anomaly_keys: Scope, limit: int = contributors.EVIDENCE_LIMIT
    ) -> DataFrame:
        """Read the stored evidence, falling back to the ledger if there is none or ``limit`` exceeds what runs store."""
        if limit > contributors.EVIDENCE_LIMIT or not self.store.has(
            tables.ANOMALY_EVIDENCE
        ):
            return super().evidence_of(anomaly_keys, limit)
        return self.store.lookup(tables.ANOMALY_EVIDENCE, anomaly_keys).where(
            F.col("evidence_rank") <= limit
        )

    @cached_property
    def contributors(self) -> DataFrame:
        return self.stored(tables.ANOMALY_CONTRIBUTORS)

    @cached_property
    def overview(self) -> DataFrame:
        return self.in_scope(
            build_metrics_overview(
                kpis.with_detection_results(self.kpis, self.anomalies), self.catalog
            )
        )

    def with_pinned_kpis(self) -> Analysis:
        return self


def preview_metrics(
    store: Store, metrics: Sequence[Metric], settings: Settings = Settings()
) -> DataFrame:
    """Preview new metrics before adding them to the catalog.

    Returns their KPIs and the totals they roll up into, each with its ``detection_reason``. Anomalies in a new metric
    also include their top contributor and largest posting.
    """
    analysis = Analysis(
        store, replace(settings, extra_metrics=(*settings.extra_metrics, *metrics))
    )
    # Treat each new metric as a single-member total, so one pass over the KPIs computes both metrics and totals.
    members = analysis.catalog.total_members() | {
        metric.name: [metric.name] for metric in metrics
    }
    scored_kpis = detection.with_detection_reason(
        kpis.compute_total_kpis(analysis.kpis, members), settings.thresholds
    )

    tagged_lines = kpis.tag_lines(analysis.lines, Catalog(tuple(metrics)))
    top_contributors = contributors.select_leading_contributors(
        contributors.sum_by_label(tagged_lines), settings.contributor_rule
    )
    return (
        scored_kpis.join(
            top_contributors.where("contributor_rank = 1").select(*KPI_KEY, "label"),
            KPI_KEY,
            "left",
        )
        .join(
            contributors.select_largest_postings(tagged_lines, limit=1).select(
                *KPI_KEY, "line_id"
            ),
            KPI_KEY,
            "left",
        )
        .selectExpr(
            *KPI_KEY,
            "value",
            "detection_reason",
            "nvl2(detection_reason, label, NULL) AS top_label",
            "nvl2(detection_reason, line_id, NULL) AS top_line_id",
        )
    )
