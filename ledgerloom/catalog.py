"""The metric catalog, which defines the ledger lines that each KPI aggregates.

The catalog is a small piece of configuration that does not grow with the ledger. It is compiled into column
expressions, so tagging lines and looking up KPI metadata require no join.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_METRICS = 2000

RULE_FIELDS = ("account_code", "account_name", "coa_name")

TOTAL_REVENUE = "total_revenue"
TOTAL_EXPENSES = "total_expenses"
TOTALS = (TOTAL_REVENUE, TOTAL_EXPENSES)


def _look_up(key_col: str, mapping: dict, data_type: str = "string") -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string, {data_type}>"), key_col
    )


@dataclass(frozen=True)
class Rule:
    """A predicate that matches one account field of a ledger line against a literal pattern.

    ``equals`` and ``prefix`` are case-sensitive; ``contains`` is case-insensitive for ASCII only. Whitespace and
    accents are not normalized. An incomplete rule, or one with an unknown field or test, matches nothing.
    """

    field: str | None
    test: str | None
    pattern: str | None

    def condition(self) -> Column:
        if self.field in RULE_FIELDS and self.pattern is not None:
            value = F.col(self.field)
            if self.test == "equals":
                return value == self.pattern
            if self.test == "prefix":
                return value.startswith(self.pattern)
            if self.test == "contains":
                return value.rlike(f"(?i){re.escape(self.pattern)}")
        return F.lit(False)


@dataclass(frozen=True)
class Metric:
    """A KPI defined as the monthly sum of the lines matching any of ``rules`` or the SQL ``condition``."""

    name: str
    description: str = ""
    is_revenue: bool = False
    rules: tuple[Rule, ...] = ()
    condition: str | None = None
    name_tr: str | None = None

    def matches(self) -> Column:
        """Return a predicate for the ledger lines included in this metric. Null means no match."""
        predicates = [rule.condition() for rule in self.rules]
        if self.condition:
            predicates.append(F.expr(self.condition))
        return (
            reduce(lambda left, right: left | right, predicates)
            if predicates
            else F.lit(False)
        )

    @property
    def account(self) -> str | None:
        """The account name if this metric is defined solely by one exact account-name match, otherwise None."""
        if not self.condition and [(rule.field, rule.test) for rule in self.rules] == [
            ("account_name", "equals")
        ]:
            return self.rules[0].pattern
        return None

    @property
    def definition(self) -> str:
        """The rules and condition as JSON, stored with every KPI so that consumers can see what it aggregates."""
        payload = {
            "rules": [asdict(rule) for rule in self.rules],
            "condition": self.condition,
        }
        return json.dumps(payload, ensure_ascii=False)


@dataclass(frozen=True)
class Catalog:
    """A set of metrics, which may overlap: a local sale counts toward both ``net_sales`` and ``local_sales``."""

    metrics: tuple[Metric, ...]

    def __post_init__(self) -> None:
        if len(self.metrics) > MAX_METRICS:
            raise ValueError(f"A catalogue holds at most {MAX_METRICS} metrics")
        duplicate_names = [
            name for name, count in Counter(self.names).items() if count > 1
        ]
        if duplicate_names:
            raise ValueError(f"Metrics defined more than once: {duplicate_names}")

    @classmethod
    def from_table(cls, catalog_df: DataFrame) -> Catalog:
        """Load a ``metric_catalog`` table. Exceeding ``MAX_METRICS`` rows raises an error rather than truncating."""
        metrics = [
            Metric(
                name=row.metric_name,
                description=row.description,
                is_revenue=row.is_revenue,
                rules=tuple(
                    Rule(rule.field, rule.test, rule.pattern)
                    for rule in row.rules
                    if rule is not None
                ),
                name_tr=row.metric_name_tr,
            )
            for row in catalog_df.take(MAX_METRICS + 1)
        ]
        return cls(tuple(sorted(metrics, key=lambda metric: metric.name)))

    @property
    def names(self) -> list[str]:
        return [metric.name for metric in self.metrics]

    def get(self, name: str) -> Metric | None:
        return next((metric for metric in self.metrics if metric.name == name), None)

    def extended(self, *metrics: Metric) -> Catalog:
        return Catalog((*self.metrics, *metrics))

    def selects(self, name: str) -> Column:
        """Return a predicate for the lines in metric ``name``. An unknown name is treated as an account name."""
        metric = self.get(name)
        return metric.matches() if metric else F.col("account_name") == name

    @cached_property
    def tags(self) -> list[Column]:
        """Columns that each evaluate to a matching metric name or null, together covering all of a line's metrics.

        Most metrics map to a single account. Each line has only one account, so one map lookup covers all of these.
        """
        metric_by_account: dict[str, str] = {}
        conditional_tags = []
        for metric in self.metrics:
            if metric.account is not None and metric.account not in metric_by_account:
                metric_by_account[metric.account] = metric.name
            elif metric.rules or metric.condition:
                conditional_tags.append(F.when(metric.matches(), metric.name))
        return [_look_up("account_name", metric_by_account), *conditional_tags]

    def total_members(self) -> dict[str, list[str]]:
        """Return the component metrics of each total. Revenue excludes ``returns``, and totals are never nested."""
        members = [metric for metric in self.metrics if metric.name not in TOTALS]
        return {
            TOTAL_REVENUE: [
                metric.name
                for metric in members
                if metric.is_revenue and metric.name != "returns"
            ],
            TOTAL_EXPENSES: [
                metric.name for metric in members if not metric.is_revenue
            ],
        }

    def lookup(self, attribute: str, data_type: str = "string") -> Column:
        """Look up a metric attribute by the ``metric_name`` column. Names not in the catalog yield null."""
        return _look_up(
            "metric_name",
            {metric.name: getattr(metric, attribute) for metric in self.metrics},
            data_type,
        )

    def name_tr(self) -> Column:
        """Return the Turkish display name of each row's metric, falling back to ``metric_name``."""
        return F.coalesce(self.lookup("name_tr"), "metric_name")


def _account(name: str) -> Rule:
    return Rule("account_name", "equals", name)


def _revenue(name: str, name_tr: str, description: str, *rules: Rule) -> Metric:
    return Metric(name, description, is_revenue=True, rules=rules, name_tr=name_tr)


def _expense(name: str, name_tr: str, description: str, *rules: Rule) -> Metric:
    return Metric(name, description, is_revenue=False, rules=rules, name_tr=name_tr)


# Default metrics and their Turkish names, used when a warehouse has no catalog of its own. Account names match the
# spelling in the source accounting reports, including the "Commision" typo.
STANDARD_CATALOG = Catalog(
    (
        _revenue(
            "net_sales",
            "net satışlar",
            "All sales accounts",
            Rule("account_code", "prefix", "1.1"),
        ),
        _revenue(
            "local_sales", "yurtiçi satışlar", "Sales at home", _account("Local Sales")
        ),
        _revenue(
            "global_sales",
            "yurtdışı satışlar",
            "Sales abroad",
            _account("Global Sales"),
        ),
        _revenue(
            "returns", "satış iadeleri", "Sales credited back", _account("Returns (-)")
        ),
        _expense(
            "advisory_expense",
            "danışmanlık giderleri",
            "Outside advice",
            _account("Advisory"),
            Rule("coa_name", "contains", "DANISMAN"),
        ),
        _expense(
            "software_expense",
            "yazılım giderleri",
            "Software and hosting",
            _account("Software"),
        ),
        _expense(
            "payroll",
            "personel giderleri",
            "Staff costs",
            _account("Payroll"),
            Rule("account_name", "contains", "Personnel"),
        ),
        _expense(
            "marketing", "pazarlama giderleri", "Promotion", _account("Marketing")
        ),
        _expense(
            "hospitality",
            "temsil ağırlama giderleri",
            "Entertaining guests",
            _account("Hospitality"),
        ),
        _expense(
            "office_rent", "kira giderleri", "Rented premises", _account("Office Rent")
        ),
        _expense(
            "car_expenses", "araç giderleri", "Company cars", _account("Car Expenses")
        ),
        _expense(
            "food_expenses", "yemek giderleri", "Meals", _account("Food Expenses")
        ),
        _expense(
            "travel_expenses", "seyahat giderleri", "Business trips", _account("Travel")
        ),
        _revenue(
            "interest_income",
            "faiz gelirleri",
            "Interest earned",
            _account("Commision & Interest Income"),
        ),
        _revenue(TOTAL_REVENUE, "toplam gelir", "The revenue metrics together"),
        _expense(TOTAL_EXPENSES, "toplam giderler", "The expense metrics together"),
    )
)
