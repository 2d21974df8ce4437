"""Month views: a single document with all results for one company and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.catalog import Catalog
from ledgerloom.functions.display import (
    LANGUAGES,
    format_value,
    month_label_tr,
    round_for_display,
)
from ledgerloom.functions.documents import to_json_text
from ledgerloom.functions.money import percent_change
from ledgerloom.functions.text import parse_month
from ledgerloom.operators.companies import select_company_details
from ledgerloom.operators.ranking import collect_in_order
from ledgerloom.operators.skew import join_salted, salt_bitmask, with_salt
from ledgerloom.tables import KPI_KEY, MONTH_KEY, SERIES_KEY

SUMMARY_COLUMNS = [
    "total_metrics",
    "total_anomalies",
    "positive_anomalies",
    "negative_anomalies",
]


def resolve_requests(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Validate each view request and add its ``outcome``: ok, bad_month or unknown_company.

    Valid requests get ``month``, ``company_name`` and ``business_model``; all three are null for invalid ones.
    """
    outcome = "CASE WHEN month IS NULL THEN 'bad_month' WHEN company_name IS NULL THEN 'unknown_company' ELSE 'ok' END"
    return (
        requests.withColumn("month", parse_month("month_text"))
        .join(select_company_details(companies), "company_id", "left")
        .withColumn("outcome", F.expr(outcome))
        .withColumns(
            {
                c: F.expr(f"if(outcome = 'ok', {c}, NULL)")
                for c in ("month", "company_name", "business_model")
            }
        )
    )


def accepted_months(
    requests: DataFrame, companies: DataFrame, *flag_cols: str
) -> DataFrame:
    """Return the distinct combinations of company, month and ``flag_cols`` among the valid requests."""
    months = requests.select(
        "company_id", parse_month("month_text").alias("month"), *flag_cols
    ).distinct()
    return months.where("month IS NOT NULL").join(
        select_company_details(companies), "company_id"
    )


def join_responses(
    requests: DataFrame, responses: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``responses``, each computed once, to all matching ``requests`` on their common columns.

    The join is salted: a hot key's response is much larger than its requests, a skew adaptive execution cannot detect.
    """
    on = [name for name in responses.columns if name in requests.columns]
    salted = with_salt(requests, "request_id")
    return join_salted(
        salted, responses.join(salted.groupBy(*on).agg(salt_bitmask()), on), on, how
    )


def join_responses_by_month(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join each request to the responses for its company and month."""
    return join_responses(
        requests.withColumn("month", parse_month("month_text")), responses, "inner"
    )


def build_metrics_overview(scored_kpis: DataFrame, catalog: Catalog) -> DataFrame:
    """Build a formatted comparison of each month's KPIs with the previous calendar month's, flagging anomalies.

    ``scored_kpis`` holds KPIs with their ``detection_reason``. A metric is listed if it exists in either month, so it
    still appears in the first month for which it has no data.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY month)"
    lagged = scored_kpis.selectExpr(
        "*",
        f"if(add_months(lag(month) {over_clause}, 1) = month, lag(value) {over_clause}, NULL) AS value_before",
        f"lead(month) {over_clause} IS DISTINCT FROM add_months(month, 1) AS stops",
    )
    month_pairs = lagged.selectExpr(
        "*", "explode(if(stops, array(0, 1), array(0))) AS months_on"
    ).selectExpr(
        *SERIES_KEY,
        "add_months(month, months_on) AS month",
        "if(months_on = 0, value_before, value) AS previous",
        "if(months_on = 0, value, NULL) AS current",
        "if(months_on = 0, detection_reason, NULL) AS detection_reason",
    )
    return month_pairs.select(
        *KPI_KEY,
        catalog.name_tr().alias("metric_name_tr"),
        F.nullifzero("previous").alias("prev_value"),
        F.nullifzero("current").alias("curr_value"),
        format_value("previous").alias("prev_formatted"),
        format_value("current").alias("curr_formatted"),
        round_for_display(percent_change("current", "previous")).alias("pct_change"),
        F.col("detection_reason").isNotNull().alias("is_anomalous"),
    )


def collect_month_contents(
    overview: DataFrame, anomaly_details: DataFrame
) -> DataFrame:
    """Collect overview rows and anomaly details into arrays per company and month, and add the ``SUMMARY_COLUMNS``.

    An anomaly is positive if its displayed change is greater than 0; all others count as negative.
    """

    def collect_structs(df: DataFrame, order_by: str) -> Column:
        return collect_in_order(
            order_by, F.struct(*(name for name in df.columns if name not in MONTH_KEY))
        )

    metrics = overview.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("total_metrics"),
        collect_structs(overview, "metric_name").alias("metrics_overview"),
    )
    anomalies = anomaly_details.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("total_anomalies"),
        F.count_if(F.col("pct_change") > 0).alias("positive_anomalies"),
        collect_structs(anomaly_details, "severity_rank").alias("anomalies"),
    )
    return (
        metrics.join(anomalies, MONTH_KEY, "left")
        .withColumn(
            "negative_anomalies", F.expr("total_anomalies - positive_anomalies")
        )
        .fillna(0, SUMMARY_COLUMNS)
    )


def build_month_views(
    requested_months: DataFrame, contents: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build one view per row of ``requested_months`` (company id, name, business model, month and ``no_highlights``).

    A month with no data produces an empty view. The executive report is omitted if ``no_highlights`` is set.
    """
    language_exprs = [
        f"max_by(content, language = '{language}') AS {language}"
        for language in LANGUAGES
    ]
    report = F.expr(
        f"struct(max(source) AS source, max(error) AS error, {', '.join(language_exprs)})"
    )
    joined = (
        requested_months.join(contents, MONTH_KEY, "left")
        .join(
            reports.groupBy(*MONTH_KEY).agg(report.alias("executive_report")),
            MONTH_KEY,
            "left",
        )
        .fillna(0, SUMMARY_COLUMNS)
        .withColumns(
            {
                "month_label_tr": month_label_tr("month"),
                "metrics_overview": F.coalesce("metrics_overview", F.array()),
                "anomalies": F.coalesce("anomalies", F.array()),
                "executive_report": F.expr("if(no_highlights, NULL, executive_report)"),
            }
        )
    )
    document = F.struct(
        F.expr(
            "struct(company_id AS id, company_name AS name, business_model) AS company"
        ),
        "month",
        "month_label_tr",
        F.struct(*SUMMARY_COLUMNS).alias("summary"),
        "metrics_overview",
        "anomalies",
        "executive_report",
    )
    return joined.select(
        *MONTH_KEY,
        "no_highlights",
        "month_label_tr",
        *SUMMARY_COLUMNS,
        F.col("anomalies.metric_name").alias("anomaly_metrics"),
        F.col("executive_report.source").alias("report_source"),
        to_json_text(document).alias("view_json"),
    )


def count_rows_by_key(key: list[str], **tables: DataFrame) -> DataFrame:
    """Count the rows per key in each named table, using one aggregation instead of a chain of joins."""
    tagged = [
        df.select(*key, F.lit(index).alias("origin"))
        for index, df in enumerate(tables.values())
    ]
    counts = [
        F.expr(f"count_if(origin = {index}) AS {name}")
        for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, tagged).groupBy(*key).agg(*counts)


def with_result_counts(
    months: DataFrame, kpis: DataFrame, anomalies: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Add the ``kpi_rows``, ``anomalies`` and ``contributors`` counts for each company and month."""
    counts = count_rows_by_key(
        MONTH_KEY, kpi_rows=kpis, anomalies=anomalies, contributors=contributors
    )
    return months.join(counts, MONTH_KEY, "left").fillna(
        0, ["kpi_rows", "anomalies", "contributors"]
    )


def build_month_spine(lines: DataFrame) -> DataFrame:
    """Generate every calendar month from each company's first booked month to its last, even those with no lines."""
    ranges = lines.groupBy("company_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last")
    )
    return ranges.selectExpr(
        "company_id",
        "explode(sequence(trunc(first, 'month'), last, INTERVAL 1 MONTH)) AS month",
    )
