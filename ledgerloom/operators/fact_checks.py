"""Validation of model-generated reports against the detected anomalies."""

from __future__ import annotations

import json
import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.catalog import Catalog
from ledgerloom.tables import MONTH_KEY

_IGNORED = string.ascii_uppercase + "_"
_READ_AS = string.ascii_lowercase + " "


def _match_metric_names(entry: Column, catalog: Catalog) -> Column:
    """Return the catalog metrics that match an entry's metric name in the row's ``language``, or null.

    Matching ignores ASCII case and surrounding spaces, and treats underscores as spaces.
    """
    metrics_by_name = defaultdict(list)
    for metric in catalog.metrics:
        for language, name in (("tr", metric.name_tr), ("en", metric.name)):
            normalized = (
                (metric.name if name is None else name)
                .translate(str.maketrans(_IGNORED, _READ_AS))
                .strip(" ")
            )
            metrics_by_name[f"{language} {normalized}"].append(metric.name)
    lookup_key = F.concat(
        "language", F.lit(" "), F.trim(F.translate(entry.metric, _IGNORED, _READ_AS))
    )
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(metrics_by_name)), "map<string, array<string>>"),
        lookup_key,
    )


def fact_check_reports(
    reports: DataFrame, anomalies: DataFrame, catalog: Catalog
) -> DataFrame:
    """Validate each report ``(company_id, month, language, entries)`` against that month's anomalies.

    Metrics are ``covered`` if mentioned and flagged, ``omitted`` if only flagged and ``invented`` if only mentioned.
    ``passed`` is true if there are no omitted or invented metrics and no ``unrecognised`` entries (those matching no
    catalog metric). Reports for months without anomalies are excluded.
    """
    flagged_metrics = anomalies.groupBy(*MONTH_KEY).agg(
        F.collect_set("metric_name").alias("flagged")
    )
    matches = F.transform(
        F.coalesce("entries", F.array()),
        lambda entry: _match_metric_names(entry, catalog),
    )
    with_matches = reports.withColumn("names", matches).withColumn(
        "named", F.flatten(F.array_compact("names"))
    )
    return with_matches.join(flagged_metrics, MONTH_KEY).selectExpr(
        *MONTH_KEY,
        "language",
        "bigint(size(names)) AS entry_count",
        "entry_count - size(array_compact(names)) AS unrecognised",
        "sort_array(array_intersect(named, flagged)) AS covered",
        "sort_array(array_except(flagged, named)) AS omitted",
        "sort_array(array_except(named, flagged)) AS invented",
        "unrecognised + size(omitted) + size(invented) = 0 AS passed",
    )
