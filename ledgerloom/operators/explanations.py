"""Anomaly explanations: bilingual root-cause highlights and descriptions of the triggered detection rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.display import (
    LANGUAGES,
    fill,
    format_fixed_point,
    format_amount,
)
from ledgerloom.functions.money import total
from ledgerloom.functions.text import coalesce_text, strip
from ledgerloom.operators.lookups import lookup_within_partitions
from ledgerloom.operators.scope import Scope
from ledgerloom.tables import ANOMALY_HIGHLIGHTS, KPI_KEY

RULE_TEMPLATES = {
    "yoy_and_rolling": (
        "The value is {yoy} off the same month a year earlier and {rolling} off its three-month average, "
        "both past their limits."
    ),
    "yoy": "The value is {yoy} off the same month a year earlier, which is past the limit.",
    "rolling": "The value is {rolling} off its three-month average, which is past the limit.",
    "zscore": "The value lies {zscore} standard deviations from its six-month average, which is past the limit.",
}
UNKNOWN_RULE_MESSAGE = "This anomaly was stored without the signals that flagged it."

# Templates for highlights generated without a model: the change in value, then the top contributor, if any.
RULE_BASED_HIGHLIGHT_TEMPLATES = {
    "tr": (
        "{month_tr} döneminde {metric_tr} {current} oldu; önceki değer {previous} idi.",
        " En büyük pay {label} kalemine ait: {amount} (%{share}).",
    ),
    "en": (
        "In {month}, {metric} came to {current}, after {previous} before.",
        " The largest part is from {label}: {amount} ({share}%).",
    ),
}


def with_highlights(anomalies: DataFrame, highlights: DataFrame) -> DataFrame:
    """Add ``highlight_tr``, ``highlight_en`` and a ``highlights`` struct containing both.

    A missing highlight is null in its own column and an empty string in the struct.
    """
    latest_texts = highlights.groupBy(*KPI_KEY).agg(
        *(
            F.expr(
                f"max_by(text, CASE WHEN language = '{language}' THEN highlight_id END) AS highlight_{language}"
            )
            for language in LANGUAGES
        )
    )
    highlights_struct = F.struct(
        *(
            coalesce_text(f"highlight_{language}").alias(language)
            for language in LANGUAGES
        )
    )
    return anomalies.join(latest_texts, KPI_KEY, "left").withColumn(
        "highlights", highlights_struct
    )


def find_unexplained_anomalies(
    anomalies: DataFrame, highlights: DataFrame, within: list[str] | None = None
) -> DataFrame:
    """Return the anomalies that have no highlight in any language.

    If the result will be ranked within a subset of the key columns, pass them as ``within`` to share one shuffle.
    """
    if within is None:
        return anomalies.join(highlights, KPI_KEY, "left_anti")
    explained_keys = highlights.selectExpr(*KPI_KEY, "true AS mark")
    joined = lookup_within_partitions(
        anomalies, explained_keys, KPI_KEY, within, is_explained=F.max("mark")
    )
    return joined.where("is_explained IS NULL").drop("is_explained")


def find_outdated_highlights(
    highlights: DataFrame, tagged_lines: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return KPIs whose ``value`` has changed since their first highlight was written.

    ``old_value`` excludes lines from reports ingested after that time. The ``highlights`` column counts stored texts.
    """
    highlight_stats = highlights.groupBy(*KPI_KEY).agg(
        F.min("created_at").alias("written_at"), F.count("*").alias("highlights")
    )
    lines = (
        Scope(highlights.select(*KPI_KEY))
        .prune(tagged_lines)
        .withColumnRenamed("source_report_id", "report_id")
    )
    old_amount = F.expr("if(ingested_at > written_at, NULL, amount)")
    return (
        lines.groupBy(*KPI_KEY, "report_id")
        .agg(F.sum("amount").alias("amount"))
        .join(reports.select("report_id", "ingested_at"), "report_id", "left")
        .join(highlight_stats, KPI_KEY)
        .groupBy(*highlight_stats.columns)
        .agg(total(old_amount).alias("old_value"), total("amount").alias("value"))
        .where("value IS NOT NULL AND old_value IS DISTINCT FROM value")
    )


def unpivot_explanations(explanations: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot the per-language explanation columns into ``language`` and ``text`` rows, dropping empty texts."""
    text_cols = [
        F.col(f"{language}_explanation").alias(language) for language in LANGUAGES
    ]
    return explanations.unpivot(
        [*KPI_KEY, *passthrough_cols], text_cols, "language", "text"
    ).where("text != ''")


def merge_replies(
    parsed_replies: DataFrame, register: DataFrame, highlights: DataFrame
) -> DataFrame:
    """Upsert parsed replies into the highlights in arrival order, and label each row with its ``action``.

    The latest non-empty text per language wins. Existing rows keep their ``highlight_id`` and ``created_at``; new rows
    have a null ID and take ``created_at`` from the first reply with text. Replies for unregistered anomalies are
    ignored.
    """
    merge_key = ANOMALY_HIGHLIGHTS.key
    updates = (
        unpivot_explanations(parsed_replies, "received_at", "reply_id")
        .groupBy(*merge_key)
        .agg(
            F.expr("max_by(text, struct(received_at, reply_id)) AS new_text"),
            F.expr("min(received_at) AS first_at"),
        )
        .join(register, KPI_KEY, "left_semi")
    )
    stored = highlights.groupBy(*merge_key).agg(
        F.expr("max(struct(highlight_id, text, created_at)) AS stored")
    )
    return updates.join(stored, merge_key, "full").selectExpr(
        *merge_key,
        "coalesce(new_text, stored.text) AS text",
        "CASE WHEN stored IS NULL THEN 'inserted' WHEN new_text IS NULL THEN 'kept' ELSE 'updated' END AS action",
        "coalesce(stored.created_at, first_at) AS created_at",
        "stored.highlight_id",
    )


def _format_signed_amount(amount_col: str) -> Column:
    return F.concat(
        F.when(F.col(amount_col) < 0, "-").otherwise(""),
        format_amount(F.zeroifnull(amount_col)),
    )


def with_rule_based_highlights(payloads: DataFrame) -> DataFrame:
    """Add template-based ``tr_explanation`` and ``en_explanation`` columns and a null ``error`` to anomaly payloads."""
    with_top_contributor = payloads.withColumn("leader", F.get("contributors", 0))
    template_args = {
        "month": F.date_format("month", "yyyy-MM"),
        "month_tr": "anomaly.month_label_tr",
        "metric": "metric_name",
        "metric_tr": "anomaly.metric_name_tr",
        "current": _format_signed_amount("anomaly.curr_value"),
        "previous": _format_signed_amount("anomaly.prev_value"),
        "label": "leader.label",
        "amount": _format_signed_amount("leader.amount"),
        "share": "leader.share_pct",
    }
    explanation_cols = {
        f"{language}_explanation": F.concat_ws(
            "",
            fill(change_template, **template_args),
            F.when(
                F.col("leader").isNotNull(), fill(contributor_template, **template_args)
            ),
        )
        for language, (
            change_template,
            contributor_template,
        ) in RULE_BASED_HIGHLIGHT_TEMPLATES.items()
    }
    return with_top_contributor.withColumns(
        {**explanation_cols, "error": F.lit(None).cast("string")}
    ).drop("leader")


def with_signal_texts(anomalies: DataFrame) -> DataFrame:
    """Add formatted signals: ``yoy_text`` and ``rolling_text`` (e.g. ``-12.3%``), ``zscore_text`` (e.g. ``2.12``)."""
    return anomalies.withColumns(
        {
            "yoy_text": format_fixed_point("yoy_pct", 1, suffix="%"),
            "rolling_text": format_fixed_point("rolling_pct", 1, suffix="%"),
            "zscore_text": format_fixed_point("zscore", 2),
        }
    )


def with_detection_explanation(replies: DataFrame) -> DataFrame:
    """Add an ``explanation`` of why each anomaly was flagged: the model's ``body``, falling back to a rule template."""
    template_args = {
        "yoy": "yoy_text",
        "rolling": "rolling_text",
        "zscore": "zscore_text",
    }
    rule_explanations = [
        F.when(F.col("detection_reason") == reason, fill(template, **template_args))
        for reason, template in RULE_TEMPLATES.items()
    ]
    return replies.withColumn("model_text", strip("body")).withColumns(
        {
            "source": F.expr("if(model_text IS NULL, 'rule', 'model')"),
            "explanation": F.coalesce(
                "model_text", *rule_explanations, F.lit(UNKNOWN_RULE_MESSAGE)
            ),
        }
    )
