"""Build one executive report per company, anomalous month and language, from a model reply or a fallback template."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.display import LANGUAGES, fill, month_label_tr
from ledgerloom.functions.documents import ANY_OBJECT, only_string, string_at, value_at
from ledgerloom.functions.text import UNKNOWN, file_slug, null_if_empty, coalesce_text
from ledgerloom.operators.detection import REASONS
from ledgerloom.operators.ranking import collect_in_order
from ledgerloom.operators.replies import parse_executive_replies
from ledgerloom.tables import MONTH_KEY

FALLBACK_FORMATS = ("itemised", "count_only")
ENTRY_FIELDS = ("metric", "change", "why_anomaly", "root_cause")

# Expected schema of the model's report in one language. Leaf fields are variants so that their types can be checked.
MODEL_REPORT_SCHEMA = """struct<
    title: variant,
    overview: variant,
    anomalies: array<struct<metric: variant, change: variant, why_anomaly: variant, root_cause: variant>>,
    action_recommendations: array<variant>
>"""

# All static report text, as (Turkish, English) pairs.
PHRASE_TEMPLATES = {
    "title": ("{month}: olağan dışı kalemler", "{month}: unusual figures"),
    "overview": (
        "Bu ay olağan dışı bulunan kalem sayısı: {count}.",
        "Figures found unusual this month: {count}.",
    ),
    "action": (
        "Listedeki kalemlerin en büyük kayıtlarını belgeleriyle karşılaştırın.",
        "Check the largest postings of each listed figure against their documents.",
    ),
    "narrative": (
        "{month} kapanışında {count} kalem kendi geçmişinden ayrıştı. Bu metin yalnızca rakamlardan derlenmiştir.",
        "At the close of {month}, {count} of the figures broke with their history. This text rests on the data alone.",
    ),
    "yoy_and_rolling": (
        "Hem geçen yılın aynı ayından hem de son üç ayın ortalamasından uzak.",
        "Far from both the same month last year and the three-month average.",
    ),
    "yoy": ("Geçen yılın aynı ayından uzak.", "Far from the same month last year."),
    "rolling": (
        "Son üç ayın ortalamasından uzak.",
        "Far from the three-month average.",
    ),
    "zscore": (
        "Son altı ayın olağan dalgalanmasının dışında.",
        "Outside the usual spread of the last six months.",
    ),
    "untitled": ("Aylık rapor", "Monthly report"),
    "not_given": ("Belirtilmedi", "Not given"),
    "overview_section": ("## Özet\n\n{text}", "## Summary\n\n{text}"),
    "anomalies_section": (
        "## Olağan dışı kalemler\n\n{text}",
        "## Unusual figures\n\n{text}",
    ),
    "entry": (
        "{heading}\n\n**Hareket:** {change}\n\n**İşaretlenme nedeni:** {why_anomaly}\n\n**Kaynağı:** {root_cause}",
        "{heading}\n\n**Movement:** {change}\n\n**Why it was flagged:** {why_anomaly}\n\n**Cause:** {root_cause}",
    ),
    "actions_section": ("## Yapılacaklar\n\n{text}", "## Next steps\n\n{text}"),
    "narrative_section": (
        "## Ayın öyküsü\n\n{text}",
        "## The month in brief\n\n{text}",
    ),
    "footer": (
        "---\n\n*Defter kayıtlarından otomatik derlenmiştir.*",
        "---\n\n*Compiled automatically from the ledger.*",
    ),
    "notice": (
        "Bu ay için Türkçe rapor bulunmuyor.",
        "There is no English report for this month.",
    ),
}


def _by_language(build_expression: Callable[[str], Column]) -> Column:
    """Select the expression that matches the row's ``language``."""
    return F.when(F.expr("language = 'tr'"), build_expression("tr")).otherwise(
        build_expression("en")
    )


def _localize_phrase(phrase_key: str, **values: Column | str) -> Column:
    """Render a phrase template in the row's language, filling its placeholders from ``values``."""
    return _by_language(
        lambda language: fill(
            PHRASE_TEMPLATES[phrase_key][LANGUAGES.index(language)], **values
        )
    )


def _explode_literals(
    df: DataFrame, column_name: str, values: tuple[str, ...]
) -> DataFrame:
    return df.withColumn(column_name, F.explode(F.lit(list(values))))


def build_month_briefs(digest: DataFrame) -> DataFrame:
    """Aggregate to one row per company and anomalous month, with the ``anomalies`` count and two rank-ordered arrays.

    ``digest`` holds the full model input. ``outline`` is the subset used by fallback reports; it is a separate column
    so that jobs that need no prompt can skip computing contributors.
    """
    outline_columns = digest.drop(
        *MONTH_KEY, "prev_formatted", "curr_formatted", "top_contributors"
    ).columns
    return digest.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("anomalies"),
        collect_in_order("severity_rank", F.struct(*digest.columns)).alias("digest"),
        collect_in_order("severity_rank", F.struct(*outline_columns)).alias("outline"),
    )


def _fallback_entry(item: Column) -> Column:
    is_turkish = F.expr("language = 'tr'")
    reason_texts = [
        F.when(item.detection_reason == reason, _localize_phrase(reason))
        for reason in REASONS
    ]
    return F.struct(
        F.when(is_turkish, item.metric_name_tr)
        .otherwise(item.metric_name)
        .alias("metric"),
        F.concat_ws(" ", item.change_text, F.when(is_turkish, item.direction)).alias(
            "change"
        ),
        F.coalesce(*reason_texts).alias("why_anomaly"),
        null_if_empty(
            _by_language(lambda language: item[f"root_cause_{language}"])
        ).alias("root_cause"),
    )


def _fallback_content() -> Column:
    """Build fallback report content from the row's ``outline``, in its ``language`` and ``source`` format."""
    is_itemised = F.col("source") == "itemised"
    template_values = {"month": month_label_tr("month"), "count": "anomalies"}
    return F.struct(
        _localize_phrase("title", **template_values).alias("title"),
        _localize_phrase("overview", **template_values).alias("overview"),
        F.when(is_itemised, F.transform("outline", _fallback_entry))
        .otherwise(F.array())
        .alias("entries"),
        F.when(is_itemised, F.array(_localize_phrase("action")))
        .otherwise(F.array())
        .alias("actions"),
        F.when(is_itemised, _localize_phrase("narrative", **template_values)).alias(
            "narrative"
        ),
    )


def build_fallback_reports(
    briefs: DataFrame, forms: tuple[str, ...] = FALLBACK_FORMATS
) -> DataFrame:
    """Build a template-based report, as a ``content`` struct, for each month, format (``source``) and language."""
    report_variants = _explode_literals(
        _explode_literals(briefs, "source", forms), "language", LANGUAGES
    )
    return report_variants.select(
        *MONTH_KEY,
        "language",
        "anomalies",
        "source",
        _fallback_content().alias("content"),
        F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("string").alias("prompt_digest"),
        F.lit(False).alias("is_missing"),
    )


def _model_entry(entry: Column) -> Column:
    return F.when(
        entry.isNotNull(),
        F.struct(*(only_string(entry[name]).alias(name) for name in ENTRY_FIELDS)),
    )


def _explode_languages(replies: DataFrame) -> DataFrame:
    """Return one row per reply and ``language``, with its ``source`` and that language's untyped ``report``."""
    report = _by_language(
        lambda language: value_at(f"report_{language}", MODEL_REPORT_SCHEMA)
    )
    return _explode_literals(
        parse_executive_replies(replies), "language", LANGUAGES
    ).withColumn("report", report)


def extract_model_entries(replies: DataFrame) -> DataFrame:
    """Extract the report ``entries`` in both languages from each usable executive reply."""
    usable_replies = _explode_languages(replies).where("source = 'model'")
    return usable_replies.select(
        *MONTH_KEY,
        "language",
        F.transform("report.anomalies", _model_entry).alias("entries"),
    )


def executive_reports(briefs_with_replies: DataFrame) -> DataFrame:
    """Build each month's report in both languages from briefs joined with their ``prompt_digest`` and reply columns.

    ``content`` holds either the model's output, with missing or wrongly typed fields set to null, or the fallback
    specified by ``source``. ``is_missing`` flags a language omitted from an otherwise usable reply.
    """
    report = F.col("report")
    report_fields = _by_language(
        lambda language: value_at(f"report_{language}", f"map<string, {ANY_OBJECT}>")
    )
    model_content = F.struct(
        only_string(report["title"]).alias("title"),
        only_string(report["overview"]).alias("overview"),
        F.transform(report["anomalies"], _model_entry).alias("entries"),
        F.transform(report["action_recommendations"], only_string).alias("actions"),
        _by_language(lambda language: string_at(f"narrative_{language}")).alias(
            "narrative"
        ),
    )
    is_from_model = F.col("source") == "model"
    return _explode_languages(briefs_with_replies).select(
        *MONTH_KEY,
        "language",
        "anomalies",
        "source",
        F.when(is_from_model, model_content)
        .otherwise(_fallback_content())
        .alias("content"),
        "error",
        "prompt_digest",
        (is_from_model & (F.zeroifnull(F.size(report_fields)) <= 0)).alias(
            "is_missing"
        ),
    )


def with_markdown(reports: DataFrame) -> DataFrame:
    """Render each report's ``content`` as ``markdown``, and list its ``sections`` and ``entry_headings``.

    Sections with an empty list or narrative are omitted. A missing language is rendered as a one-line notice.
    """
    content = F.col("content")
    is_missing = F.col("is_missing")
    default_text = _localize_phrase("not_given")

    def render_heading(entry: Column, index: Column) -> Column:
        return fill(
            "### {number}. {metric}",
            number=index + 1,
            metric=coalesce_text(entry["metric"], UNKNOWN),
        )

    def render_entry(entry: Column, index: Column) -> Column:
        fields = {
            name: F.coalesce(entry[name], default_text) for name in ENTRY_FIELDS[1:]
        }
        return _localize_phrase("entry", heading=render_heading(entry, index), **fields)

    entries = F.array_join(F.transform(content["entries"], render_entry), "\n\n")
    actions = F.array_join(
        F.transform(
            content["actions"], lambda action: fill("- {action}", action=action)
        ),
        "\n",
    )
    sections = {
        "title": fill(
            "# {title}",
            title=F.coalesce(content["title"], _localize_phrase("untitled")),
        ),
        "overview": _localize_phrase("overview_section", text=content["overview"]),
        "anomalies": F.when(
            F.size(content["entries"]) > 0,
            _localize_phrase("anomalies_section", text=entries),
        ),
        "actions": F.when(
            F.size(content["actions"]) > 0,
            _localize_phrase("actions_section", text=actions),
        ),
        "narrative": F.when(
            content["narrative"] != "",
            _localize_phrase("narrative_section", text=content["narrative"]),
        ),
        "footer": _localize_phrase("footer"),
    }

    def build_sections(section_texts: dict[str, Column]) -> Column:
        section_array = F.array(
            *(
                F.struct(F.lit(name).alias("name"), text.alias("text"))
                for name, text in section_texts.items()
            )
        )
        return F.filter(section_array, lambda section: section["text"].isNotNull())

    return (
        reports.withColumn(
            "parts",
            F.when(
                is_missing, build_sections({"notice": _localize_phrase("notice")})
            ).otherwise(build_sections(sections)),
        )
        .withColumns(
            {
                "sections": F.col("parts.name"),
                "entry_headings": F.coalesce(
                    F.transform(content["entries"], render_heading), F.array()
                ),
                "markdown": F.array_join("parts.text", "\n\n"),
            }
        )
        .drop("parts")
    )


def resolve_fallback_retries(
    fallbacks: DataFrame, regenerated_reports: DataFrame
) -> DataFrame:
    """Join published ``fallbacks`` to their regenerated reports, rendered as Markdown, and add the retry ``outcome``.

    The outcome is ``replaced`` if the new report came from a model, ``kept`` if it is also a fallback, and
    ``obsolete`` if there is no new report.
    """
    join_key = [*MONTH_KEY, "language"]
    published = fallbacks.selectExpr(
        *join_key, "file_name", "edition", "source AS old_source"
    )
    outcome_sql = "CASE WHEN source = 'model' THEN 'replaced' WHEN source IS NULL THEN 'obsolete' ELSE 'kept' END"
    return published.join(
        with_markdown(regenerated_reports), join_key, "left"
    ).selectExpr(
        *published.columns,
        "anomalies",
        "source",
        "markdown",
        "prompt_digest",
        "error",
        f"{outcome_sql} AS outcome",
    )


def report_file_name(run_date: date | None = None) -> Column:
    """Build the name ``report_<company>_<month>_<language>.md``, with ``run_date`` before the language if given."""
    run_date_parts = [F.lit(run_date.isoformat())] if run_date else []
    stem = F.concat_ws(
        "_",
        file_slug("company_name"),
        F.date_format("month", "yyyy-MM"),
        *run_date_parts,
        "language",
    )
    return fill("report_{stem}.md", stem=stem)
