"""Parse LLM replies, which may be wrapped in code fences, mixed with prose, truncated or missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import evaluate_once
from ledgerloom.functions.documents import (
    is_json,
    is_object,
    extract_top_level_strings,
    with_parsed_document,
)
from ledgerloom.functions.text import coalesce_text, strip
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.tables import KPI_KEY, MONTH_KEY

HIGHLIGHT = "highlight"
DETECTION = "detection"
EXECUTIVE = "executive"

SUBJECT_KEYS = {HIGHLIGHT: KPI_KEY, DETECTION: KPI_KEY, EXECUTIVE: MONTH_KEY}
"""The key columns that identify the subject of each kind of prompt."""

CODE_FENCE = "```"

_NO_REPLY_ERROR = "The model gave no reply"
_TOO_LARGE_ERROR = "The reply is too large or too deeply nested to be read"
_OVERSIZED_KEY_PATTERN = r'(?s)[{,]\s*+"(?:[^"\\]|\\.){50000,}+"\s*+:'
"""Matches keys over the JSON parser's non-configurable length limit. Text containing one cannot be validated."""


def get_latest_replies(replies: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the ``body`` and ``error`` of the most recently received reply for each key."""
    latest = rank_within_groups(
        replies,
        "recency",
        key_columns,
        [F.desc("received_at"), F.desc("reply_id")],
        limit=1,
    )
    return latest.select(*key_columns, "body", "error")


def _strip_json_tag(text: Column) -> Column:
    return F.regexp_replace(text, r"\Ajson", "")


def _classify_reply_format(text: Column) -> Column:
    """Classify text as a JSON ``object``, ``other`` JSON, ``prose`` or ``unreadable``. Null input returns null."""
    return (
        F.when(
            is_json(text), F.when(text.rlike(r"\A\s*\{"), "object").otherwise("other")
        )
        .when(text.rlike(_OVERSIZED_KEY_PATTERN), "unreadable")
        .when(text.isNotNull(), "prose")
    )


def parse_highlight_replies(replies: DataFrame) -> DataFrame:
    """Parse the ``body`` of highlight replies into ``outcome``, ``tr_explanation``, ``en_explanation`` and ``error``.

    If a reply starts with a code fence, only the fenced content is parsed. A JSON object of any size provides both
    languages (``json``), and non-JSON text is used as the Turkish explanation (``text``). Failed calls, non-object
    JSON and JSON that exceeds the parser's limits produce no explanations (``error``).
    """
    text = F.col("text")
    fenced_content = _strip_json_tag(F.split(text, CODE_FENCE, 3)[1])
    cleaned_replies = replies.withColumn("text", strip("body")).withColumn(
        "text", F.when(text.startswith(CODE_FENCE), fenced_content).otherwise(text)
    )
    classified_replies = cleaned_replies.withColumn(
        "shape", evaluate_once(_classify_reply_format(text))
    )
    explanations = F.when(
        F.col("shape") == "object",
        extract_top_level_strings(text, "tr_explanation", "en_explanation"),
    )
    parsed_replies = classified_replies.withColumn(
        "strings", evaluate_once(explanations)
    )
    is_parsed = F.isnotnull("strings")
    is_prose = F.col("shape") == "prose"
    error_sql = f"""CASE
        WHEN text IS NULL THEN coalesce(error, '{_NO_REPLY_ERROR}')
        WHEN shape = 'other' THEN 'The reply is JSON but not an object'
        WHEN shape != 'prose' AND strings IS NULL THEN '{_TOO_LARGE_ERROR}'
    END"""
    return parsed_replies.withColumns(
        {
            "outcome": F.when(is_parsed, "json")
            .when(is_prose, "text")
            .otherwise("error"),
            "tr_explanation": F.when(
                is_parsed, coalesce_text("strings.tr_explanation")
            ).when(is_prose, text),
            "en_explanation": F.when(
                is_parsed, coalesce_text("strings.en_explanation")
            ).when(is_prose, ""),
            "error": F.expr(error_sql),
        }
    ).drop("text", "shape", "strings")


def parse_executive_replies(replies: DataFrame) -> DataFrame:
    """Parse the ``body`` of executive replies into ``document`` and determine the ``source`` of each report.

    A JSON object is used as is (``model``). Any other reply falls back to ``itemised`` and a failed call to
    ``count_only``, with the reason in ``error``. The first and last lines of a code-fenced reply are stripped.
    """
    fence_pattern = rf"(?s)\A{CODE_FENCE}[^\n]*\n(?:json)?(.*)\n[^\n]*\z"
    cleaned_replies = replies.withColumn(
        "text", F.regexp_replace(strip("body"), fence_pattern, "$1")
    )
    call_failed = F.col("body").isNull()
    is_too_large = _classify_reply_format(F.col("text")).isin("object", "unreadable")
    parse_error = F.when(is_too_large, _TOO_LARGE_ERROR).otherwise(
        "The reply is not one JSON object"
    )
    return (
        with_parsed_document(cleaned_replies, "text")
        .withColumns(
            {
                "source": F.when(call_failed, "count_only")
                .when(is_object(), "model")
                .otherwise("itemised"),
                "error": F.when(
                    call_failed, coalesce_text("error", _NO_REPLY_ERROR)
                ).when(~is_object(), parse_error),
            }
        )
        .drop("text")
    )


def filter_usable_replies(replies: DataFrame, kind: str) -> DataFrame:
    """Return the replies of the given ``kind`` that have usable content, so their prompts need no retry."""
    replies = replies.where(F.col("kind") == kind)
    if kind == HIGHLIGHT:
        usable_replies = parse_highlight_replies(replies).where(
            "tr_explanation != '' OR en_explanation != ''"
        )
    elif kind == EXECUTIVE:
        usable_replies = parse_executive_replies(replies).where("source = 'model'")
    else:
        usable_replies = replies.where(strip("body") != "")
    return usable_replies.select(*replies.columns)
