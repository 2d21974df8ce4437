"""The ready-made queries on the sample tables."""

import random
import re
from html import unescape

import pytest

from ledgerloom.llm import queries, toxicity
from ledgerloom.queries.plain_sql import SqlFiles
from tests.llm.test_token_counts import whole_count
from tests.llm.test_url_lists import make_rule_history_df
from tests.support import diff_against_sql, records, values

QUERIES_WITH_REFERENCE_SQL = [
    "quality_verdicts",
    "language_scores",
    "benchmark_leaks",
    "near_duplicate_classes",
    "balanced_shards",
]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_its_sql(spark, medium_data, name):
    result = getattr(queries, name)(spark, medium_data)
    assert (
        diff_against_sql(result, SqlFiles(queries.SQL_FOLDER), name, medium_data) == []
    )


def test_page_texts_are_the_text_of_the_article_elements(spark, large_data):
    def article(html):
        inside = html.partition("<article>")[2].partition("</article>")[0]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inside)).split())

    pages = values(queries.read_table(spark, large_data, "pages"), "page_id", "html")
    assert values(queries.extract_page_texts(spark, large_data), "page_id", "text") == [
        (n, article(html)) for n, html in pages
    ]


def test_toxicity_is_recognised_in_held_out_documents(spark, large_data):
    labels = queries.read_table(spark, large_data, "labels")
    rows = records(
        queries.compute_toxicity_scores(spark, large_data)
        .where("held_out")
        .join(labels, "doc_id")
    )
    caught = sum(row["predicted"] and row["toxic"] for row in rows)
    assert caught > 0.9 * sum(row["toxic"] for row in rows) and caught > 0.9 * sum(
        row["predicted"] for row in rows
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_toxicity_is_recognised_in_any_order_of_the_training_rows(
    spark, large_data, monkeypatch, seed
):
    sample_texts = toxicity.sample_texts

    def shuffled(*arguments):
        rows = sample_texts(*arguments)
        return random.Random(seed).sample(rows, len(rows))

    monkeypatch.setattr(toxicity, "sample_texts", shuffled)
    test_toxicity_is_recognised_in_held_out_documents(spark, large_data)


def test_the_mixture_is_as_large_as_the_corpus(spark, small_data):
    mixture = records(queries.build_source_mixture(spark, small_data))
    words = sum(
        len(text.split())
        for text in values(queries.read_table(spark, small_data, "documents"), "text")
    )
    assert (
        sum(row["n_tokens"] for row in mixture) == pytest.approx(words, rel=0.1)
        and 0 < mixture[0]["exponent"] < 1
    )


def test_pages_are_blocked_only_while_their_domain_is_listed(spark, medium_data):
    # Made-up fetch times, from the first of October 1969 on, and a made-up list.
    fetched_at = "timestamp_seconds(86400 * (page_id % 30 - 92)) AS fetched_at"
    captures = queries.read_table(spark, medium_data, "pages").selectExpr(
        "*", fetched_at
    )
    rows = records(
        queries.classify_captured_urls(
            captures, make_rule_history_df(spark, [("example.net", "block", 10, 20)])
        )
    )
    listed = [
        bool(re.match(r"\w+://[^/]*\.example\.net\b", row["url"], re.IGNORECASE))
        for row in rows
    ]
    expected = [
        is_listed and 10 <= row["page_id"] % 30 < 20
        for row, is_listed in zip(rows, listed)
    ]
    assert (
        [row["blocked"] for row in rows] == expected
        and any(expected)
        and len(rows) == captures.count()
    )


def test_token_counts_equal_whole_encodings_before_and_after_an_edit(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents")
    edits = docs.where("doc_id % 2 = 0").selectExpr(
        "doc_id", "1 sequence", "0 start", "5 deleted", "'A' inserted"
    )
    counts = values(
        queries.count_tokens_before_and_after_edits(docs, edits),
        "doc_id",
        "n_tokens",
        "n_tokens_edited",
    )
    texts = values(docs, "doc_id", "text")
    assert counts == [
        (n, whole_count(text), whole_count(text if n % 2 else f"A{text[5:]}"))
        for n, text in texts
    ]


def test_languages_are_recognised_in_held_out_documents(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    rows = records(
        queries.predict_languages(spark, medium_data)
        .where("held_out")
        .join(docs, "doc_id")
    )
    right = [
        row["lang_pred"] == row["lang"] for row in rows if row["lang_pred"] != "und"
    ]
    assert len(right) > 300 and sum(right) > 0.98 * len(right)
