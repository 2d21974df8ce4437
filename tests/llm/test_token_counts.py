from functools import cache

import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from ledgerloom.llm.segment_tree import PRE_TOKEN, SegmentTree
from ledgerloom.llm.token_counts import apply_edits, count_tokens, load_vocabulary
from ledgerloom.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_clashing_columns,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import values

EDIT_SCHEMA = "doc_id long, sequence int, start long, deleted long, inserted string"
TEXT_FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "'ll",
    "12",
    ".",
    "!?",
    "é",
    "中",
    "。",
    "😀",
    " ",
    "\x1c",
    "<|endoftext|>",
]
snippets = strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=60).map(
    "".join
)


@cache
def encoding():
    return tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN, mergeable_ranks=load_vocabulary(), special_tokens={}
    )


def whole_count(text):
    return len(encoding().encode_ordinary(text or ""))


@settings(max_examples=300, deadline=None, database=None)
@given(
    snippets,
    strategies.lists(
        strategies.tuples(
            strategies.integers(0, 150), strategies.integers(0, 30), snippets
        )
    ),
)
def test_segment_tree_root_matches_full_recount_after_each_edit(text, edits):
    tree = SegmentTree.of(text, whole_count, 3)
    for start, deleted, inserted in edits:
        text = text[:start] + inserted + text[start + deleted :]
        tree.replace(start, deleted, inserted)
        assert (tree.text, tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            whole_count(text),
        )


def test_counts_match_full_encoding_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a1" * 60_000 + " " * 150_000 + "b", prose(1, 50_000)]
    docs = with_clashing_columns(make_corpus_df(spark, texts), "n_tokens")
    counts_df = count_tokens(docs, load_vocabulary())
    assert values(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(whole_count, texts))
    )
    assert preserves_clashing_columns(counts_df, docs)


def test_counts_tokens_in_very_long_whitespace_run(spark):
    assert values(
        count_tokens(make_corpus_df(spark, [" " * 1_100_000]), load_vocabulary()),
        "n_tokens",
    ) == [1_100_000]


def test_stored_trees_reencode_only_text_around_edits(spark):
    vocabulary = load_vocabulary()
    text = prose(1, 20_000)
    stored_df = materialize(
        count_tokens(make_corpus_df(spark, [text, text]), vocabulary), "counted"
    )
    first_edit_df = apply_edits(
        stored_df, table(spark, EDIT_SCHEMA, [(0, 1, 50_001, 7, "[gone]")]), vocabulary
    )
    second_edit_df = apply_edits(
        materialize(first_edit_df, "counted"),
        table(spark, EDIT_SCHEMA, [(0, 2, 3, 0, "x")]),
        vocabulary,
    )
    expected = text[:3] + "x" + text[3:50_001] + "[gone]" + text[50_008:]
    edited_row, unchanged_row = values(
        second_edit_df, "doc_id", "text", "n_tokens", "reencoded_chars"
    )
    assert (
        edited_row[:3] == (0, expected, whole_count(expected))
        and 0 < edited_row[3] < 600
    )
    assert unchanged_row == (1, text, whole_count(text), 0)


def test_only_edited_documents_reach_python_when_trees_are_stored(spark, monkeypatch):
    vocabulary = load_vocabulary()
    decode_calls = spark.sparkContext.accumulator(0)
    stored_df = materialize(
        count_tokens(make_corpus_df(spark, map(prose, range(300))), vocabulary),
        "counted",
    )

    def decode_and_count(text):
        decode_calls.add(1)
        return text.as_py().decode()

    monkeypatch.setattr("ledgerloom.llm.token_counts._decoded", decode_and_count)
    edited_df = apply_edits(
        stored_df,
        table(spark, EDIT_SCHEMA, [(n, 1, 0, 0, "New ") for n in (0, 100, 200)]),
        vocabulary,
    )
    expected = [
        (n, whole_count("New " * (n % 100 == 0) + prose(n))) for n in range(300)
    ]
    assert (
        sorted(edited_df.select("doc_id", "n_tokens").collect()) == expected
        and decode_calls.value == 3
    )


def test_handles_edge_case_edits_multiple_passes_and_stale_tree(
    spark, without_broadcasts
):
    vocabulary = load_vocabulary()
    rows = [(1, "abc"), (1, "abc"), (2, None), (3, None), (None, "no id"), (4, "stale")]
    docs = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    counts_df = count_tokens(docs, vocabulary).withColumn(
        "text", F.regexp_replace("text", "stale", "quite fresh now")
    )
    edits = [
        (1, 2, None, None, " end"),
        (1, 2, None, None, " end"),
        (1, None, -4, 1, None),
        (1, 3, 2, 99, "!"),
        (2, 1, 7, 7, "new"),
        (None, 1, 0, 1, "?"),
        (9, 1, 0, 1, "?"),
    ]
    result = apply_edits(
        counts_df, table(spark, EDIT_SCHEMA, edits), vocabulary, edits_per_pass=2
    )
    expected = [
        (None, "no id"),
        (1, "bc!"),
        (1, "bc!"),
        (2, "new"),
        (3, None),
        (4, "quite fresh now"),
    ]
    assert values(result, "doc_id", "text", "n_tokens") == [
        (*row, whole_count(row[1])) for row in expected
    ]
    assert preserves_clashing_columns(result, docs)


def test_empty_inputs_return_no_rows(spark):
    vocabulary = load_vocabulary()
    assert apply_edits(
        count_tokens(make_corpus_df(spark, []), vocabulary),
        table(spark, EDIT_SCHEMA, []),
        vocabulary,
    ).isEmpty()
