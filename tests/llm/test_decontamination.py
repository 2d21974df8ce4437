import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import (
    Winnowing,
    extract_bare_words,
    drop_contaminated,
    find_benchmark_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_clashing_columns,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import records, values


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_leaks(text, items):
    words = reference_words(text)
    leaked_positions = set()
    leaked_item_ids = set()
    for item_id, item in items:
        item = reference_words(item)
        size = min(len(item), 10)
        ngrams = (
            {tuple(item[start : start + size]) for start in range(len(item) - size + 1)}
            if item
            else ()
        )
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                leaked_positions.update(range(start, start + size))
                leaked_item_ids.add(str(item_id))
    return sorted(leaked_positions), sorted(leaked_item_ids)


@pytest.mark.parametrize("is_large", [False, True])
def test_leaks_match_brute_force_ngram_search(spark, request, is_large):
    if is_large:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(is_large)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [
        *enumerate(map(make_random_text, [0, 3, 5, 6, 7, 8, 9, 10, 11, 40, 300, 300]))
    ]
    items += [(20, "ONE!"), (21, None), (9, "a " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_random_text, range(0, 400, 5)),
        *(text for _, text in items),
        "a " * 30,
    ]
    result_rows = records(
        find_benchmark_leaks(
            make_corpus_df(spark, texts), make_benchmark_df(spark, items)
        ).orderBy("doc_id")
    )
    for row, text in zip(result_rows, texts, strict=True):
        leaked_positions = [
            position
            for span in row["leaked_spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (leaked_positions, row["leaked_items"]) == reference_leaks(
            text, items
        ) and row["contaminated"] == bool(leaked_positions)


def test_detects_ten_word_overlap_at_any_offset_and_ignores_nine_word_overlap(spark):
    item_words = [f"w{i}" for i in range(40)]
    texts = [
        f"{prose(offset, offset)} {' '.join(item_words[offset:offset + size])} end"
        for size in (9, 10)
        for offset in range(30)
    ]
    texts.append(f"{prose(1, 200_000)} {' '.join(item_words)}")
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item_words))])
    result_rows = records(
        find_benchmark_leaks(make_corpus_df(spark, texts), benchmark_df).orderBy(
            "doc_id"
        )
    )
    expected = [[]] * 30 + [
        [{"start": start, "end": start + 10}] for start in range(30)
    ]
    assert [row["leaked_spans"] for row in result_rows] == [
        *expected,
        [{"start": 200_000, "end": 200_040}],
    ]


def test_winnowing_selects_about_one_third_of_positions(spark):
    words_df = make_corpus_df(spark, [prose(1, 6000)]).select(
        extract_bare_words("text").alias("words")
    )
    assert (
        1800
        < words_df.select(
            F.size(F.array_distinct(Winnowing(10, 6).picks(F.col("words"))))
        ).first()[0]
        < 2200
    )


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (None, prose(1)),
        (None, prose(3)),
        (None, None),
    ]
    docs_df = with_clashing_columns(
        table(spark, "doc_id long, text string", rows), "contaminated"
    )
    benchmark_df = make_benchmark_df(spark, [(None, prose(1, 12))])
    assert preserves_clashing_columns(
        find_benchmark_leaks(docs_df, benchmark_df), docs_df
    )
    assert values(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text", "contaminated"
    ) == [
        (None, None, "mine"),
        (None, prose(3), "mine"),
        (1, prose(2), "mine"),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert values(
        find_benchmark_leaks(
            make_corpus_df(spark, [prose(1)]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [False]


def test_empty_corpus_has_no_leaks(spark):
    assert find_benchmark_leaks(
        make_corpus_df(spark, []), make_benchmark_df(spark, [(1, prose(1))])
    ).isEmpty()
