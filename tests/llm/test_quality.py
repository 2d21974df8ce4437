import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.llm import quality
from ledgerloom.llm.quality import (
    STANDARD_RULES,
    Rule,
    apply_cascade,
    drop_low_quality,
    order_rules,
    plan_cascade,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_clashing_columns,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import values

COUNT_COLUMNS = [
    quality.N_WORDS,
    quality.WORD_CHARS,
    quality.N_SYMBOLS,
    quality.N_DUP_LINES,
    quality.N_REPEAT_WORDS,
]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "#", "\r\n", "é "], k=size))
        for size in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        prose(1, 100_000) + " " + prose(1, 50),
    ]
    result = apply_cascade(
        make_corpus_df(spark, texts), STANDARD_RULES, report=COUNT_COLUMNS
    )
    expected = [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert (
        values(result, "doc_id", *(metric.name for metric in COUNT_COLUMNS)) == expected
    )
    assert not re.search("Python|Exchange", get_executed_plan(result))


def test_each_rule_rejects_matching_text_regardless_of_rule_order(spark):
    # Synthetic low-quality texts, one per rule.
    words = prose(3).split()
    texts_by_rule = {
        None: prose(2),
        "too_short": prose(2, 9),
        "repetitive": f"{prose(2)} {prose(2, 8)}",
        "symbol_heavy": " | ".join(words),
        "shouting": prose(3).upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1040))),
        "repeated_lines": "\n".join([prose(4, 200), *["read more"] * 4]),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "odd_word_length": " ".join(word * 9 for word in words),
    }
    docs = make_corpus_df(spark, texts_by_rule.values())
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        assert values(apply_cascade(docs, rules), "doc_id", "rejected_by", "kept") == [
            (doc_id, rule_name, rule_name is None)
            for doc_id, rule_name in enumerate(texts_by_rule)
        ]


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap",
        (quality.TEXT,),
        lambda text: F.when(text == "brief", F.raise_error("reached")).isNotNull(),
    )
    result = apply_cascade(
        make_corpus_df(spark, ["brief", prose(1)]).repartition(2),
        [quality.TOO_SHORT, raising_rule],
    )
    assert values(result.where("kept"), "doc_id") == [1]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, (), F.lit) for name in ("slow", "cheap", "redundant", "idle")]
    outcomes = Counter(
        {
            (True, True, True, False): 20,
            (True, False, False, False): 30,
            (False,) * 4: 50,
        }
    )
    steps = order_rules(rules, [10, 1, 2, 1.5], outcomes)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.2),
        ("slow", 0.3),
        ("idle", 0),
        ("redundant", 0),
    ]


def test_cascade_plan_uses_sampled_rejection_rates(spark):
    docs = make_corpus_df(
        spark, [prose(seed).upper() if seed % 2 else prose(seed) for seed in range(40)]
    )
    steps = plan_cascade(docs, STANDARD_RULES[1:4])
    assert (steps[0].rule.name, steps[0].rejected_share, len(steps)) == (
        "shouting",
        0.5,
        3,
    )


def test_handles_clashing_columns_duplicate_rows_and_empty_input(spark):
    docs = make_corpus_df(spark, [prose(1), None])
    docs = with_clashing_columns(docs.union(docs), "kept")
    assert preserves_clashing_columns(apply_cascade(docs, STANDARD_RULES), docs)
    filtered_df = drop_low_quality(docs, STANDARD_RULES[:1])
    assert (
        filtered_df.columns == docs.columns
        and values(filtered_df, "doc_id", "kept") == [(0, "mine")] * 2
    )
    assert drop_low_quality(make_corpus_df(spark, []), STANDARD_RULES[:1]).isEmpty()
