import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from ledgerloom.llm.periodic_runs import find_periodic_runs
from ledgerloom.llm.queries import summarize_periodic_runs
from ledgerloom.llm.suffix_index import NONE, WaveletTree, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_clashing_columns,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import values


def reference_runs(words, min_repeats=4, min_length=6):
    """Find runs by brute force, trying periods in ascending order so each run is reported with its smallest period."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_length, min_repeats * period):
                runs.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def collect_periodic_runs(spark, texts, **options):
    result = find_periodic_runs(make_corpus_df(spark, texts), **options)
    rows = values(result, "doc_id", "n_words", "n_repeated", "collapsed_text", "runs")
    return [(*row[1:4], [tuple(run.values()) for run in row[4]]) for row in rows]


def expected_of(words, **options):
    runs = reference_runs(words, **options)
    collapsed = reference_collapse(words, runs)
    return len(words), len(words) - len(collapsed), " ".join(collapsed), runs


def make_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 5))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(rng, 0)
    repeated = (unit * 7)[
        : rng.choice([4 * len(unit) - 1, 4 * len(unit), rng.randint(1, 7 * len(unit))])
    ]
    return (
        make_nested_repeats(rng, 0)
        + repeated
        + make_nested_repeats(rng, rng.randrange(depth))
    )


def test_suffix_array_and_block_ranges_match_brute_force():
    symbols = [*random.Random(1).choices([1, 1, 1, 2], k=300), 0]
    suffix_array, repeated_blocks = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(301), key=lambda start: symbols[start:]
    )
    for width, starts, ranges in repeated_blocks:
        occurrences = {
            start: [
                i
                for i in range(301)
                if symbols[i : i + width] == symbols[start : start + width]
            ]
            for start in range(0, 301, width)
        }
        actual = {
            start: sorted(suffix_array[low:high])
            for start, low, high in zip(starts, *ranges)
        }
        assert actual == {
            start: positions
            for start, positions in occurrences.items()
            if len(positions) > 1
        }


@pytest.mark.parametrize("size", [1, 64, 129])
def test_wavelet_tree_finds_predecessor_and_successor_in_every_range(size):
    permutation = np.random.default_rng(size).permutation(size)
    ranges = np.array(
        [(low, high) for high in range(size + 1) for low in range(high)]
    ).T
    targets = permutation[ranges.sum(axis=0) // 2]
    for (low, high), target, *actual in zip(
        ranges.T, targets, *WaveletTree(permutation).neighbours(ranges, targets)
    ):
        in_range = permutation[low:high]
        assert actual == [
            max(in_range[in_range < target], default=NONE),
            min(in_range[in_range > target], default=NONE),
        ]


@pytest.mark.parametrize(
    "options", [{}, {"min_length": 1}, {"min_repeats": 6, "min_length": 20}]
)
def test_runs_match_brute_force(spark, options):
    rng = random.Random(7)
    texts = [
        *product("ab", repeat=12),
        *(make_nested_repeats(rng, rng.randint(1, 3)) for _ in range(600)),
    ]
    assert collect_periodic_runs(spark, map(" ".join, texts), **options) == [
        expected_of(words, **options) for words in texts
    ]


def test_finds_long_periods_and_long_runs_at_end_of_long_text(spark):
    prefix = [f"w{i}" for i in range(100_000)]
    passage = [f"p{i}" for i in range(9001)]
    ((n_words, n_repeated, collapsed, runs),) = collect_periodic_runs(
        spark, [" ".join(prefix + passage * 4 + ["ha"] * 300_000)]
    )
    assert (
        runs == [(100_000, 36_004, 9001), (136_004, 300_000, 1)]
        and n_words - n_repeated == 109_002
    )
    assert collapsed == " ".join([*prefix, *passage, "ha"])


def test_splits_only_on_ascii_whitespace_and_runs_do_not_span_documents(spark):
    texts = [
        " é\té\né\x0bé\x0cé\r é ",
        "a a a",
        "a a a",
        "a\N{NO-BREAK SPACE}" * 9,
        "a a a A a a a",
    ]
    assert [row[3] for row in collect_periodic_runs(spark, texts)] == [
        [(0, 6, 1)],
        [],
        [],
        [],
        [],
    ]


def test_handles_edge_case_inputs(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 3) * 9] * 2
    words = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    assert collect_periodic_runs(spark, texts) == list(
        map(expected_of, words)
    ) and collect_periodic_runs(spark, [None]) == [(0, 0, "", [])]
    docs = with_clashing_columns(make_corpus_df(spark, texts), "runs", "_runs")
    result = find_periodic_runs(docs)
    assert (
        preserves_clashing_columns(result, docs)
        and "Exchange" not in get_executed_plan(result)
        and collect_periodic_runs(spark, []) == []
    )
    with pytest.raises(ValueError):
        find_periodic_runs(docs, min_repeats=3)


def test_summary_reports_first_run_with_most_repeats(spark):
    summary_df = summarize_periodic_runs(
        make_corpus_df(spark, ["a b " * 4 + "a " + "c d " * 6 + "e " * 6, None])
    )
    runs_hash, collapsed_hash, empty_hash = (
        sha256(text).hexdigest()
        for text in (b"0,9,2\n9,12,2\n21,6,1\n", b"a b c d e", b"")
    )
    assert values(summary_df, *summary_df.columns) == [
        (0, 3, 9, 12, 2, 6000, runs_hash, collapsed_hash),
        (1, 0, None, None, None, None, empty_hash, empty_hash),
    ]
