import random
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ledgerloom.llm.similarity import (
    SimilarityConfig,
    mix_hash64,
    compute_similarity_sketch,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_clashing_columns,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import values


def reference_duplicate_classes(texts, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate texts near the similarity threshold: a dense cluster, an edit chain, and texts sharing only a long passage."""
    rng = random.Random(7)
    cluster = [
        apply_random_edits(prose(1, 120), rng, rng.randint(0, 4)) for _ in range(150)
    ]
    chain = [prose(2, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    overlapping = [f"{prose(3, 100)} {prose(100 + i // 2, 25)} {i}" for i in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *cluster,
        *chain,
        *overlapping,
        *[prose(4)] * 30,
        prose(4).upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("pack_seats", [400, 4])
def test_components_match_all_pairs_reference(spark, pack_seats):
    texts = make_near_duplicate_texts()
    result = find_near_duplicates(
        make_corpus_df(spark, texts), SimilarityConfig(0.85), pack_seats=pack_seats
    )
    assert values(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_duplicate_classes(texts, 85)


def test_threshold_is_exact_for_long_texts_and_shuffle_joins(spark, without_broadcasts):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_text(*spec)
        for spec in [
            ("a", 100),
            ("a", 85),
            ("b", 100),
            ("b", 84),
            ("c", 10**5),
            ("c", 84_999),
        ]
    ]
    docs = with_clashing_columns(make_corpus_df(spark, texts), "kept")
    result = find_near_duplicates(docs, SimilarityConfig(0.85))
    assert values(result, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        5,
    ] and preserves_clashing_columns(result, docs)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (5, prose(1) + " more"),
        (None, prose(1)),
        (9, prose(1)),
        (5, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
        (7, None),
        (8, None),
    ]
    docs = with_clashing_columns(
        table(spark, "doc_id long, text string", rows), "class", "turn"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, 5, 5, 7, 8]


@pytest.mark.parametrize("size", [1, 3, 30, 3000])
def test_sketch_fills_all_bins_and_estimates_jaccard_similarity(size):
    estimates = []
    for trial in range(60):
        elements = mix_hash64(
            np.arange(4 * size, dtype=np.uint64) + np.uint64(trial << 32)
        )
        left = compute_similarity_sketch(elements[: 3 * size], 128)
        right = compute_similarity_sketch(elements[size:], 128)
        assert (
            np.array_equal(
                np.minimum(left, right), compute_similarity_sketch(elements, 128)
            )
            and len(set(left)) == 128
        )
        estimates.append(np.mean(left == right))
    assert (
        abs(np.mean(estimates) - 0.5) < 0.02
        and np.std(estimates) < 1.2 * (0.25 / 128) ** 0.5
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).isEmpty()
