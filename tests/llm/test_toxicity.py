"""Tests for the toxicity classifier. The insults and their obfuscated variants are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm.string_kernel import (
    DECAY,
    sum_weighted_features,
    fit_svm,
    kernel_matrix,
    project,
)
from ledgerloom.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    split_words,
    train_toxicity_model,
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

INSULTS = ["nitwit", "blockhead", "numbskull", "dimwit", "scoundrel"]


def make_sentence(seed, insult=None):
    words = prose(seed, 8).split()
    if insult:
        words.insert(random.Random(seed).randrange(9), insult)
    return " ".join(words)


def reference_kernel(left, right):
    def compute_subsequence_weights(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights["".join(padded[i] for i in indices)] += DECAY ** (
                indices[2] - indices[0] - 2
            )
        return weights

    def dot(first, second):
        return sum(weight * second[key] for key, weight in first.items())

    left = compute_subsequence_weights(left)
    right = compute_subsequence_weights(right)
    return dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5


def test_kernel_matches_subsequence_enumeration():
    words = ["a", "nitwit", "nixtwit", "banana", "aaaaaa", "été"]
    landmarks = ["nitwit", "ana", "étui"]
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    coefficients = np.array([1.0, -2.0, 0.5])
    assert kernel_matrix(words, landmarks) == pytest.approx(expected, abs=1e-5)
    assert project(
        words, sum_weighted_features(landmarks, coefficients)
    ) == pytest.approx(expected @ coefficients, abs=1e-5)


def test_svm_matches_full_kernel_svm_when_all_words_are_landmarks():
    words = [*INSULTS, *sorted(set(split_words(prose(1, 50))))]
    labels = np.where(np.arange(len(words)) < len(INSULTS), 1.0, -1.0)
    costs = np.linspace(1, 10, len(words))
    kernel = np.array(
        [[reference_kernel(left, right) for right in words] for left in words]
    )
    # Solve the dual problem by coordinate descent. Adding 1 to the kernel accounts for the bias term.
    hessian = np.outer(labels, labels) * (kernel + 1) + np.diag(0.5 / costs)
    duals = np.zeros(len(words))
    for i in [*range(len(words))] * 500:
        duals[i] = max(duals[i] + (1 - hessian[i] @ duals) / hessian[i, i], 0)
    *coefficients, bias = fit_svm(words, labels, costs, words)
    assert kernel @ coefficients + bias == pytest.approx(
        (kernel + 1) @ (labels * duals), abs=0.01
    )


def test_training_eliminates_false_positives_with_small_negative_batches(monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.toxicity._CLEAN_WORDS_AT_ONCE", 2)
    hard_negatives = [
        "nitwick",
        "blockhouse",
        "numbskill",
        "dimwood",
        "scoutdrill",
        "headblock",
        "skull",
        "roundel",
        "mwit",
    ]
    clean = [make_sentence(seed, hard_negatives[seed % 9]) for seed in range(100, 190)]
    toxic = [make_sentence(seed, INSULTS[seed % 5]) for seed in range(60)]
    model = fit_toxicity_model(toxic + clean, [True] * 60 + [False] * 90, landmarks=60)
    assert (
        model.margins(split_words(" ".join(clean))).max()
        < 0
        < model.margins(INSULTS).min()
    )


def test_split_words_does_not_truncate_long_words():
    assert any("nitwit" in part for part in split_words("x" * 1001 + "nitwit"))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_sentence(seed, None if seed % 4 else INSULTS[seed % 5])
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (9999, 1),
    ]
    docs = make_corpus_df(spark, [*texts, None])
    return train_toxicity_model(
        docs, table(spark, "doc_id long, toxic int", labels), landmarks=60
    )


def test_classifies_unseen_sentences(spark, model):
    texts = [
        make_sentence(seed, INSULTS[seed % 5] if seed % 2 else None)
        for seed in range(1000, 1200)
    ]
    predictions = values(
        score_toxicity(make_corpus_df(spark, texts), model),
        "doc_id",
        "predicted",
        "worst_word",
    )
    assert predictions == [
        (doc_id, doc_id % 2, INSULTS[doc_id % 5] if doc_id % 2 else None)
        for doc_id in range(200)
    ]


def test_detects_obfuscated_insults_and_insult_at_end_of_long_text(spark, model):
    obfuscated = [
        "n i t w i t",
        "d.i.m.w.i.t",
        "BLOCK-HEAD!",
        "numbskulll",
        "scouxndrel",
        "bloockheead",
        "num_bskull",
    ]
    texts = [make_sentence(seed, insult) for seed, insult in enumerate(obfuscated)] + [
        prose(1, 50_000) + " nitwit"
    ]
    assert values(score_toxicity(make_corpus_df(spark, texts), model), "predicted") == [
        1
    ] * len(texts)


def test_detects_insults_split_by_whitespace_within_a_sentence(spark, model):
    split_insults = [
        "nit wit",
        "sc ound rel",
        "d - i - m - w - i - t",
        "n\ti  t\tw  i\tt",
        "bl0ck h34d",
        "numb , skull",
    ]
    texts = [
        make_sentence(seed, insult)
        for seed, insult in enumerate([*split_insults, "nit. Wit"])
    ]
    expected_words = [
        "nitwit",
        "scoundrel",
        "dimwit",
        "nitwit",
        "bl0ckh34d",
        "numbskull",
    ]
    *predictions, cross_sentence = values(
        score_toxicity(make_corpus_df(spark, texts), model),
        "doc_id",
        "predicted",
        "worst_word",
    )
    assert (
        predictions == [(doc_id, 1, word) for doc_id, word in enumerate(expected_words)]
        and cross_sentence[2] != "nitwit"
    )


def test_normalizes_leetspeak_in_words_but_not_numbers(spark, model):
    words = ["n17w17", "bl0ckh34d", "5c0undr3l", "num8", "1717", "2024", "h2o"]
    texts = [make_sentence(seed, word) for seed, word in enumerate(words)]
    predictions = values(
        score_toxicity(make_corpus_df(spark, texts), model),
        "doc_id",
        "predicted",
        "worst_word",
    )
    assert predictions == [
        (doc_id, 1, word) if doc_id < 3 else (doc_id, 0, None)
        for doc_id, word in enumerate(words)
    ]


def test_clean_word_resembling_insults_is_not_flagged_despite_label_noise():
    toxic = [
        make_sentence(seed, f"wombat{suffix}")
        for seed, suffix in enumerate(["face", "brain", "head"] * 20)
    ]
    clean = [
        make_sentence(seed, "wombat" if seed % 4 == 0 else None)
        for seed in range(100, 400)
    ]
    mislabelled = [make_sentence(seed, "wombat") for seed in range(400, 404)]
    model = fit_toxicity_model(
        toxic + mislabelled + clean, [True] * 64 + [False] * 300, landmarks=60
    )
    toxic_margin, clean_margin = model.margins(["wombatbrain", "wombat"])
    assert toxic_margin > 0 > clean_margin


def test_handles_edge_case_inputs(spark, model):
    docs = with_clashing_columns(make_corpus_df(spark, EDGE_CASE_TEXTS * 2), "score")
    scored_df = score_toxicity(docs, model)
    assert all(
        0 <= score < 0.7 for score in values(scored_df, "score")
    ) and preserves_clashing_columns(scored_df, docs)
    assert score_toxicity(make_corpus_df(spark, []), model).isEmpty()


def test_training_handles_empty_single_class_and_contradictory_labels(spark):
    docs = make_corpus_df(spark, ["nitwit", None])
    untrained_model = train_toxicity_model(
        docs, table(spark, "doc_id long, toxic int", [])
    )
    assert values(score_toxicity(docs, untrained_model), "score") == [0.5, 0.5]
    assert (
        max(
            values(
                score_toxicity(
                    docs, fit_toxicity_model([prose(1), prose(2)], [False] * 2)
                ),
                "score",
            )
        )
        < 0.5
    )
    noisy_label_model = fit_toxicity_model(
        ["same", "same same", "", "same same same"], [True, False, True, False]
    )
    assert all(
        0 <= score <= 1
        for score in values(score_toxicity(docs, noisy_label_model), "score")
    )
