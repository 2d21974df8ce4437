"""Tests for language identification. All sentences are synthetic."""

import numpy as np
import pytest

from ledgerloom.llm import language_id
from ledgerloom.llm.language_id import (
    Encoder,
    identify_languages,
    letters_of,
    train_prototypes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_clashing_columns,
    get_executed_plan,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import values

SENTENCES = {
    "de": [
        "Die Kinder spielen nach der Schule im Garten.",
        "Ich weiß nicht, ob der Zug noch pünktlich kommt.",
    ],
    "en": [
        "The children are playing with their friends.",
        "I do not know whether the train is running today.",
    ],
    "hi": ["बच्चे स्कूल के बाद बगीचे में खेलते हैं।"],
    "ru": ["Дети играют в саду после школы.", "Я не знаю, придёт ли поезд вовремя."],
    "zh": ["孩子们放学后在花园里玩。"],
}
TRAINING_ROWS = [
    (language, text) for language, texts in SENTENCES.items() for text in texts
]


def make_labelled_df(spark, rows):
    return table(spark, "lang string, text string", rows)


def reference_profile(encoder, text):
    letters = letters_of(text.encode())
    profile = np.zeros(encoder.dimensions)
    letters = letters and letters.rjust(encoder.order)
    for end in range(encoder.order - 1, len(letters)):
        ngram_vector = np.ones(encoder.dimensions)
        for offset in range(encoder.order):
            signs = 1.0 - 2 * np.unpackbits(
                encoder.letter_bits(ord(letters[end - offset]))
            )
            ngram_vector *= np.roll(signs, 8 * offset)
        profile += ngram_vector
    return profile


@pytest.fixture(scope="module")
def prototypes(spark):
    unusable_rows = [(None, "no label"), ("xx", None), ("xx", "12 ?"), ("de", "")]
    training_df = make_labelled_df(
        spark, [*TRAINING_ROWS, TRAINING_ROWS[0], *unusable_rows]
    )
    return train_prototypes(
        with_clashing_columns(training_df, "label", "vector").repartition(3)
    )


def test_normalization_keeps_only_letters_and_their_combining_marks():
    assert (
        letters_of("Ça\tva-T-il? 42 स्कूल_x".encode() + b"\xff")
        == " ça va t il स्कूल x "
    )
    assert letters_of("12 ² \N{COMBINING ACUTE ACCENT} 😀".encode()) == ""


@pytest.mark.parametrize("order", [1, 3, 5])
def test_profiles_match_reference_ngram_sum_across_batch_boundaries(monkeypatch, order):
    encoder = Encoder(256, order)
    texts = ["", "a", prose(1), "?", *(text for _, text in TRAINING_ROWS), prose(1), ""]
    expected = [reference_profile(encoder, text) for text in texts]
    for letters_per_batch in (7, 1000):
        monkeypatch.setattr(language_id, "_LETTERS_AT_ONCE", letters_per_batch)
        monkeypatch.setattr(language_id, "_RUNS_AT_ONCE", 50)
        assert np.array_equal(
            encoder.profiles([letters_of(text.encode()) for text in texts]), expected
        )


def test_prototypes_equal_sum_of_training_profiles(prototypes):
    def sum_profiles(language):
        return sum(
            reference_profile(Encoder(), text)
            for label, text in [*TRAINING_ROWS, TRAINING_ROWS[0]]
            if label == language
        )

    assert prototypes.languages == list(SENTENCES)
    assert np.array_equal(prototypes.vectors, list(map(sum_profiles, SENTENCES)))


def test_unseen_texts_get_nearest_language_and_cosine_similarity(spark, prototypes):
    texts = [
        "DER GARTEN ist nicht schön",
        "they were raining",
        "बच्चे खेलते",
        "поезд после школы",
        "在花园里",
    ]
    predictions_df = identify_languages(make_corpus_df(spark, texts), prototypes)
    profiles = np.array([reference_profile(Encoder(), text) for text in texts])
    similarities = [
        a @ b / np.sqrt(a @ a * (b @ b)) for a, b in zip(profiles, prototypes.vectors)
    ]
    assert values(predictions_df, "doc_id", "lang_pred", "score") == list(
        zip(range(5), SENTENCES, map(pytest.approx, similarities))
    )
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_long_text_is_classified_without_truncation(spark, prototypes):
    text = SENTENCES["en"][0] * 15_000 + SENTENCES["de"][0] * 40_000
    assert values(
        identify_languages(make_corpus_df(spark, [text]), prototypes), "lang_pred"
    ) == ["de"]


def test_handles_edge_case_rows(spark, prototypes):
    docs_df = with_clashing_columns(
        make_corpus_df(spark, EDGE_CASE_TEXTS * 2), "score", "_language"
    )
    predictions_df = identify_languages(docs_df, prototypes)
    rows = [row[1:] for row in values(predictions_df, "doc_id", "lang_pred", "score")]
    assert [row == ("und", 0) for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS * 2
    ]
    assert (
        rows[:7] == rows[7:]
        and all(0 <= score <= 1 for _, score in rows)
        and preserves_clashing_columns(predictions_df, docs_df)
    )
    assert identify_languages(make_corpus_df(spark, []), prototypes).isEmpty()


def test_ties_resolve_to_first_language_and_empty_model_returns_undetermined(spark):
    tied_prototypes = train_prototypes(
        make_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    for model, expected in (
        (tied_prototypes, ("a", pytest.approx(1))),
        (train_prototypes(make_labelled_df(spark, [])), ("und", 0)),
    ):
        assert values(
            identify_languages(make_corpus_df(spark, ["same"]), model),
            "lang_pred",
            "score",
        ) == [expected]
