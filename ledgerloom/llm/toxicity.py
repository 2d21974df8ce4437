"""Toxicity scoring with a subsequence-kernel SVM and the Nystroem approximation.

Training uses multiple-instance learning (Andrews et al., 2002): each sentence is a bag of words, scored by its most
toxic word. Labelled texts may contain one or more sentences. Every sentence in a clean text is a negative example. In a
toxic text, the highest-scoring sentence and any that the SVM already flags are positive examples. Training alternates
between selecting these examples and refitting the SVM. A text's score comes from a logistic regression on its highest
word margins, calibrated on out-of-fold predictions.

The kernel operates on individual words. Whitespace-separated tokens are joined into one word if they are all single
characters, or if together they spell a learned toxic word.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slice_by_bytes
from ledgerloom.llm.frames import (
    sample_distinct_rows,
    sample_texts,
    unused_column_name,
    text_of,
)
from ledgerloom.llm.similarity import hash_shingles
from ledgerloom.llm.string_kernel import sum_weighted_features, fit_svm, project
from ledgerloom.session import materialize

_MAX_WORD_LENGTH = 24
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_PUNCTUATION = re.compile(r"[^\w\s]+")
_SPELLED_OUT = re.compile(r" \S \S(?: \S)+(?= )")
# Map leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")

_NUM_FOLDS = 3
_CLEAN_WORDS_AT_ONCE = 800
_MARGIN_TOLERANCE = 0.5
_VARIANTS_PER_WORD = 3
_ERROR_COST = 10.0
_SIGNIFICANCE_THRESHOLD = 9.0
_BYTES_AT_ONCE = 2 << 20
_WORD_CACHE_SIZE = 600_000


def _tokenize(text: str) -> list[str]:
    return _PUNCTUATION.sub("", text.lower()).replace("_", "").split()


def split_words(text: str) -> list[str]:
    """Split text into lowercase words and strip punctuation, so "i.d.i.o.t" becomes "idiot".

    Spaced-out words such as "i d i o t" produce the joined word as well as the individual letters. Very long words are
    split into overlapping chunks that cover the whole word.
    """
    words = _tokenize(text)
    words += [
        run.replace(" ", "") for run in _SPELLED_OUT.findall(f" {' '.join(words)} ")
    ]
    if max(map(len, words), default=0) <= _MAX_WORD_LENGTH:
        return words
    step = _MAX_WORD_LENGTH // 2
    return [
        word[i : i + _MAX_WORD_LENGTH]
        for word in words
        for i in range(0, max(len(word) - step, 1), step)
    ]


def _normalize_leetspeak(word: str) -> str:
    """Replace leetspeak digits with letters, so "m0r0n" becomes "moron". Numbers are left unchanged."""
    return (
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_TABLE)
    )


def _rejoin_split_insults(
    words: list[str], insults: frozenset[str], beginnings: set[str], openers: set[str]
) -> Iterator[str]:
    """Yield insults formed by joining consecutive ``words``, such as "stupid" from "st up id".

    A match must start with a token in ``openers``. ``beginnings`` holds the proper prefixes of ``insults``.
    """
    for start in compress(range(len(words)), map(openers.__contains__, words)):
        joined = words[start]
        for word in words[start + 1 : start + _MAX_WORD_LENGTH]:
            joined += word
            if _normalize_leetspeak(joined) in insults:
                yield joined
            if joined.translate(_LEETSPEAK_TABLE) not in beginnings:
                break


def _margin_features(margins: np.ndarray) -> list[float]:
    """Build a text's calibration features: max margin, its excess over 1, top-2 mean, top-1% mean and an intercept.

    Margins are clipped to [-1, 1]. The excess is a separate feature so that a single high-confidence insult still
    affects the score of a long text.
    """
    top_k = 2 + len(margins) // 100
    top_margins = np.sort(
        np.partition(np.append(margins, (-1.0, -1.0)), -top_k)[-top_k:]
    )
    excess = min(max(top_margins[-1] - 1, 0), 1)
    top_margins = top_margins.clip(-1, 1)
    return [
        top_margins[-1],
        excess,
        (top_margins[-1] + top_margins[-2]) / 2,
        top_margins.sum() / top_k,
        1.0,
    ]


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ToxicityModel(NamedTuple):
    """A word-level SVM with text-level score calibration.

    ``landmarks``, ``coefficients`` and ``bias`` define each word's margin. ``curve`` holds the logistic regression
    coefficients used to score a text. ``insults`` holds the positive training words that the SVM classifies as toxic.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    curve: np.ndarray | None = None
    insults: frozenset[str] = frozenset()

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return (
            project(
                list(map(_normalize_leetspeak, words)),
                sum_weighted_features(self.landmarks, self.coefficients),
            )
            + self.bias
        )


class _TrainingSample:
    """Labelled texts, with each sentence encoded as indexes into the vocabulary ``words``."""

    def __init__(self, texts: Sequence[str], is_toxic: Sequence[bool]):
        vocabulary: dict[str, int] = {}

        def encode_sentence(sentence: str) -> np.ndarray:
            words = map(_normalize_leetspeak, split_words(sentence))
            return np.array(
                [vocabulary.setdefault(word, len(vocabulary)) for word in words],
                np.int64,
            )

        self.sentences = [
            list(filter(len, map(encode_sentence, _SENTENCE_END.split(text))))
            for text in texts
        ]
        self.texts = [
            np.concatenate([np.empty(0, np.int64), *sentences])
            for sentences in self.sentences
        ]
        self.words = np.array(list(vocabulary), object)
        self.is_toxic = np.array(is_toxic, bool)

    def _texts_per_word(self, mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self.words))
        for text_index in np.flatnonzero(mask):
            counts[self.texts[text_index]] += 1
        return counts

    def _toxic_words(
        self, mask: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring words of toxic sentences and how many texts selected each, most frequent first."""
        votes = Counter()
        for i in np.flatnonzero(mask & self.is_toxic):
            top_ids = np.array(
                [
                    sentence[margins[sentence].argmax()]
                    for sentence in self.sentences[i]
                ],
                np.int64,
            )
            votes.update(
                np.unique(
                    top_ids[
                        margins[top_ids]
                        >= min(margins[top_ids].max(initial=-np.inf), 0)
                    ]
                )
            )
        return np.array(votes.most_common()).T

    def _suspicion(
        self, toxic_freq: np.ndarray, clean_freq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a frequency-based score and label for each word: 1 if clearly toxic, -1 if clearly clean, else 0.

        The score measures how much more often the word and its subsequences occur in toxic texts than in clean ones.
        """
        odds = toxic_freq.sum() / clean_freq.sum()
        expected = clean_freq * odds
        lift = np.log(
            (sum_weighted_features(self.words, toxic_freq) + 0.5)
            / (sum_weighted_features(self.words, expected) + 0.5)
        )
        scores = project(self.words, lift.clip(0) ** 2) + np.log(
            (toxic_freq + 1) / (expected + 1)
        )
        is_toxic = (toxic_freq >= 8 * expected) & (
            (toxic_freq - 4 * expected) * np.log1p(1 / odds) > _SIGNIFICANCE_THRESHOLD
        )
        return scores, is_toxic.astype(int) - (toxic_freq < 3 * expected)

    def fit(self, mask: np.ndarray, landmarks: int) -> ToxicityModel:
        """Train an SVM on the texts selected by ``mask``, using toxic words and the hardest negatives as landmarks.

        Every clean text is negative evidence for its words, even those also selected as positives from a toxic
        sentence. Hard negative mining adds clean words to the working set as they approach the decision boundary,
        highest margin first. Training stops when there are no new hard negatives and the set of flagged toxic words
        matches that of an earlier iteration.
        """
        toxic_freq = self._texts_per_word(mask & self.is_toxic)
        clean_freq = self._texts_per_word(mask & ~self.is_toxic)
        if not (toxic_freq.any() and clean_freq.any()):
            return ToxicityModel([], np.empty(0), -1.0)
        prior_scores, prior_labels = self._suspicion(toxic_freq, clean_freq)
        margins = (prior_scores - prior_scores.max() - 1) / (np.ptp(prior_scores) + 1)
        clean_ids = np.flatnonzero(clean_freq)

        def select_top(words: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
            return words[np.argsort(-scores[words], kind="stable")[:count]]

        sampled_ids = select_top(
            clean_ids,
            clean_freq / np.random.default_rng(0).random(len(clean_freq)),
            _CLEAN_WORDS_AT_ONCE // 2,
        )
        negatives = np.union1d(
            sampled_ids, select_top(clean_ids, margins, _CLEAN_WORDS_AT_ONCE)
        )
        max_margins = margins - 1
        seen_flagged_sets = set()
        while True:
            positives, votes = self._toxic_words(mask, margins + 100 * prior_labels)
            landmark_words = list(
                self.words[
                    np.append(
                        positives[: landmarks // 2],
                        select_top(negatives, max_margins, landmarks),
                    )[:landmarks]
                ]
            )
            model = _fit_word_classifier(
                self.words[positives],
                np.sqrt(votes),
                self.words[negatives],
                clean_freq[negatives],
                landmark_words,
            )
            margins = model.margins(self.words)
            max_margins = np.maximum(max_margins, margins)
            flagged = frozenset(self.words[positives[margins[positives] > 0]])
            hard_negatives = np.setdiff1d(
                clean_ids[margins[clean_ids] > _MARGIN_TOLERANCE - 1], negatives
            )
            if flagged in seen_flagged_sets and not len(hard_negatives):
                return model._replace(insults=flagged)
            seen_flagged_sets.add(flagged)
            negatives = np.union1d(
                negatives, select_top(hard_negatives, margins, _CLEAN_WORDS_AT_ONCE)
            )


def _fit_word_classifier(
    toxic_words: np.ndarray,
    toxic_weights: np.ndarray,
    clean_words: np.ndarray,
    clean_weights: np.ndarray,
    landmarks: list[str],
) -> ToxicityModel:
    """Fit the word-level SVM, augmenting toxic words with low-weight misspellings for robustness to obfuscation."""
    variants = [
        variant
        for word in toxic_words
        for variant in _generate_insertion_variants(word)
    ]
    weights = np.concatenate(
        [toxic_weights, toxic_weights.repeat(_VARIANTS_PER_WORD) / 10, clean_weights]
    )
    labels = np.repeat(
        [1.0, -1.0], [len(toxic_words) + len(variants), len(clean_words)]
    )
    solution = fit_svm(
        [*toxic_words, *variants, *clean_words],
        labels,
        _ERROR_COST * weights,
        landmarks,
    )
    return ToxicityModel(landmarks, solution[:-1], solution[-1])


def _deduplicated_indexes(texts: Sequence[str]) -> list[int]:
    """Return the indexes of texts that are not near-duplicates of earlier ones.

    Repeated copies of a toxic text would otherwise make all of its words appear toxic.
    """
    seen_hashes, unique_indexes = set(), []
    for index, text in enumerate(texts):
        min_hashes = hash_shingles(text.encode(), 5)[:16].tolist()
        if 2 * len(seen_hashes.intersection(min_hashes)) <= len(min_hashes):
            unique_indexes.append(index)
        seen_hashes.update(min_hashes)
    return unique_indexes


def _generate_insertion_variants(word: str) -> list[str]:
    """Generate deterministic misspellings of a word, each with one inserted letter."""
    rng = random.Random(word)
    positions = rng.choices(range(len(word) + 1), k=_VARIANTS_PER_WORD)
    return [
        word[:position] + rng.choice(string.ascii_lowercase) + word[position:]
        for position in positions
    ]


def _fit_calibration_curve(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression with a small L2 penalty and non-negative margin coefficients."""
    weights = len(is_toxic) / (
        2 * np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )
    coefs = np.zeros(features.shape[1])
    l2_penalty = 0.1
    for _ in range(25):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (weights * (is_toxic - probs)) - l2_penalty * coefs
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(coefs))
        coefs += np.linalg.solve(hessian, gradient)
    min_index = coefs[:-1].argmin()
    return (
        coefs
        if coefs[min_index] >= 0
        else _fit_calibration_curve(
            features * (np.arange(len(coefs)) != min_index), is_toxic
        )
    )


def fit_toxicity_model(
    texts: Sequence[str], is_toxic: Sequence[bool], landmarks: int = 300
) -> ToxicityModel:
    """Train on in-memory texts. With no texts, all scores are 0.5; with a single class, they are biased towards it."""
    unique_indexes = _deduplicated_indexes(texts)
    sample = _TrainingSample(
        [texts[index] for index in unique_indexes],
        [is_toxic[index] for index in unique_indexes],
    )
    folds = np.argsort(np.argsort(sample.is_toxic, kind="stable")) % _NUM_FOLDS
    features = np.empty((len(unique_indexes), len(_margin_features(np.empty(0)))))
    with ThreadPoolExecutor(_NUM_FOLDS + 1) as executor:
        *fold_models, model = executor.map(
            lambda fold: sample.fit(folds != fold, landmarks), range(_NUM_FOLDS + 1)
        )
    for fold, fold_model in enumerate(fold_models):
        margins = fold_model.margins(sample.words)
        for text_index in np.flatnonzero(folds == fold):
            features[text_index] = _margin_features(margins[sample.texts[text_index]])
    return model._replace(curve=_fit_calibration_curve(features, sample.is_toxic))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 1000,
    sample_bytes: int = 8 << 20,
    landmarks: int = 300,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on documents labelled 0 or 1, sampling at most ``rows_per_class`` per class and ``sample_bytes`` in total.

    Sampling is hash-based and therefore deterministic. Null labels and ids are ignored. A document with multiple
    labels is treated as toxic if any of them is positive.
    """
    doc_labels = labels.select(
        F.col(doc_id).alias("id"), (F.col(label).cast("int") > 0).alias("is_toxic")
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("id").agg(F.max("is_toxic").alias("is_toxic")), "labels"
    )
    toxic, clean = (
        sample_distinct_rows(doc_labels.where(condition), rows_per_class)
        for condition in ("is_toxic", "NOT is_toxic")
    )
    sampled = toxic.union(clean)
    labelled = docs.select(F.col(doc_id).alias("id"), text_of(text).alias("text")).join(
        F.broadcast(sampled), "id"
    )
    rows = sample_texts(
        materialize(labelled.select("text", "is_toxic"), "labelled"),
        2 * rows_per_class,
        sample_bytes,
    )
    return fit_toxicity_model(
        [row.text for row in rows], [row.is_toxic for row in rows], landmarks
    )


def _score_texts(
    model: ToxicityModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Score texts in chunks of a few megabytes, evaluating the kernel once per uncached word."""
    margin_cache: dict[str, float] = {}
    prefixes = {word[:end] for word in model.insults for end in range(1, len(word))}
    start_tokens = set()
    rejoin_insults = partial(
        _rejoin_split_insults,
        insults=model.insults,
        beginnings=prefixes,
        openers=start_tokens,
    )

    def cache_margins(words: Iterable[str]) -> None:
        if uncached := list(set(words).difference(margin_cache)):
            margin_cache.update(zip(uncached, model.margins(uncached).tolist()))
            start_tokens.update(
                word
                for word in uncached
                if word.translate(_LEETSPEAK_TABLE) in prefixes
            )

    for texts in batches:
        features, worst_words = [], []
        for chunk in slice_by_bytes(texts, _BYTES_AT_ONCE):
            decoded = [text.decode(errors="replace") for text in chunk.to_pylist()]
            tokenized = list(map(split_words, decoded))
            rejoined_words = []
            if len(margin_cache) > _WORD_CACHE_SIZE:
                margin_cache.clear()
            cache_margins(chain.from_iterable(tokenized))
            for text, words in zip(decoded, tokenized):
                # Split insults are rare, so only run sentence splitting on texts that contain a candidate.
                if any(rejoin_insults(words)):
                    existing, sentences = set(words), map(
                        _tokenize, _SENTENCE_END.split(text)
                    )
                    matches = [
                        word
                        for sentence in sentences
                        for word in rejoin_insults(sentence)
                        if word not in existing
                    ]
                    words += matches
                    rejoined_words += matches
            cache_margins(rejoined_words)
            for words in tokenized:
                margins = np.fromiter(
                    map(margin_cache.__getitem__, words), float, len(words)
                )
                features.append(_margin_features(margins))
                worst_words.append(
                    words[margins.argmax()] if features[-1][0] > 0 else None
                )
        scores = _logistic(np.array(features) @ model.curve)
        yield pa.StructArray.from_arrays(
            [scores, pa.array(worst_words, pa.string())], ["score", "worst_word"]
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``worst_word`` (null if none is flagged).

    Scoring uses the full text and no other column. A text with no words gets the minimum score. No shuffle is needed.
    """

    @F.arrow_udf("score double, worst_word string")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _score_texts(model, batches)

    temp_col = unused_column_name(docs, "toxicity")
    result = F.col(temp_col)
    predicted = (result.score >= threshold).cast("int")
    output_columns = {
        "score": result.score,
        "predicted": predicted,
        "worst_word": result.worst_word,
    }
    scored = docs.withColumn(
        temp_col, toxicity.asNondeterministic()(text_of(text).cast("binary"))
    )
    return scored.withColumns(output_columns).drop(temp_col)
