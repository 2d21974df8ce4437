"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002) and a support vector machine (SVM) that uses it.

Word similarity is based on shared three-character subsequences, with both word boundaries counted as characters.
Each skipped character multiplies a subsequence's weight by ``DECAY``, so "stuxpid" remains similar to "stupid".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

DECAY = 0.5
NUM_SUBSEQUENCES = 64**3
"""Feature space size for 64 symbols: the word boundary, a to z, and 37 hash buckets for all other characters.

Hashing by code point keeps the letters of one alphabet distinct, but characters 37 code points apart collide.
"""

_WORD_BATCH_SIZE = 512


def _self_similarity(symbols: np.ndarray) -> np.ndarray:
    """Compute each word's kernel with itself by dynamic programming. ``symbols`` has shape (positions, words)."""
    positions = np.arange(len(symbols))
    gap_weights = np.tril(DECAY ** (positions[:, None] - positions - 1.0), -1).astype(
        np.float32
    )
    match_mask = (symbols[:, None] == symbols).astype(np.float32)
    match_weights = match_mask
    for _ in range(2):
        match_weights = match_mask * np.tensordot(
            gap_weights, gap_weights @ match_weights, 1
        )
    return match_weights.reshape(-1, symbols.shape[1]).sum(axis=0)


def _iter_subsequence_batches(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, subsequence codes, subsequence weights, word norms) for batches of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    chars = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    is_letter = (chars >= ord("a")) & (chars <= ord("z"))
    encoded = (
        np.where(is_letter, chars - (ord("a") - 1), 27 + chars % 37)
        * (chars != ord(" "))
    ).astype(np.uint8)
    offsets = np.cumsum(lengths + 1) - lengths - 1
    for length in np.unique(lengths):
        first, second, third = np.array(list(combinations(range(length + 2), 3))).T
        weights = (DECAY ** (third - first - 2.0)).astype(np.float32)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows, len(same_length_rows) // _WORD_BATCH_SIZE + 1
        ):
            symbols = encoded[offsets[rows] + np.arange(length + 2)[:, None]]
            symbols_int32 = symbols.astype(np.int32)
            codes = (
                (symbols_int32 << 12)[first]
                + (symbols_int32 << 6)[second]
                + symbols_int32[third]
            )
            yield rows, codes, weights, np.sqrt(_self_similarity(symbols))


def sum_weighted_features(words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the words' normalised feature vectors, with one entry per subsequence."""
    total = np.zeros(NUM_SUBSEQUENCES, np.float32)
    for rows, codes, weights, norms in _iter_subsequence_batches(words):
        np.add.at(
            total,
            codes.ravel(),
            np.outer(weights, coefficients[rows] / norms).astype(np.float32).ravel(),
        )
    return total


def project(words: Sequence[str], feature_weights: np.ndarray) -> np.ndarray:
    """Score each word against a vector from ``sum_weighted_features``.

    A score is the weighted kernel sum over the words used to build that vector, at a cost independent of their number.
    """
    scores = np.empty(len(words))
    for rows, codes, weights, norms in _iter_subsequence_batches(words):
        scores[rows] = weights @ feature_weights.take(codes) / norms
    return scores


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the normalised kernel matrix, with one row per word and one column per landmark."""
    is_used = sum_weighted_features(landmarks, np.ones(len(landmarks))) > 0
    code_to_column = np.cumsum(is_used) * is_used
    num_columns = is_used.sum() + 1

    def vectorize(batch: Sequence[str]) -> np.ndarray:
        dense = np.zeros(len(batch) * num_columns, np.float32)
        for rows, codes, weights, norms in _iter_subsequence_batches(batch):
            np.add.at(
                dense,
                (rows * num_columns + code_to_column[codes]).ravel(),
                np.outer(weights, 1 / norms).ravel(),
            )
        return dense.reshape(len(batch), num_columns)[:, 1:]

    landmark_matrix = vectorize(landmarks).T
    batch_size = 2 * _WORD_BATCH_SIZE
    return np.vstack(
        [
            vectorize(words[i : i + batch_size]) @ landmark_matrix
            for i in range(0, len(words), batch_size)
        ]
    )


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise half the squared weight norm plus the cost-weighted squared hinge loss using Newton's method."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        violates_margin = labels * (features @ weights) < 1
        scaled_features = features[violates_margin] * np.sqrt(
            2 * costs[violates_margin, None]
        )
        rhs = features[violates_margin].T @ (2 * costs * labels)[violates_margin]
        step = (
            np.linalg.solve(
                scaled_features.T @ scaled_features + np.eye(len(weights)), rhs
            )
            - weights
        )
        previous_loss, weights = objective(weights), min(
            (weights + step / 2**n for n in range(6)), key=objective
        )
        if objective(weights) > 0.999 * previous_loss:
            break
    return weights


def fit_svm(
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> np.ndarray:
    """Fit an SVM using the Nystroem approximation and return the landmark coefficients followed by the bias.

    A word's features are its kernel values with the landmarks times the inverse square root of their kernel matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel_matrix(landmarks, landmarks).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [kernel_matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )
    weights = _solve_svm(features, labels, costs)
    return np.append(whitening @ weights[:-1], weights[-1])
