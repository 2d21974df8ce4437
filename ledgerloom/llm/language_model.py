"""Score documents with a context-mixing language model and a unigram baseline for comparison.

Both models use the full training set. Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token
appended per text. A document's score depends only on its text and the model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import context_mixing
from ledgerloom.llm.batches import rebatch_by_bytes
from ledgerloom.llm.context_mixing import NUM_CELLS, NUM_WEIGHTS, BitTable, ContextMixer
from ledgerloom.llm.context_table import (
    Block,
    Blocks,
    ContextTable,
    count_contexts,
    join_counts,
    lean_jobs,
)
from ledgerloom.llm.frames import (
    Lookup,
    content_key,
    broadcast_with_code,
    unused_column_name,
    text_of,
)
from ledgerloom.session import materialize

_BYTES_AT_ONCE = 16 << 20
_COMMON_KEYS = 2_000_000
_COMMON_WORDS = 400_000


def _text_as_binary(text: str) -> Column:
    return text_of(text).cast("binary").alias("text")


def _select_keyed_texts(
    docs: DataFrame, text: str, is_training: Column | bool = True
) -> DataFrame:
    training_count = F.when(F.lit(is_training), 1).otherwise(0)
    return docs.select(
        content_key(text).alias("key"),
        _text_as_binary(text),
        training_count.alias("copies"),
    )


def _with_scores(
    docs: DataFrame, scores: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Join the columns of ``scores``, which has one row per text ``key``, onto ``docs``."""
    key_col = unused_column_name(docs, "key")
    scores_col = unused_column_name(docs, "found")
    joined = Lookup(scores).attach(
        docs.withColumn(key_col, content_key(text)),
        F.col(key_col),
        scores_col,
        F.col(doc_id),
    )
    return joined.withColumns(
        {name: F.col(scores_col)[name] for name in scores.columns if name != "key"}
    ).drop(key_col, scores_col)


class LanguageModel(NamedTuple):
    """Trained model: counts in ``contexts``, ``weights`` per predictor and gate, and calibrated ``costs`` in bits."""

    contexts: ContextTable
    weights: np.ndarray
    costs: np.ndarray

    def mixer(self) -> ContextMixer:
        return ContextMixer(
            context_mixing.build_scoring_log_odds_table(
                self.contexts.common, self.weights
            ),
            self.costs,
        )

    def bits(self, streams: Sequence[bytes]) -> np.ndarray:
        """Compute code lengths for a small in-memory batch of token streams."""
        return self.mixer().bits(streams, [self.contexts.evidence(streams)])


def _sum_over_blocks(
    blocks: Blocks, block_fn: Callable[..., np.ndarray], table: BitTable, size: int
) -> np.ndarray:
    """Apply ``block_fn`` to each block of training texts and sum the resulting integer vectors of length ``size``."""
    broadcast_table = broadcast_with_code(blocks.texts.sparkSession, table)

    def aggregate_block(block: Block) -> pa.Table:
        sums = block_fn(broadcast_table.value, block.streams, block.copies, block.rare)
        return pa.table({"place": np.flatnonzero(sums), "n": sums[sums != 0]})

    indices, sums = (
        blocks.teaching()
        .apply(aggregate_block, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
        .columns
    )
    broadcast_table.destroy()
    total = np.zeros(size, np.int64)
    total[indices.to_numpy()] = sums.to_numpy()
    return total


def _fit(blocks: Blocks, contexts: ContextTable) -> LanguageModel:
    """Train weights online per block, average them, then use the averaged weights to build the calibration table."""
    inputs = context_mixing.build_training_input_table(contexts.common)
    weights = context_mixing.average_weights(
        _sum_over_blocks(blocks, context_mixing.learn_weights, inputs, 2 * NUM_WEIGHTS)
    )
    log_odds = context_mixing.build_training_log_odds_table(contexts.common, weights)
    costs = context_mixing.compute_calibrated_costs(
        _sum_over_blocks(blocks, context_mixing.count_cells, log_odds, NUM_CELLS)
    )
    return LanguageModel(contexts, weights, costs)


def train_language_model(
    docs: DataFrame, *, common_keys: int = _COMMON_KEYS, text: str = "text"
) -> LanguageModel:
    """Fit context counts, gated weights and calibration on all ``docs``. With no documents, every bit costs one bit.

    ``common_keys`` limits how many (frequent context, byte) pairs are broadcast. The remaining pairs are joined, so the
    limit does not affect scores.
    """
    with lean_jobs(docs.sparkSession):
        contexts, blocks = count_contexts(_select_keyed_texts(docs, text), common_keys)
        return _fit(blocks, contexts)


def _compute_code_lengths(blocks: Blocks, model: LanguageModel) -> DataFrame:
    """Score each text. Results are materialized eagerly to free the blocks' shuffle data before the next shuffle."""
    broadcast_mixer = broadcast_with_code(blocks.texts.sparkSession, model.mixer())

    def score_block(block: Block) -> pa.Table:
        bits = broadcast_mixer.value.bits(block.streams, block.rare)
        return pa.table(
            {
                "key": block.keys,
                "total_bits": bits,
                "bytes": list(map(len, block.streams)),
            }
        )

    scores = blocks.apply(
        score_block, "key struct<high long, low long>, total_bits double, bytes long"
    )
    scores = materialize(scores, "code-lengths")
    broadcast_mixer.destroy()
    bits = F.col("total_bits")
    return scores.withColumns(
        {"bits_per_byte": bits / F.col("bytes"), "score": -math.log10(2) * bits}
    ).drop("bytes")


def score_language(
    docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add each text's code length as ``total_bits`` and ``bits_per_byte``, and its log10 probability as ``score``.

    The byte count covers the tokens plus one separator each, so even an empty text counts as one byte.
    """
    with lean_jobs(docs.sparkSession):
        blocks = join_counts(_select_keyed_texts(docs, text), model.contexts)
        return _with_scores(docs, _compute_code_lengths(blocks, model), doc_id, text)


@dataclass(frozen=True)
class Vocabulary:
    """Word frequencies in ``counts (key, count)``, with totals for ``texts``, ``tokens`` and ``distinct`` tokens."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int


def _words(texts: pa.Array) -> pa.ListArray:
    """Split each of the binary ``texts`` into words on ASCII whitespace, lowercasing A-Z."""
    normalized = pc.ascii_lower(
        pc.ascii_trim_whitespace(texts.cast(pa.string(), safe=False))
    )
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )
    return pa.ListArray.from_arrays(words.offsets, words.values.cast(pa.binary()))


def count_vocabulary(docs: DataFrame, *, text: str = "text") -> Vocabulary:
    """Count every token in ``docs``. The counts are materialized as a table, with no limit on vocabulary size."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in rebatch_by_bytes(
            (batch["text"] for batch in batches), _BYTES_AT_ONCE
        ):
            word_counts = pc.value_counts(
                pa.chunked_array(_words(chunk).values for chunk in chunks)
            )
            yield pa.record_batch(word_counts.flatten(), ["key", "n"])
        pa.default_memory_pool().release_unused()

    partial_counts = docs.select(_text_as_binary(text)).mapInArrow(
        count_words, "key binary, n long"
    )
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("n").alias("count")), "vocabulary"
    )
    num_texts, (num_words, num_distinct) = (
        docs.count(),
        counts.agg(F.sum("count"), F.count("*")).first(),
    )
    return Vocabulary(
        counts, num_texts, (num_words or 0) + num_texts, num_distinct + (num_texts > 0)
    )


def _select_most_frequent(counts: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` most frequent words, using a log-count histogram (under 200 rows) to avoid a sort."""
    log_bucket = F.floor(4 * F.log("count"))
    cumulative_words, min_bucket = 0, math.inf
    for bucket, num_words in sorted(
        counts.groupBy(log_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_words += num_words
        min_bucket = bucket if cumulative_words <= max_words else min_bucket
    return counts.where(log_bucket >= min_bucket)


def _compute_unigram_scores(
    docs: DataFrame, vocabulary: Vocabulary, common_words: int, text: str
) -> DataFrame:
    common_counts = _select_most_frequent(
        vocabulary.counts.where("octet_length(key) <= 32"), common_words
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        common_counts.selectExpr("key", "log10(count + 1)").toArrow()
    )

    @F.arrow_udf("words long, logs double, rare array<binary>")
    def compute_word_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common_keys, common_log_counts = broadcast_table.value.columns

        def compute_chunk_stats(
            words: pa.ListArray, vocab_indices: pa.ChunkedArray
        ) -> pa.Array:
            log_counts = common_log_counts.take(vocab_indices).fill_null(0).to_numpy()
            rare = np.flatnonzero(log_counts == 0)
            sums = np.bincount(
                pc.list_parent_indices(words), log_counts, len(words)
            ).astype(float)
            rare = pa.ListArray.from_arrays(
                np.searchsorted(rare, words.offsets).astype("i4"),
                words.values.take(rare),
            )
            return pa.StructArray.from_arrays(
                [words.value_lengths().cast("i8"), sums, rare],
                ["words", "logs", "rare"],
            )

        # Each index_in call rehashes all common words, so combine many batches per call to amortize the cost.
        for chunks in rebatch_by_bytes(batches, _BYTES_AT_ONCE):
            tokenized_chunks = [_words(chunks.pop(0)) for _ in range(len(chunks))]
            vocab_indices = pc.index_in(
                pa.chunked_array(words.values for words in tokenized_chunks),
                common_keys,
            )
            while tokenized_chunks:
                num_words = len(tokenized_chunks[0].values)
                yield compute_chunk_stats(
                    tokenized_chunks.pop(0), vocab_indices[:num_words]
                )
                vocab_indices = vocab_indices[num_words:]
        pa.default_memory_pool().release_unused()

    key = content_key(text)
    row_id = F.monotonically_increasing_id().alias("serial")
    stats = docs.select(
        key.alias("key"), compute_word_stats(_text_as_binary(text)).alias("tally")
    )
    stats = materialize(
        stats.select(row_id, "key", "tally.*", F.size("tally.rare").alias("n_rare")),
        "tallies",
    )
    rare_words = stats.select("serial", F.explode("rare").alias("word"))
    matches = Lookup(vocabulary.counts, is_stored=True).attach(
        rare_words, F.col("word"), "entry", F.col("serial"), "inner"
    )
    rare_stats = matches.groupBy("serial").agg(
        F.expr("count(*) AS known"), F.expr("sum(log10(entry.count + 1)) AS rare_logs")
    )

    n_tokens = F.col("words") + 1
    log_denominator = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    n_known = (
        F.col("words")
        - F.col("n_rare")
        + F.zeroifnull("known")
        + int(vocabulary.texts > 0)
    )
    log_count_sum = (
        F.col("logs") + F.zeroifnull("rare_logs") + math.log10(vocabulary.texts + 1)
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": log_count_sum - n_tokens * log_denominator,
    }
    return (
        stats.join(rare_stats, "serial", "left")
        .groupBy("key")
        .agg(*(F.max(expr).alias(name) for name, expr in scores.items()))
    )


def score_unigrams(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    common_words: int = _COMMON_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (add-one smoothed log10 probability).

    At most ``common_words`` frequent words, of up to 32 bytes each, are broadcast. Only occurrences of the remaining
    words, which are few and evenly distributed, are shuffled to join with their counts.
    """
    return _with_scores(
        docs,
        _compute_unigram_scores(docs, vocabulary, common_words, text),
        doc_id,
        text,
    )


def train_and_score(
    docs: DataFrame, is_training: Column, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Train both models on rows matching ``is_training``, then add their scores and ``train_tokens`` to all ``docs``.

    See ``score_language`` and ``score_unigrams`` for the output columns. Non-training rows do not affect either model.
    Duplicate training texts count every time: each is processed once, with its counts and gradients weighted by its
    number of occurrences.
    """
    with lean_jobs(docs.sparkSession):
        contexts, blocks = count_contexts(
            _select_keyed_texts(docs, text, is_training),
            _COMMON_KEYS,
            keep_totals=False,
        )
        code_lengths = _compute_code_lengths(
            blocks, _fit(blocks, contexts)
        ).dropDuplicates(["key"])
        vocabulary = count_vocabulary(docs.where(is_training), text=text)
        scores = code_lengths.join(
            _compute_unigram_scores(docs, vocabulary, _COMMON_WORDS, text), "key"
        )
        scored_docs = _with_scores(docs, scores, doc_id, text)
    return scored_docs.withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long"))
