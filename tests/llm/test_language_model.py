import math
import random
import string
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies

from ledgerloom.llm.context_counts import (
    PREDICTOR_SHIFT,
    Counts,
    ContextStats,
    run_starts,
)
from ledgerloom.llm.context_mixing import (
    CONTEXTS,
    Context,
    count_cells,
    count_keys,
    learn_weights,
    average_weights,
    iter_byte_batches,
    compute_calibrated_costs,
    to_token_stream,
    build_training_input_table,
    build_training_log_odds_table,
)
from ledgerloom.llm.context_table import count_contexts, lean_jobs
from ledgerloom.llm.frames import content_key, broadcast_with_code
from ledgerloom.llm.language_model import (
    count_vocabulary,
    score_language,
    score_unigrams,
    train_and_score,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tests.support import records, values


def phrases(seed):
    """Generate text with predictable word order by sampling 30 phrases from a fixed pool of 40."""
    return " ".join(
        prose(phrase_seed, 4)
        for phrase_seed in random.Random(seed).choices(range(40), k=30)
    )


def collect_counts(model):
    return Counts.total(
        Counts.unpack(bytes(row.counts)) for row in model.contexts.rows.collect()
    )


def get_model_arrays(model):
    return [*collect_counts(model), *model.contexts.common, model.weights, model.costs]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_corpus_df(spark, [*map(phrases, range(200)), *EDGE_CASE_TEXTS[:-1]])
    )


@pytest.mark.parametrize("length", [0, 5, 300, 4096])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = to_token_stream((phrases(999) * 9).encode())[:length]
    probabilities = 2 ** (
        model.bits([prefix])
        - model.bits([prefix + bytes([byte]) for byte in range(256)])
    )
    assert sum(probabilities) == pytest.approx(1, abs=1e-3)


def test_bits_per_byte_increases_from_unseen_text_to_shuffled_words_to_noise(
    spark, model
):
    text, rng = phrases(1000), random.Random(1)
    shuffled = " ".join(rng.sample(text.split(), 120))
    noise = "".join(rng.sample(text, len(text)))
    docs_df = make_corpus_df(spark, [text, shuffled, noise, f" {text.upper()}\n"])
    rows = records(score_language(docs_df, model).orderBy("doc_id"))
    costs = [row["bits_per_byte"] for row in rows]
    assert 2 * costs[0] < costs[1] < costs[2] and costs[0] < 1 and costs[3] == costs[0]
    assert rows[0]["score"] == pytest.approx(
        -costs[0] * (len(text) + 2) * math.log10(2)
    )


def test_unseen_contexts_cost_less_than_eight_bits_per_byte(model):
    reversed_stream = to_token_stream(phrases(1)[::-1].encode())[:512]
    assert model.bits([reversed_stream])[0] < 8 * len(reversed_stream)


def test_mixer_adapts_online_to_out_of_distribution_text(model):
    # Reverse the order of known words so that the predictors are confidently wrong.
    reversed_stream = to_token_stream(" ".join(phrases(1).split()[::-1]).encode())[:512]
    bits_1x, bits_5x, bits_6x = model.bits(
        [reversed_stream, reversed_stream * 5, reversed_stream * 6]
    )
    assert bits_6x - bits_5x < 0.9 * bits_1x


@settings(deadline=None, database=None)
@given(strategies.text(" \t\n\v\f\r\x00\x1c\x85\xa0aZÉ"))
def test_token_stream_contains_every_word_followed_by_one_space(text):
    assert (
        to_token_stream(text.encode())
        == b"".join(word + b" " for word in text.encode().lower().split()) + b"\n"
    )


def test_contexts_span_batch_boundaries():
    stream = to_token_stream(f"{prose(1)} {'long' * 20} {prose(2)}".encode())
    (full_batch,) = iter_byte_batches([stream])
    assert np.array_equal(
        full_batch.contexts,
        np.concatenate(
            [batch.contexts for batch in iter_byte_batches([stream], 7)], axis=1
        ),
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.binary(min_size=1, max_size=40), min_size=1, max_size=20
    )
)
def test_contexts_do_not_leak_between_batched_streams(streams):
    batched_contexts = [
        (i, batch.contexts[:, span].tolist())
        for batch in iter_byte_batches(streams)
        for i, span in batch.parts
    ]
    assert batched_contexts == [
        (i, next(iter_byte_batches([stream])).contexts.tolist())
        for i, stream in enumerate(streams)
    ]


def test_model_is_independent_of_partitioning(spark, model):
    docs_df = make_corpus_df(
        spark, [*map(phrases, range(200)), *EDGE_CASE_TEXTS[:-1]]
    ).repartition(3)
    assert all(
        map(
            np.array_equal,
            get_model_arrays(model),
            get_model_arrays(train_language_model(docs_df)),
        )
    )


def test_context_counts_are_exact_and_zero_for_unseen_contexts(spark):
    # Random text with about 300,000 distinct five-byte contexts.
    texts = [
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=3000))
        for seed in range(100)
    ]
    trained_model = train_language_model(make_corpus_df(spark, texts), common_keys=1000)
    padded = [b"\n" * 5 + to_token_stream(text.encode()) for text in texts]
    expected = Counter(
        stream[start : start + 6]
        for stream in padded
        for start in range(len(stream) - 5)
    )

    def select_order_five(keys, counts):
        return counts[keys >> PREDICTOR_SHIFT == CONTEXTS.index(Context(5))]

    assert sorted(select_order_five(*collect_counts(trained_model))) == sorted(
        expected.values()
    )
    # For a string of digits, only the start-of-text context appears in the training data.
    assert select_order_five(
        *trained_model.contexts.evidence([str(7**2000).encode()])
    ).sum() == len(texts)


@pytest.mark.parametrize("common_keys", [0, 500])
def test_joined_and_broadcast_counts_give_same_scores(
    spark, model, without_broadcasts, common_keys
):
    joined_model = train_language_model(
        make_corpus_df(spark, [*map(phrases, range(200)), *EDGE_CASE_TEXTS[:-1]]),
        common_keys=common_keys,
    )
    texts = [phrases(1), phrases(1), phrases(999), prose(5), *EDGE_CASE_TEXTS]
    expected = model.bits([to_token_stream((text or "").encode()) for text in texts])
    assert len(joined_model.contexts.common.keys) <= common_keys
    assert values(
        score_language(make_corpus_df(spark, texts), joined_model),
        "doc_id",
        "total_bits",
    ) == list(enumerate(expected))


def test_small_model_scores_multi_block_corpus(spark, model, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.context_table._BLOCK_BYTES", 4000)
    monkeypatch.setattr("ledgerloom.llm.context_table._TEXT_BYTES_PER_RANGE", 8000)
    texts = [*map(phrases, range(190, 210)), *map(prose, range(20))]
    expected = model.bits([to_token_stream(text.encode()) for text in texts])
    assert values(
        score_language(make_corpus_df(spark, texts), model), "doc_id", "total_bits"
    ) == list(enumerate(expected))


def test_large_rows_use_single_row_arrow_batches_and_config_is_restored(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    large_rows_df = spark.range(0, 3, 1, 1).selectExpr("repeat(string(id), 5000000)")
    original_conf = spark.conf.getAll
    with lean_jobs(spark):
        assert values(
            large_rows_df.mapInArrow(get_batch_sizes, "rows long"), "rows"
        ) == [1, 1, 1]
    assert spark.conf.getAll == original_conf


def test_counts_include_duplicate_texts(spark):
    texts = [phrases(1)] * 7 + [phrases(2)] * 2 + [phrases(3)]
    batches = [
        batch
        for text in texts
        for batch in iter_byte_batches([to_token_stream(text.encode())])
    ]
    expected = Counter(
        key for batch in batches for key in (batch.contexts | batch.current).ravel()
    )
    assert (
        dict(zip(*collect_counts(train_language_model(make_corpus_df(spark, texts)))))
        == expected
    )


def test_count_keys_sorts_two_values_per_byte_and_counts_every_key(monkeypatch):
    # Cover random bytes over the full range and a word that is longer than any context.
    streams = [
        random.Random(1).randbytes(9000),
        to_token_stream(f"{phrases(1)} {'längé' * 9} ж".encode()),
        b"\n",
    ]
    copies = [1, 3, 0]
    expected = Counter()
    sort_sizes = []
    for stream, num_copies in zip(streams, copies):
        for key in (
            key
            for batch in iter_byte_batches([stream])
            for key in (batch.contexts | batch.current).ravel()
        ):
            expected[key] += num_copies

    def spy_run_starts(sorted_keys):
        sort_sizes.append(len(sorted_keys))
        return run_starts(sorted_keys)

    monkeypatch.setattr("ledgerloom.llm.context_mixing.run_starts", spy_run_starts)
    assert [
        pair for counts in count_keys(streams, copies) for pair in zip(*counts)
    ] == sorted(expected.items())
    assert sum(sort_sizes) == 2 * sum(map(len, streams))


def reference_counts(streams, copies):
    keys = [
        (batch.contexts | batch.current).ravel()
        for stream in streams
        for batch in iter_byte_batches([stream])
    ]
    weights = np.repeat(copies, [len(CONTEXTS) * len(stream) for stream in streams])
    unique_keys, inverse_indices = np.unique(np.concatenate(keys), return_inverse=True)
    return unique_keys, np.bincount(inverse_indices, weights)


def test_most_occurrences_in_large_corpus_are_counted_without_sorting(monkeypatch):
    streams = [to_token_stream(phrases(seed).encode()) for seed in range(1500)]
    sort_sizes = []

    def spy_run_starts(sorted_keys):
        sort_sizes.append(len(sorted_keys))
        return run_starts(sorted_keys)

    monkeypatch.setattr("ledgerloom.llm.context_mixing.run_starts", spy_run_starts)
    copies = [1] * len(streams)
    assert all(
        map(
            np.array_equal,
            Counts.total(count_keys(streams, copies)),
            reference_counts(streams, copies),
        )
    )
    assert sum(sort_sizes) < sum(map(len, streams))


def test_counts_are_exact_despite_hash_slot_collisions(monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.context_mixing._TALLY_SLOTS", 256)
    monkeypatch.setattr("ledgerloom.llm.context_mixing._SORTED_AT_ONCE", 500)
    monkeypatch.setattr("ledgerloom.llm.context_mixing._PARTS_AT_ONCE", 2)
    # The last stream contains random bytes over the full range.
    streams = [
        *(to_token_stream(phrases(seed).encode()) for seed in range(19)),
        random.Random(1).randbytes(20_000),
    ]
    copies = [3, 0, 70_000, 1] * 5
    assert all(
        map(
            np.array_equal,
            Counts.total(count_keys(streams, copies)),
            reference_counts(streams, copies),
        )
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(range(0, 2**64, 2**59))), min_size=1
    )
)
def test_merge_returns_key_indices_for_each_input(key_lists):
    partial_counts = [
        Counts.of(np.array(keys, np.uint64), np.ones(len(keys), np.int64))
        for keys in key_lists
    ]
    merged, indices_per_input = Counts.total_and_places(partial_counts)
    assert list(zip(*merged)) == sorted(
        Counter(key for keys in key_lists for key in keys).items()
    )
    assert [merged.keys[indices].tolist() for indices in indices_per_input] == [
        sorted(set(keys)) for keys in key_lists
    ]


def test_cell_counts_are_weighted_by_number_of_copies():
    streams = [to_token_stream(phrases(seed).encode()) for seed in range(90)]
    copies = [5, 1, 2] * 30
    counts = Counts.total(count_keys(streams, copies))
    log_odds_table = build_training_log_odds_table(
        counts.evidence(counts.keys), np.full(16 * len(CONTEXTS), 0.2, np.float32)
    )
    expected = sum(
        num_copies * count_cells(log_odds_table, [stream], [1], [])
        for stream, num_copies in zip(streams, copies)
    )
    assert np.array_equal(count_cells(log_odds_table, streams, copies, []), expected)
    assert expected.sum() == 8 * np.dot(copies, list(map(len, streams)))


@settings(deadline=None, database=None)
@given(
    strategies.dictionaries(
        strategies.integers(0, 2**64 - 1), strategies.integers(0, 2**48)
    )
)
def test_counts_and_context_stats_round_trip_through_serialization(counts_by_key):
    counts = Counts(
        np.array(sorted(counts_by_key), np.uint64),
        np.array([counts_by_key[key] for key in sorted(counts_by_key)], np.int64),
    )
    stats = counts.evidence(counts.keys)
    assert all(map(np.array_equal, Counts.unpack(counts.pack()), counts))
    assert all(map(np.array_equal, ContextStats.unpack(stats.pack()), stats))


def test_chunked_merge_preserves_all_counts(monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.context_counts._MERGED_AT_ONCE", 7)
    key_lists = [
        random.Random(size).choices(range(0, 2**64, 2**57), k=size)
        for size in (0, 1, 30, 90, 200)
    ]
    partial_counts = [
        Counts.of(np.array(keys, np.uint64), np.ones(len(keys), np.int64))
        for keys in key_lists
    ]
    assert list(zip(*Counts.total(partial_counts))) == sorted(
        Counter(key for keys in key_lists for key in keys).items()
    )


def test_weights_and_calibration_train_on_all_texts_regardless_of_length(
    spark, monkeypatch
):
    monkeypatch.setattr("ledgerloom.llm.context_table._BLOCK_BYTES", 1 << 20)
    monkeypatch.setattr("ledgerloom.llm.context_table._TEXT_BYTES_PER_RANGE", 1 << 20)
    texts = [*map(phrases, range(20)), "ж" * 2_200_000]
    trained_model = train_language_model(make_corpus_df(spark, texts), common_keys=500)
    # Only the long text contains these bytes and has contexts frequent enough for the highest count bucket.
    assert not np.array_equal(
        trained_model.costs["ж".encode()[0]], trained_model.costs[255]
    )
    assert np.all(
        trained_model.weights.reshape(len(CONTEXTS), -1)[:, -1]
        > np.float32(1 / len(CONTEXTS))
    )

    streams = [to_token_stream(text.encode()) for text in texts]
    counts = collect_counts(trained_model)
    log_odds_table = build_training_log_odds_table(
        counts.evidence(counts.keys), trained_model.weights
    )
    assert np.array_equal(
        trained_model.costs,
        compute_calibrated_costs(
            count_cells(log_odds_table, streams, [1] * len(texts), [])
        ),
    )


def test_held_out_texts_are_scored_but_excluded_from_training(spark, model):
    training = [*map(phrases, range(200)), *EDGE_CASE_TEXTS[:-1]]
    held_out = [phrases(1), prose(7, 2000)]
    docs_df = make_corpus_df(spark, training + held_out)
    expected = model.bits(
        [to_token_stream((text or "").encode()) for text in training + held_out]
    )
    scored_df = train_and_score(docs_df, docs_df.doc_id < len(training))
    assert values(scored_df, "doc_id", "total_bits") == list(enumerate(expected))


def test_held_out_text_does_not_affect_scores_in_multi_block_corpus(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.context_table._BLOCK_BYTES", 8000)
    training = list(map(phrases, range(40)))
    expected = train_language_model(make_corpus_df(spark, training)).bits(
        [to_token_stream(text.encode()) for text in training]
    )
    docs_df = make_corpus_df(spark, [*training, " " * 100_000])
    assert values(
        train_and_score(docs_df, docs_df.doc_id < 40), "doc_id", "total_bits"
    )[:40] == list(enumerate(expected))


def reference_bit_contexts(stream):
    """Yield each bit with the previous byte and, per predictor, its context and the current byte's bit prefix."""
    padded = b"\n" * 16 + stream
    for position, byte in enumerate(stream, 16):
        history = padded[position - 16 : position]
        word = history[max(history.rfind(b" "), history.rfind(b"\n"), 0) :]
        contexts = [
            (word[-order:], len(word)) if in_word else history[-order:]
            for order, in_word, _ in CONTEXTS
        ]
        for shift in reversed(range(8)):
            bit_contexts = [
                (predictor, context, shift, byte >> shift + 1)
                for predictor, context in enumerate(contexts)
            ]
            yield byte >> shift & 1, history[-1], bit_contexts


def test_score_matches_bitwise_reference_mixer(spark):
    training_texts = list(map(phrases, range(20)))
    text = f"{phrases(99)} {prose(5, 30)}"
    trained_model = train_language_model(make_corpus_df(spark, training_texts))
    stream = to_token_stream(text.encode())
    bits = [
        bit
        for training_text in training_texts
        for bit in reference_bit_contexts(to_token_stream(training_text.encode()))
    ]
    counts = Counter(
        (context, bit) for bit, _, contexts in bits for context in contexts
    )

    def compute_weighted_log_odds(context, bit):
        hits = counts[context, bit]
        misses = counts[context, 1 - bit]
        weight = trained_model.weights[
            16 * context[0] + min((hits + misses).bit_length(), 15)
        ]
        return (
            np.clip(
                round(20 * weight * math.log((hits + 0.3) / (misses + 0.3))), -127, 127
            )
            / 20
        )

    online_weights = np.ones(len(CONTEXTS))
    gradient = 0
    block_size = 1024
    remaining = 1024
    total_bits = 0
    for bit, previous_byte, contexts in reference_bit_contexts(stream):
        log_odds = np.array(
            [compute_weighted_log_odds(context, bit) for context in contexts]
        )
        mixed_log_odds = online_weights @ log_odds
        total_bits += trained_model.costs[
            previous_byte, 127 + np.clip(round(12 * mixed_log_odds), -127, 127)
        ]
        gradient = gradient + log_odds / (1 + math.exp(mixed_log_odds))
        remaining = remaining - 1
        if not remaining:
            online_weights = online_weights + 3 * gradient / block_size
            gradient = 0
            block_size = remaining = min(2 * block_size, 8192)
    (score,) = values(
        score_language(make_corpus_df(spark, [text]), trained_model), "score"
    )
    assert score == pytest.approx(-total_bits * math.log10(2), rel=1e-3)


def test_weights_match_bitwise_reference_adagrad():
    streams = [to_token_stream(phrases(seed).encode()) for seed in range(3)]
    copies = [1, 40, 3000]
    counts = Counter()
    for stream, num_copies in zip(streams, copies):
        for bit, _, contexts in reference_bit_contexts(stream):
            counts.update({(context, bit): num_copies for context in contexts})

    weights = np.full(16 * len(CONTEXTS), 1 / len(CONTEXTS))
    squared_gradient_sum = 1
    for bits, num_copies in zip(
        (list(reference_bit_contexts(stream)) for stream in streams), copies
    ):
        for start in range(0, len(bits), 4096):
            gradient = np.zeros(len(weights))
            for bit, _, contexts in bits[start : start + 4096]:
                bit_counts = [
                    (counts[context, bit] - 1, counts[context, 1 - bit])
                    for context in contexts
                ]
                weight_indices = [
                    16 * predictor + min(sum(pair).bit_length(), 15)
                    for predictor, pair in enumerate(bit_counts)
                ]
                quantized_log_odds = [
                    round(12 * math.log((hits + 0.3) / (misses + 0.3)))
                    for hits, misses in bit_counts
                ]
                log_odds = np.clip(quantized_log_odds, -127, 127) / 12
                gradient[weight_indices] += (
                    num_copies
                    * log_odds
                    / (1 + math.exp(weights[weight_indices] @ log_odds))
                )
            squared_gradient_sum = squared_gradient_sum + gradient**2
            weights += 0.05 * gradient / np.sqrt(squared_gradient_sum)

    key_counts = Counts.total(count_keys(streams, copies))
    stats = key_counts.evidence(key_counts.keys)
    is_common = key_counts.times > 40
    weight_sums = learn_weights(
        build_training_input_table(stats.at(is_common)),
        streams,
        copies,
        [stats.at(~is_common)],
    )
    assert average_weights(weight_sums) == pytest.approx(weights, abs=1e-5)


def test_broadcast_model_loads_without_package_installed(spark, model, tmp_path):
    load_script = "import pickle, sys; pickle.load(open(sys.argv[1], 'rb')).votes"
    subprocess.run(
        [
            sys.executable,
            "-E",
            "-c",
            load_script,
            broadcast_with_code(spark, model.mixer())._path,
        ],
        cwd=tmp_path,
        check=True,
    )


def test_edge_case_rows_get_finite_scores(spark, model):
    docs_df = with_clashing_columns(make_corpus_df(spark, EDGE_CASE_TEXTS), "score")
    scored_df = score_language(docs_df, model)
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert scores[0] == scores[1] == scores[2] and all(
        -math.inf < score < 0 for score in scores
    )
    assert (
        preserves_clashing_columns(scored_df, docs_df)
        and score_language(make_corpus_df(spark, []), model).isEmpty()
    )


def test_unigram_scores_match_reference_when_most_words_use_shuffle_join(
    spark, without_broadcasts
):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    texts = [*map(prose, range(30)), *EDGE_CASE_TEXTS]
    counts = Counter(token for text in texts[10:] for token in tokenize(text))
    docs_df = with_clashing_columns(
        make_corpus_df(spark, texts).union(make_corpus_df(spark, texts))
    )
    scored_df = score_unigrams(
        docs_df, count_vocabulary(make_corpus_df(spark, texts[10:])), common_words=20
    )
    assert scored_df.columns == [*docs_df.columns, "n_tokens", "n_known", "base_score"]
    for row, doc_id in zip(
        records(scored_df.orderBy("doc_id")),
        sorted([*range(len(texts))] * 2),
        strict=True,
    ):
        token_counts = [counts[token] for token in tokenize(texts[doc_id])]
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(expected)


@pytest.fixture
def with_tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_small_batches_are_combined_for_word_count_and_lookup(
    spark, monkeypatch, with_tiny_batches
):
    call_count = spark.sparkContext.accumulator(0)

    class ArrowComputeSpy:
        def __getattr__(self, name):
            if name in ("value_counts", "index_in"):
                call_count.add(1)
            return getattr(pc, name)

    monkeypatch.setattr("ledgerloom.llm.language_model.pc", ArrowComputeSpy())
    docs_df = make_corpus_df(spark, list(map(phrases, range(20)))).coalesce(1)
    assert (
        values(score_unigrams(docs_df, count_vocabulary(docs_df)), "n_known")
        == [121] * 20
    )
    assert call_count.value == 2


def test_rebatching_preserves_per_document_word_counts(
    spark, monkeypatch, with_tiny_batches
):
    monkeypatch.setattr("ledgerloom.llm.language_model._BYTES_AT_ONCE", 24)
    texts = [*[None, "", " "] * 4, "a b", "", "c", prose(1, 50), "a", None]
    docs_df = make_corpus_df(spark, texts).coalesce(1)
    scored_df = score_unigrams(docs_df, count_vocabulary(docs_df))
    assert values(scored_df, "doc_id", "n_known") == list(
        enumerate(len((text or "").split()) + 1 for text in texts)
    )


def test_untrained_model_costs_one_bit_per_input_bit(spark):
    empty_df = make_corpus_df(spark, [])
    docs_df = make_corpus_df(spark, ["ab"])
    untrained_model = train_language_model(empty_df)
    scored_df = score_unigrams(
        score_language(docs_df, untrained_model), count_vocabulary(empty_df)
    )
    assert values(scored_df, "total_bits", "n_known", "base_score") == [(32.0, 0, 0.0)]


def test_worker_releases_memory_after_processing_block(spark, monkeypatch):
    texts_df = make_corpus_df(spark, [phrases(1)]).select(
        content_key("text").alias("key"), "text"
    )
    _, blocks = count_contexts(
        texts_df.selectExpr("key", "binary(text) AS text", "1 AS copies"), 100
    )
    block_sizes = []
    release_count = spark.sparkContext.accumulator(0)

    def process_block(block):
        block_sizes.append(len(block.streams))
        return pa.table({"texts": block_sizes})

    monkeypatch.setattr(
        "ledgerloom.llm.context_table._release_memory",
        lambda: release_count.add(len(block_sizes)),
    )
    assert [
        row.texts for row in blocks.apply(process_block, "texts long").collect()
    ] == [1] and release_count.value == 1
