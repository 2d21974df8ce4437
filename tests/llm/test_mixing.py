import math
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.mixing import MixTarget, mix_sources, compute_temperature_weights
from tests.llm.support import (
    preserves_clashing_columns,
    get_executed_plan,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import records, values

SOURCE_SIZES = {"web": 81_000, "books": 16_000, "news": 1_000}


def weights(spark, **target_options):
    sources = table(
        spark, "source string, tokens long", [*SOURCE_SIZES.items(), ("void", 0)]
    )
    return {
        row["source"]: row
        for row in records(
            compute_temperature_weights(sources, MixTarget(**target_options))
        )
    }


def test_exponent_achieves_target_entropy(spark):
    expected_weights = [3 / 6, 2 / 6, 1 / 6]
    result = weights(
        spark,
        entropy_bits=-sum(weight * math.log2(weight) for weight in expected_weights),
        max_epochs=100,
    )
    assert (
        result["web"]["exponent"] == pytest.approx(0.25, abs=1e-6)
        and "void" not in result
    )
    assert [result[name]["weight"] for name in SOURCE_SIZES] == pytest.approx(
        expected_weights, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert weights(spark, entropy_bits=9, max_epochs=2.5)["news"]["budget"] == 2500
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, budget_tokens=10**6)


def test_corpus_above_target_entropy_is_not_reweighted(spark):
    assert {
        name: row["budget"] for name, row in weights(spark, entropy_bits=0.1).items()
    } == SOURCE_SIZES


def test_sources_meet_budgets_with_even_repeats_regardless_of_partitioning(
    spark, request
):
    rows = [
        (n, prose(n, 1 + n % 20), "web" if n % 10 else "books" if n % 100 else None)
        for n in range(3000)
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    mixture = mix_sources(docs, MixTarget(budget_tokens=30_000))
    assert "Exchange hashpartitioning" not in get_executed_plan(
        mixture
    ) and "Python" not in get_executed_plan(mixture)
    sampled_rows = records(mixture)
    copy_counts = Counter(row["doc_id"] for row in sampled_rows)
    for source in ("web", "books", None):
        source_rows = [row for row in sampled_rows if row["source"] == source]
        assert (
            abs(
                sum(row["n_tokens"] for row in source_rows)
                - 30_000 * source_rows[0]["source_weight"]
            )
            <= 10.5
        )
        repeats = {copy_counts[doc_id] for doc_id, _, name in rows if name == source}
        assert max(repeats) - min(repeats) <= 1 and max(repeats) <= 4
        assert (
            0.3
            < sum(row["position"] < 0.5 for row in source_rows) / len(source_rows)
            < 0.7
        )
    assert (
        min(copy_counts[n] for n in range(3000)) == 0 and max(copy_counts.values()) == 4
    )

    request.getfixturevalue("without_broadcasts")
    repartitioned_mixture = mix_sources(
        docs.repartition(3), MixTarget(budget_tokens=30_000)
    )
    assert values(repartitioned_mixture, "doc_id", "epoch") == sorted(
        (row["doc_id"], row["epoch"]) for row in sampled_rows
    )


def chained_hash(*parts):
    """Return Spark's ``xxhash64`` of a 32-bit seed of 0 followed by the given strings and longs, as an unsigned int."""
    digest = xxh64_intdigest(bytes(4), 42)
    for part in parts:
        digest = xxh64_intdigest(
            part.encode() if isinstance(part, str) else part.to_bytes(8, "little"),
            digest,
        )
    return digest


def test_mixture_matches_reference_block_permutations(spark):
    rows = [(n, prose(n, 1 + n % 20), "web" if n % 10 else "books") for n in range(400)]
    sampled_rows = records(
        mix_sources(table(spark, "doc_id long, text string, source string", rows))
    )
    expected = []
    for source, weight in {
        (row["source"], row["source_weight"]) for row in sampled_rows
    }:
        doc_hashes = [
            (n, (chained_hash(n, text) + 2**63) % 2**64 - 2**63)
            for n, text, name in rows
            if name == source
        ]
        n_blocks, remaining_budget = math.ceil(math.sqrt(len(doc_hashes))), round(
            weight * 4200
        )
        for epoch in range(5):
            for doc_id, _ in sorted(
                doc_hashes,
                key=lambda doc: (
                    chained_hash(source, epoch, doc[1] % n_blocks),
                    doc[1],
                ),
            ):
                n_tokens = 1 + doc_id % 20
                expected += [(doc_id, epoch)] * (n_tokens / 2 < remaining_budget)
                remaining_budget -= n_tokens
    assert sorted((row["doc_id"], row["epoch"]) for row in sampled_rows) == sorted(
        expected
    )


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(
        table(spark, "doc_id long, text string, source string", [])
    ).isEmpty()


def test_handles_nulls_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, None, "s"),
        (2, "x " * 50_000, "s"),
        (3, None, "void"),
    ]
    docs = with_clashing_columns(
        table(spark, "doc_id long, text string, source string", rows), "epoch"
    )
    mixture = mix_sources(docs)
    assert values(mixture, "doc_id", "n_tokens", "epoch") == [
        (None, 0, 0),
        (1, 2, 0),
        (1, 2, 0),
        (2, 50_000, 0),
    ]
    assert preserves_clashing_columns(mixture, docs)
