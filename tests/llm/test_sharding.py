import random
from collections import Counter

from ledgerloom.llm.sharding import assign_shards, shuffle_into_shards, write_shards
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


def reference_shard_assignments(sizes, n_shards):
    total_size = sum(sizes)
    offset = 0
    rows_per_shard = Counter()
    assignments = []
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        assignments.append((offset, size, shard, rows_per_shard[shard]))
        offset += size
        rows_per_shard[shard] += 1
    return assignments


def test_shards_are_contiguous_balanced_and_round_trip_through_parquet(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(prose(seed, rng.randint(1, 80)) for seed in range(3000)),
    ]
    sizes = [len((text or "").encode()) + 1 for text in texts]
    sharded_df = assign_shards(make_corpus_df(spark, texts).repartition(5), 7)
    assert get_executed_plan(sharded_df).count(
        "Exchange hashpartitioning"
    ) == 1 and "SinglePartition" not in get_executed_plan(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_rows = values(
        spark.read.parquet(str(tmp_path / "shards")),
        "byte_offset",
        "size",
        "shard",
        "slot",
        "text",
    )
    assert stored_rows == [
        (*assignment, text)
        for assignment, text in zip(reference_shard_assignments(sizes, 7), texts)
    ]
    for shard in range(7):
        assert abs(
            sum(row[1] for row in stored_rows if row[2] == shard) - sum(sizes) / 7
        ) < max(sizes)


def test_handles_skew_from_duplicate_rows(spark):
    rows = [
        (None, "first"),
        *[(5, "copy")] * 1000,
        *((doc_id, "other text") for doc_id in range(10, 2010)),
    ]
    sharded_df = assign_shards(table(spark, "doc_id long, text string", rows), 16)
    expected = reference_shard_assignments([len(text) + 1 for _, text in rows], 16)
    assert values(sharded_df, "byte_offset", "size", "shard", "slot") == expected
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "size",
        "shard",
        "slot",
        "byte_offset",
    ]


def test_handles_oversized_document_few_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_corpus_df(spark, ["a", "x" * 100_000, None]), "size", "shard"
    )
    sharded_df = assign_shards(docs, 4)
    assert values(sharded_df, "doc_id", "size", "shard", "slot") == [
        (0, 2, 0, 0),
        (1, 100_001, 2, 0),
        (2, 1, 3, 0),
    ]
    assert preserves_clashing_columns(sharded_df, docs)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_corpus_df(spark, []), 4).isEmpty()


def test_shuffle_spreads_duplicates_across_shards_regardless_of_partitioning(spark):
    docs = table(
        spark,
        "doc_id long, text string",
        [(i // 4, prose(i // 4, 9)) for i in range(400)],
    )
    assignments = values(shuffle_into_shards(docs, 16), "shard", "slot", "doc_id")
    assert assignments == values(
        shuffle_into_shards(docs.repartition(3), 16), "shard", "slot", "doc_id"
    )
    assert Counter(doc_id for *_, doc_id in assignments) == dict.fromkeys(range(100), 4)
    assert len({(shard, doc_id) for shard, _, doc_id in assignments}) > 330
