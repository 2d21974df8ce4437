from collections import Counter

import pytest

import corpus_pipeline
from ledgerloom.session import materialize
from tests.llm.support import prose, table, with_clashing_columns
from tests.support import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_inputs(spark, input_dir, docs):
    docs.write.parquet(str(input_dir / "documents.parquet"))
    table(spark, "item_id long, text string", [(1, prose(900, 20))]).write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_stages_produce_expected_output_and_keep_clean_documents(spark, tmp_path):
    clean = [
        (doc_id, prose(doc_id), "en", "large" if doc_id % 6 else None)
        for doc_id in range(120)
    ]
    # Synthetic bad records: low-quality text, duplicates and a leaked benchmark item.
    low_quality = [(200, None), (201, "too short"), (202, prose(202).upper())]
    duplicates = [
        clean[0],
        (300, prose(1)),
        (301, prose(2) + " extra"),
        (None, prose(3)),
    ]
    contaminated = [(400, f"{prose(400)} {prose(900, 12)}")]
    docs = with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, clean + low_quality + duplicates + contaminated),
        "kept",
        "epoch",
        "shard",
    )
    input_dir = write_inputs(spark, tmp_path, docs)
    columns = docs.columns
    id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, input_dir), name)
        id_counts.append(Counter(values(docs, "doc_id")))

    for actual, expected_rows in zip(
        id_counts, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert actual == Counter(row[0] for row in expected_rows)
    assert (
        id_counts[3] == id_counts[4]
        and id_counts[3][0] > 1
        and len(id_counts[3]) < 120
        and abs(id_counts[3].total() - 120) <= 1
    )
    assert values(docs.where("slot = 0"), "shard") == list(range(16))
    assert len(set(values(docs, "doc_id", "shard"))) > 0.95 * id_counts[4].total()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_empty_and_very_long_texts(spark, tmp_path, name):
    long_text = "\n".join(prose(seed) for seed in range(500))
    docs = table(spark, DOCUMENT_SCHEMA, [(1, None), (2, ""), (3, long_text)])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_inputs(spark, tmp_path, docs)
    )
    assert values(result, "text") == (
        [long_text] if name == "quality_rules" else [None, "", long_text]
    )


def test_empty_corpus_returns_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, table(spark, DOCUMENT_SCHEMA, []))
    ).isEmpty()
