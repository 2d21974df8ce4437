import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.manifest import (
    TOP_TREE,
    build_manifest,
    read_manifest,
    write_manifest,
)
from ledgerloom.llm.multiproof import MerklePath, find_proof_nodes, build_proofs, verify
from ledgerloom.llm.queries import audit_proofs
from ledgerloom.operators import scope
from tests.llm.support import EDGE_CASE_TEXTS, table, with_clashing_columns
from tests.support import records, values


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root of the given digests and an inclusion proof for each one."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % fan_out
            proof.append(
                {
                    "left": nodes[start:position],
                    "right": nodes[position + 1 : start + fan_out],
                }
            )
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, fan_out):
    """Return the manifest root and a ``(doc_id, leaf, subroot, proof)`` tuple for each row."""
    groups = []
    for lang in sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    ):
        group_leaves = sorted(
            (row[0] is not None, row[0], reference_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        groups.append(
            (
                group_leaves,
                *reference_merkle_tree([leaf for *_, leaf in group_leaves], fan_out),
            )
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in groups], fan_out
    )
    return root, [
        (doc_id, leaf, subroot, leaf_proof + subroot_proof)
        for (group_leaves, subroot, leaf_proofs), subroot_proof in zip(
            groups, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group_leaves, leaf_proofs)
    ]


def make_documents_df(spark, rows):
    return table(
        spark,
        "doc_id long, source string, lang string, n_chars long, text string",
        rows,
    )


def collect_sorted_rows(df):
    return sorted((tuple(row.values()) for row in records(df)), key=repr)


DOC_COUNTS_BY_LANGUAGE = {
    "en": 4097,
    None: 9,
    "": 1,
    "z": 8,
    "é": 513,
    "\uffff": 2,
    "😀": 64,
    "a": 1,
    "B": 3,
}
ROWS = [
    (i * 7 - 50, "web", lang, i, f"Text {i}")
    for lang in DOC_COUNTS_BY_LANGUAGE
    for i in range(DOC_COUNTS_BY_LANGUAGE[lang])
]
EDGE_CASE_ROWS = [
    (doc_id, None, "odd", None, text)
    for doc_id in (None, 1)
    for text in EDGE_CASE_TEXTS * 2
]


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(
        make_documents_df(spark, random.Random(0).sample(ROWS, len(ROWS)))
    )


def test_roots_and_proofs_match_in_memory_reference(manifest):
    root, expected = reference_manifest(ROWS, 8)
    assert manifest.root == root and collect_sorted_rows(
        build_proofs(manifest)
    ) == sorted(expected, key=repr)
    assert dict(values(manifest.trees, "group", "size")) == DOC_COUNTS_BY_LANGUAGE


def test_builds_proofs_for_selected_leaves_from_stored_manifest(
    spark, manifest, tmp_path
):
    write_manifest(manifest, str(tmp_path))
    stored_manifest = read_manifest(spark, str(tmp_path))
    proofs_df = build_proofs(
        stored_manifest,
        stored_manifest.leaves.where(
            "record.doc_id % 100 = -50 OR record.doc_id % 331 = 0"
        ),
    )
    expected = [
        row
        for row in reference_manifest(ROWS, 8)[1]
        if row[0] == -50 or row[0] % 331 == 0
    ]
    assert collect_sorted_rows(verify(proofs_df, stored_manifest.root)) == sorted(
        ((*row, manifest.root, True) for row in expected), key=repr
    )
    assert not any(
        values(
            verify(
                proofs_df.withColumn("leaf", F.lit(None).cast("string")),
                stored_manifest.root,
            ),
            "verified",
        )
    )


def test_find_proof_nodes_omits_derivable_nodes():
    merkle_path = MerklePath(tree=1, size=7, groups=3, fan_out=2)
    assert find_proof_nodes(merkle_path, [0, 1, 2]) == [
        (1, 0, 3),
        (1, 2, 1),
        (TOP_TREE, 0, 0),
        (TOP_TREE, 1, 1),
    ]
    assert find_proof_nodes(merkle_path, [6])[:2] == [(1, 1, 2), (1, 2, 0)]
    assert find_proof_nodes(merkle_path._replace(groups=1, tree=0), range(7)) == []
    assert len(find_proof_nodes(MerklePath(0, 8**12, 1, 8), range(512))) == 7 * 9


def test_handles_edge_case_rows_and_many_duplicates_without_broadcast(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 0)
    rows = EDGE_CASE_ROWS + [ROWS[0]] * 700 + ROWS[4000:4120]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = build_manifest(make_documents_df(spark, rows), fan_out=3)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    root, expected = reference_manifest(rows, 3)
    assert result.root == root and collect_sorted_rows(build_proofs(result)) == sorted(
        expected, key=repr
    )


def test_single_row_with_clashing_columns_has_leaf_hash_as_root(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, ROWS[:1]), "group", "record", "tree", "leaf", "_proved"
    )
    result = build_manifest(docs_df, keep=["`a.b`", "record", "_proved", "leaf"])
    leaf = reference_leaf_hash(ROWS[0])
    assert result.root == leaf and collect_sorted_rows(build_proofs(result)) == [
        (-50, "mine", "mine", "mine", leaf, leaf, [])
    ]


def test_empty_table_has_no_root_and_no_proofs(spark):
    result = build_manifest(make_documents_df(spark, []))
    assert result.root is None and verify(build_proofs(result), result.root).isEmpty()


def test_audit_verifies_only_unmodified_rows(spark):
    tampered_text = F.expr(
        "CASE n_chars WHEN 1 THEN lower(text) WHEN 2 THEN NULL ELSE text END"
    )
    audit_df = audit_proofs(
        make_documents_df(spark, ROWS[:12]).withColumn("shown", tampered_text), "shown"
    )
    assert [verified for _, verified in values(audit_df, "doc_id", "verified")] == [
        True,
        False,
        False,
    ] + [True] * 9
