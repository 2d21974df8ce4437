"""Near-duplicate document clustering with similarity sketches, LSH banding and exact verification of candidates.

Each distinct text is a graph node. Every edge between nodes that share a bucket is accounted for, without ever
enumerating the candidate pairs:

1. Neighbouring nodes are grouped into size-bounded batches (packs). One task compares a pack's full shingle sets.
2. A neighbourhood that spans several packs is repacked with one representative per component found so far. This
   merges a million near duplicates into one component in three rounds.
3. A bucket is resolved once its nodes are in one component or were in one pack. Unresolved buckets are compared
   block by block, skipping pairs within the largest component and components that overlap too little with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import Lookup, content_key, unused_column_name, text_of
from ledgerloom.llm.similarity import SimilarityConfig, hash_shingles
from ledgerloom.operators.components import connected_components
from ledgerloom.session import materialize

_SHINGLES_PER_SLOT = 2000
"""Shingles per unit of pack capacity (``seats``). Packs have a fixed number of slots, and long texts use several."""

_PRUNING_BLOCK_THRESHOLD = 16
"""Minimum block count at which counting shared shingles is cheaper than the comparisons it avoids."""


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _build_text_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with ``key``, ``first_id``, ``copies``, ``n_shingles`` and ``buckets``."""

    @F.arrow_udf("n_shingles long, buckets array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, buckets = [], []
        for text in texts:
            shingles = hash_shingles(text.as_py(), similarity.width)
            sizes.append(len(shingles))
            buckets.append(similarity.buckets(shingles))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), _to_int64_list_array(buckets)], ["n_shingles", "buckets"]
        )

    texts = (
        docs.select("key", "doc_id", sketch("text").alias("sketch"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
    )
    node = F.monotonically_increasing_id().alias("node")
    return materialize(
        texts.select(node, "key", "first_id", "copies", "sketch.*"), "texts"
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``(bucket, node, leader)`` for buckets with at least two nodes, where ``leader`` is the minimum node."""
    exploded = texts.select("node", F.explode("buckets").alias("bucket"))
    stats = exploded.groupBy(F.col("bucket").alias("key")).agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    leaders = Lookup(stats.where("size > 1").select("key", "leader"))
    members = leaders.attach(
        exploded, F.col("bucket"), "shared", F.col("node"), "inner"
    )
    return materialize(members.select("bucket", "node", "shared.leader"), "buckets")


class _Verifier:
    """Verifies candidate nodes that share buckets and groups them into connected components.

    ``nodes`` holds each node's ``key``, ``n_shingles``, slot count (``seats``), current ``component``, number of
    shared ``buckets``, and ``neighbourhood``: the minimum node it shares a bucket with.
    """

    def __init__(
        self,
        docs: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        pack_seats: int,
    ):
        self._similarity = similarity
        self._pack_seats = pack_seats
        self._members = _find_shared_buckets(texts)
        stats = self._members.groupBy("node").agg(
            F.min("leader").alias("neighbourhood"), F.count("*").alias("buckets")
        )
        sizes = texts.selectExpr(
            "node",
            "key",
            "n_shingles",
            f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS seats",
        )
        self.nodes = materialize(
            stats.join(sizes, "node").withColumn("component", F.col("node")), "nodes"
        )
        node_lookup = Lookup(self.nodes.select("key", "node"), is_stored=True)
        candidates = node_lookup.attach(
            docs, F.col("key"), "wanted", F.col("doc_id"), "inner"
        )
        self._texts = materialize(
            candidates.groupBy("wanted.node").agg(F.first("text").alias("text")),
            "candidates",
        )

    def run(self) -> DataFrame:
        initial_packs, n_split_packs = self._compare_packs(self.nodes)
        packs = initial_packs
        while n_split_packs:
            split_nodes = self.nodes.join(
                packs.where("packs > 1").select("node"), "node"
            )
            # The node in the most buckets best represents its component, so it is the most likely to match.
            representative = F.max_by(F.struct("*"), F.struct("buckets", "node")).alias(
                "delegate"
            )
            prev_split_packs = n_split_packs
            packs, n_split_packs = self._compare_packs(
                split_nodes.groupBy("component")
                .agg(representative)
                .select("delegate.*")
            )
            if n_split_packs > prev_split_packs / 2:
                break
        unresolved = self._unsettled(initial_packs)
        if not unresolved.isEmpty():
            edges = materialize(
                self._links(self._tiles(unresolved)).distinct(), "links"
            )
            if not edges.isEmpty():
                self._rename(connected_components(edges).toDF("left", "right"))
        return self.nodes

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Compare ``(table, node, component)`` rows within each ``table``; return ``(left, right)`` component edges."""
        similarity = self._similarity

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns))
            )
            edges = set()
            for _, group_rows in groupby(rows, itemgetter(0)):
                _, components, texts = zip(*group_rows)
                if components[0] != components[-1]:
                    roots = similarity.classes(
                        [hash_shingles(text, similarity.width) for text in texts]
                    )
                    edges.update(
                        (component, components[root])
                        for component, root in zip(components, roots)
                    )
            endpoints = np.array(
                [edge for edge in edges if edge[0] != edge[1]], np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"left": endpoints[:, 0], "right": endpoints[:, 1]})

        candidates = assignments.join(self._texts, "node").select(
            "table", "component", "text"
        )
        return (
            candidates.repartition("table")
            .sortWithinPartitions("table", "component")
            .mapInArrow(find_edges, "left long, right long")
        )

    def _rename(self, edges: DataFrame) -> None:
        component_lookup = Lookup(edges.toDF("key", "component"))
        joined = component_lookup.attach(
            self.nodes, F.col("component"), "renamed", F.col("node")
        )
        merged = joined.withColumn(
            "component", F.coalesce("renamed.component", "component")
        ).drop("renamed")
        self.nodes = materialize(merged, "nodes")

    def _compare_packs(self, nodes: DataFrame) -> tuple[DataFrame, int]:
        """Merge matching nodes within each pack. Return the assignments and the pack count of split neighbourhoods."""
        n_packs = F.ceil(F.sum("seats") / self._pack_seats).alias("packs")
        oversized = Lookup(
            nodes.groupBy(F.col("neighbourhood").alias("key"))
            .agg(n_packs)
            .where("packs > 1")
        )
        assignments = oversized.attach(
            nodes, F.col("neighbourhood"), "crowd", F.col("node")
        ).selectExpr(
            "node",
            "component",
            "coalesce(crowd.packs, 1) AS packs",
            "array(neighbourhood, pmod(xxhash64(node, packs), packs)) AS table",
        )
        self._rename(self._links(assignments))
        return assignments, oversized.table.agg(F.sum("packs")).first()[0] or 0

    def _unsettled(self, initial_packs: DataFrame) -> DataFrame:
        """Return the nodes of unresolved buckets. Buckets with the same minimum neighbourhood form one ``group``."""
        nodes = self.nodes.join(
            initial_packs.select("node", F.xxhash64("table").alias("pack")), "node"
        )
        members = self._members.join(
            nodes.select("node", "component", "pack", "neighbourhood"), "node"
        )
        buckets = members.groupBy(F.col("bucket").alias("key")).agg(
            F.min("neighbourhood").alias("group"),
            F.expr("min(component) != max(component) AND min(pack) != max(pack)").alias(
                "is_open"
            ),
        )
        groups = Lookup(buckets.where("is_open").select("key", "group"))
        grouped = groups.attach(
            self._members, F.col("bucket"), "open", F.col("node"), "inner"
        )
        grouped = (
            grouped.select("open.group", "node").distinct().join(self.nodes, "node")
        )
        return materialize(
            grouped.select("group", "node", "component", "n_shingles", "seats"),
            "unsettled",
        )

    def _layouts(self, grouped: DataFrame) -> Lookup:
        """Return each group's largest component (``main``), ``side_blocks`` for the others, and total ``blocks``."""
        components = grouped.groupBy("group", "component").agg(
            F.sum("seats").alias("seats")
        )
        groups = components.groupBy(F.col("group").alias("key")).agg(
            F.max_by("component", F.struct("seats", "component")).alias("main"),
            F.ceil((F.sum("seats") - F.max("seats")) / self._pack_seats).alias(
                "side_blocks"
            ),
            F.ceil(F.max("seats") / self._pack_seats).alias("main_blocks"),
        )
        blocks = "side_blocks + main_blocks AS blocks"
        return Lookup(
            groups.where("side_blocks > 0").selectExpr(
                "key", "main", "side_blocks", blocks
            )
        )

    def _linkable(self, grouped: DataFrame) -> DataFrame:
        """Prune nodes whose component shares too few shingles with the rest of its group to produce a match.

        This avoids comparing documents that only have a long passage in common.
        """
        width = self._similarity.width
        ratio = self._similarity.ratio

        @F.arrow_udf("array<long>")
        def compute_shingles(texts: pa.Array) -> pa.Array:
            return _to_int64_list_array(
                [hash_shingles(text.as_py(), width) for text in texts]
            )

        shingle = F.explode_outer(compute_shingles("text")).alias("shingle")
        shingles = (
            grouped.join(self._texts, "node")
            .select("group", "component", shingle)
            .distinct()
        )
        counts = shingles.groupBy("group", "shingle").agg(
            F.min("component").alias("component"), F.count("*").alias("n")
        )
        unshared = counts.where("n = 1").selectExpr(
            "group", "component", "-1 AS shingles"
        )
        deltas = shingles.selectExpr("group", "component", "1 AS shingles").union(
            unshared
        )
        key = F.struct("group", "component")
        shared_counts = Lookup(
            deltas.groupBy(key.alias("key")).agg(F.sum("shingles").alias("shingles"))
        )
        meets_threshold = ratio.denominator * F.col(
            "shared.shingles"
        ) >= ratio.numerator * F.col("n_shingles")
        return shared_counts.attach(
            grouped, key, "shared", F.col("node"), "inner", meets_threshold
        ).drop("shared")

    def _tiles(self, grouped: DataFrame) -> DataFrame:
        """Assign each node to every block pair (``table``) with its block, except pairs within the main component."""
        layouts = self._layouts(grouped)
        if not layouts.table.where(
            F.col("blocks") >= _PRUNING_BLOCK_THRESHOLD
        ).isEmpty():
            with_layout = layouts.attach(
                grouped, F.col("group"), "layout", F.col("node"), "inner"
            )
            is_large = F.col("layout.blocks") >= _PRUNING_BLOCK_THRESHOLD
            large, small = (
                with_layout.where(condition).drop("layout")
                for condition in (is_large, ~is_large)
            )
            grouped = materialize(self._linkable(large).unionByName(small), "unsettled")
            layouts = self._layouts(grouped)
        with_layout = layouts.attach(
            grouped, F.col("group"), "layout", F.col("node"), "inner"
        ).select("*", "layout.*")
        block_pairs = with_layout.selectExpr(
            "*",
            """if(component = main, side_blocks + pmod(xxhash64(node), blocks - side_blocks),
                                    pmod(xxhash64(node), side_blocks)) AS block""",
            "explode(sequence(0, if(component = main, side_blocks, blocks) - 1)) AS other",
        )
        pair_key = "array(group, least(block, other), greatest(block, other)) AS table"
        return block_pairs.where("block != other").selectExpr(
            pair_key, "node", "component"
        )


def _cluster_texts(
    docs: DataFrame,
    doc_id: str,
    text: str,
    similarity: SimilarityConfig,
    pack_seats: int,
) -> DataFrame:
    """Return each distinct text's ``key``, ``n_shingles``, ``copies``, ``component_id`` and keep flag (``stays``)."""
    keyed = docs.select(content_key(text), doc_id, text_of(text).cast("binary")).toDF(
        "key", "doc_id", "text"
    )
    texts = _build_text_nodes(keyed, similarity)
    nodes = _Verifier(keyed, texts, similarity, pack_seats).run()
    texts = (
        texts.drop("buckets")
        .where("n_shingles > 0")
        .join(nodes.select("node", "component"), "node", "left")
    )
    first_text = F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias("text")
    canonical = Lookup(
        texts.where("component IS NOT NULL")
        .groupBy(F.col("component").alias("key"))
        .agg(first_text)
    )
    return canonical.attach(
        texts, F.coalesce("component", "node"), "head", F.col("node")
    ).selectExpr(
        "key",
        "n_shingles",
        "copies",
        "if(head IS NULL, first_id, head.text.first_id) AS component_id",
        "head IS NULL OR head.text.key = key AS stays",
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    pack_seats: int = 400,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (whether the row has that id).

    Words are split on ASCII whitespace, with A-Z lowercased. A text without words matches nothing. Rows with equal
    ids are treated as separate documents, and identical rows get the same ``kept`` value. A null id is the minimum
    only if its cluster has no other id. ``pack_seats`` limits how many texts are compared at once and does not affect
    the result.
    """
    key_name = unused_column_name(docs, "key")
    cluster_name = unused_column_name(docs, "class")
    clusters = _cluster_texts(docs, doc_id, text, similarity, pack_seats)
    keyed = docs.withColumn(key_name, content_key(text))
    cluster = F.col(cluster_name)
    component_id = F.when(cluster.isNull(), F.col(doc_id)).otherwise(
        cluster.component_id
    )
    results = {
        "n_shingles": F.coalesce(cluster.n_shingles, F.lit(0)),
        "component_id": component_id,
        "kept": F.col(doc_id).eqNullSafe(component_id),
    }
    clusters = Lookup(clusters.select("key", "n_shingles", "component_id"))
    joined = clusters.attach(keyed, F.col(key_name), cluster_name, F.col(doc_id))
    return joined.withColumns(results).drop(key_name, cluster_name)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    pack_seats: int = 400,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``find_near_duplicates`` cluster, with columns unchanged.

    Ties on id are broken by a hash of the row's content. Rows without words are always kept.
    """
    clusters = _cluster_texts(docs, doc_id, text, similarity, pack_seats)
    duplicates = Lookup(
        clusters.where("copies > 1 OR NOT stays").select("key", "component_id", "stays")
    )
    wrapped = docs.select(
        F.struct("*").alias("row"),
        content_key(text).alias("key"),
        F.col(doc_id).alias("doc_id"),
    )
    joined = duplicates.attach(wrapped, F.col("key"), "class", F.col("doc_id"))
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduped = (
        joined.where("class.stays AND doc_id <=> class.component_id")
        .withColumn("turn", row_num)
        .where("turn = 1")
    )
    return joined.where("class IS NULL").select("row.*").union(deduped.select("row.*"))
