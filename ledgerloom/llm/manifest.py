"""Merkle manifests: a root digest that commits to every row of a dataset, plus the trees needed for inclusion proofs.

Each row is a leaf. Each group of rows, such as a language, has its own tree, and the group subroots are the leaves of
the top tree. A node is the SHA-256 of its children's concatenated digests, all encoded as lowercase hex. Leaves are
indexed with a range-partitioned sort and trees are reduced in tiles (fixed-size subtrees), so each task processes a
bounded part of even the largest group. See ``multiproof`` for proof generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import Lookup
from ledgerloom.operators.ranking import collect_in_order
from ledgerloom.session import materialize, run_concurrently

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE = -1
"""Id of the tree built over the subroots. Each group tree's id is its zero-based position in this tree."""

TILE_LEAVES = 512
"""Number of adjacent nodes that a task reduces or proves at a time, rounded down to a complete subtree."""

_TABLES = ("leaves", "nodes", "trees")


class Manifest(NamedTuple):
    """A dataset's Merkle ``root`` (``None`` for an empty dataset) and its underlying tables.

    ``leaves`` holds each row's ``tree``, that tree's ``size``, the row's ``position`` and ``digest``, and a ``record``
    struct of its id and passthrough columns. ``nodes`` holds the ``digest`` for each ``tree``, ``level`` and
    ``position``, with leaves at level 0. ``trees`` maps each ``group`` to its ``tree``, ``size`` and ``subroot``.
    """

    root: str | None
    fan_out: int
    groups: int
    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame


def leaf_digest(*fields: str) -> Column:
    """Return the SHA-256 of the given columns, each encoded as "<UTF-8 byte length>:<text>", or "-" if null."""
    string_cols = [F.col(name).cast("string") for name in fields]
    encoded = (
        F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
        for col in string_cols
    )
    return F.sha2(F.concat(*encoded), 256)


def tile_height(fan_out: int) -> int:
    """Return the number of levels above the leaves of a tile."""
    return max(
        height
        for height in range(1, TILE_LEAVES.bit_length())
        if fan_out**height <= TILE_LEAVES
    )


def _with_group_positions(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add each row's ``position`` in its ``group`` and the group's ``size``. ``order_cols`` must not produce ties.

    Rows are range-partitioned, sorted and materialized with row ids. Windows run only over the per-partition counts.
    """
    index_cols = {
        "range": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy("group", *order_cols).withColumns(index_cols), "sorted-leaves"
    )
    key = F.struct("range", "group")
    group_window = Window.partitionBy("key.group")
    partition_stats = sorted_df.groupBy(key.alias("key")).agg(
        F.count("*").alias("rows"), F.min("number").alias("first")
    )
    offset = (
        F.sum("rows").over(group_window.orderBy("key.range"))
        - F.col("rows")
        - F.col("first")
    )
    offset_lookup = Lookup(
        partition_stats.select(
            "key", offset.alias("shift"), F.sum("rows").over(group_window).alias("size")
        )
    )
    with_offsets = offset_lookup.attach(
        sorted_df, key, "stretch", F.col("number"), "inner"
    )
    return with_offsets.selectExpr(
        *df.columns, "number + stretch.shift AS position", "stretch.size"
    )


def _reduce_tiles(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Compute the next ``tile_height`` levels above ``nodes`` in one shuffle. ``width`` is a level's node count."""
    height = tile_height(fan_out)
    tiles = nodes.groupBy(
        "tree", "level", "width", F.expr(f"position div {fan_out**height} AS tile")
    )
    tiles = tiles.agg(collect_in_order("position", "digest").alias("digests_0"))
    levels = []
    for step in range(1, height + 1):
        children_col = f"digests_{step - 1}"
        parent_expr = f"first -> sha2(array_join(slice({children_col}, first, {fan_out}), ''), 256)"
        tiles = tiles.selectExpr(
            "*",
            f"transform(sequence(1, size({children_col}), {fan_out}), {parent_expr}) AS digests_{step}",
        )
        levels.append(
            F.struct(
                F.expr(f"width > {fan_out ** (step - 1)} AS is_needed"),
                F.expr(f"level + {step} AS level"),
                F.expr(f"(width - 1) div {fan_out**step} + 1 AS width"),
                F.expr(f"tile * {fan_out ** (height - step)} AS first"),
                F.col(f"digests_{step}").alias("digests"),
            )
        )
    tile_levels = tiles.select("tree", F.inline(F.array(*levels))).where("is_needed")
    exploded = tile_levels.select(
        "*", F.posexplode("digests").alias("offset", "digest")
    )
    return exploded.selectExpr(
        "tree", "level", "width", "first + offset AS position", "digest"
    )


def _build_merkle_trees(leaves: DataFrame, fan_out: int, max_leaves: int) -> DataFrame:
    """Build all tree nodes from indexed ``leaves``. Each tree's root is its only node with ``width`` 1."""
    layers = [
        leaves.selectExpr("tree", "0 AS level", "size AS width", "position", "digest")
    ]
    level = 0
    while fan_out**level < max_leaves:
        frontier = layers[-1].where((F.col("level") == level) & (F.col("width") > 1))
        layers.append(materialize(_reduce_tiles(frontier, fan_out), "tree-nodes"))
        level += tile_height(fan_out)
    return reduce(DataFrame.unionByName, layers)


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    group: str = "lang",
    doc_id: str = "doc_id",
    keep: Sequence[str] = (),
    fan_out: int = 8,
) -> Manifest:
    """Build a manifest over every row's ``fields`` in one scan. Leaves retain the ``doc_id`` and ``keep`` columns.

    Groups are sorted ascending (strings bytewise) and leaves by id within each group, both with nulls first. Ties on id
    are broken by digest and each duplicate row gets its own leaf, so the root is independent of input order.
    Every ``fan_out`` consecutive nodes are hashed into a parent until one node remains; a single trailing node also
    gets a parent. A single-row group uses its leaf as the subroot. Empty input yields empty tables and no root.
    """
    if not 2 <= fan_out <= TILE_LEAVES:
        raise ValueError(f"fan_out must be from 2 to {TILE_LEAVES}")
    digests = docs.select(
        F.col(group).alias("group"),
        F.col(doc_id).alias("id"),
        leaf_digest(*fields).alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct(doc_id, *keep).alias("record"),
    )
    digests = materialize(digests, "leaf-digests")

    def assign_tree_ids() -> Lookup:
        group_counts = digests.groupBy(F.struct("group").alias("key")).agg(
            F.count("*").alias("leaves")
        )
        indexed_groups = _with_group_positions(
            group_counts.withColumn("group", F.lit(TOP_TREE)), "key"
        )
        return Lookup(indexed_groups.selectExpr("key", "position AS tree", "leaves"))

    tree_lookup, leaves = run_concurrently(
        docs.sparkSession,
        assign_tree_ids,
        lambda: _with_group_positions(digests, "id", "digest", "copy"),
    )
    leaves = tree_lookup.attach(
        leaves, F.struct("group"), "own", F.col("position"), "inner"
    )
    leaves = materialize(
        leaves.select("own.tree", "size", "position", "digest", "record"), "leaves"
    )
    num_groups, max_leaves = tree_lookup.table.agg(
        F.count("*"), F.max("leaves")
    ).first()

    nodes = _build_merkle_trees(leaves, fan_out, max_leaves or 0)
    subroots = materialize(
        nodes.where("width = 1").select("tree", "digest"), "subroots"
    )
    top_leaves = subroots.selectExpr(
        f"{TOP_TREE}L AS tree", f"{num_groups}L AS size", "tree AS position", "digest"
    )
    top_nodes = _build_merkle_trees(top_leaves, fan_out, num_groups)
    root = top_nodes.where("width = 1").first().digest if num_groups else None
    trees = tree_lookup.table.join(subroots, "tree").selectExpr(
        "key.group", "tree", "leaves AS size", "digest AS subroot"
    )
    return Manifest(
        root,
        fan_out,
        num_groups,
        leaves,
        nodes.unionByName(top_nodes).drop("width"),
        trees,
    )


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory. ``head`` holds the root and is written last as a completion marker."""
    for name in _TABLES:
        getattr(manifest, name).write.parquet(f"{path}/{name}")
    metadata = {
        "root": F.lit(manifest.root).cast("string"),
        "fan_out": manifest.fan_out,
        "groups": manifest.groups,
    }
    single_row_df = manifest.leaves.sparkSession.range(1, numPartitions=1)
    single_row_df.select(
        *(F.lit(value).alias(name) for name, value in metadata.items())
    ).write.parquet(f"{path}/head")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    metadata = spark.read.parquet(f"{path}/head").first()
    return Manifest(
        *metadata, *(spark.read.parquet(f"{path}/{name}") for name in _TABLES)
    )
