"""Merkle proofs for any subset of a manifest's leaves, using octopus multiproofs (Aumasson and Endignoux, 2018).

Adjacent leaves share most of their paths, so proofs are built per tile. Each tile finds the minimal set of nodes that
cannot be computed from its own leaves, and a single join fetches those for all tiles. Each tile then computes the
intermediate nodes and builds a proof for every leaf. Only the fetched nodes are shuffled, never the proofs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.llm.frames import Lookup, unused_column_name
from ledgerloom.llm.manifest import TOP_TREE, Manifest, tile_height
from ledgerloom.operators.scope import Scope
from ledgerloom.session import materialize

Coordinate = tuple[int, int, int]
"""A node's tree, level and position."""

_COORDINATE_TYPE = pa.struct({"tree": "int64", "level": "int32", "position": "int64"})
_PROOF_STEP_TYPE = pa.struct(
    {"left": pa.list_(pa.string()), "right": pa.list_(pa.string())}
)


class MerklePath(NamedTuple):
    """The path from the ``size`` leaves of one ``tree``, through the top tree over all ``groups``, to the root."""

    tree: int
    size: int
    groups: int
    fan_out: int

    def _levels(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(tree, level, width)`` for each level with more than one node, bottom-up."""
        for tree, width in ((self.tree, self.size), (TOP_TREE, self.groups)):
            level = 0
            while width > 1:
                yield tree, level, width
                level = level + 1
                width = (width - 1) // self.fan_out + 1

    def climb(
        self, positions: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, list[range]]]:
        """For each level, yield its tree and number, each leaf's ancestor there, and the ancestors' sibling ranges."""
        for tree, level, width in self._levels():
            if (tree, level) == (TOP_TREE, 0):
                positions = np.full_like(positions, self.tree)
            starts = np.unique(positions - positions % self.fan_out).tolist()
            yield tree, level, positions, [
                range(start, min(start + self.fan_out, width)) for start in starts
            ]
            positions = positions // self.fan_out


def find_proof_nodes(path: MerklePath, positions: Iterable[int]) -> list[Coordinate]:
    """Return the minimal nodes needed to compute the root from the leaves at ``positions``: the off-path siblings."""
    proof_nodes = []
    for tree, level, ancestors, sibling_ranges in path.climb(
        np.fromiter(positions, np.int64)
    ):
        on_path = set(ancestors.tolist())
        proof_nodes += [
            (tree, level, position)
            for siblings in sibling_ranges
            for position in siblings
            if position not in on_path
        ]
    return proof_nodes


def _build_tile_proofs(
    path: MerklePath, leaves: pa.Table, proof_digests: dict[Coordinate, str]
) -> tuple[str, pa.Array]:
    """Return the subroot and a proof for each leaf in a tile. Each ancestor node is hashed only once."""
    positions = leaves["position"].to_numpy()
    computed = dict(zip(positions.tolist(), leaves["digest"].to_pylist()))
    subroot = leaves["digest"][0].as_py()
    steps = []
    step_indices = []
    for tree, level, ancestors, sibling_ranges in path.climb(positions):
        children, computed = (
            {path.tree: subroot} if (tree, level) == (TOP_TREE, 0) else computed
        ), {}
        step_indices.append(len(steps) + np.unique(ancestors, return_inverse=True)[1])
        for siblings in sibling_ranges:
            digests = [
                children.get(position) or proof_digests[tree, level, position]
                for position in siblings
            ]
            computed[siblings.start // path.fan_out] = sha256(
                "".join(digests).encode()
            ).hexdigest()
            steps += [
                (digests[:i], digests[i + 1 :])
                for i, position in enumerate(siblings)
                if position in children
            ]
        if tree != TOP_TREE:
            subroot = computed.get(0)
    steps_by_leaf = pa.array(steps, _PROOF_STEP_TYPE).take(
        np.array(step_indices, np.int64).T.ravel()
    )
    return subroot, pa.ListArray.from_arrays(
        np.arange(len(leaves) + 1) * len(step_indices), steps_by_leaf
    )


def _fetch_proof_nodes(manifest: Manifest, tiled_leaves: DataFrame) -> DataFrame:
    """Fetch each tile's proof nodes. Nodes near the root are hot keys needed by every tile, so the join is salted."""
    num_groups = manifest.groups
    fan_out = manifest.fan_out

    @F.arrow_udf(from_arrow_type(pa.list_(_COORDINATE_TYPE)))
    def find_missing_nodes(
        trees: pa.Array, sizes: pa.Array, leaf_positions: pa.Array
    ) -> pa.Array:
        paths = (
            MerklePath(tree, size, num_groups, fan_out)
            for tree, size in zip(trees.to_pylist(), sizes.to_pylist())
        )
        nodes_per_tile = [
            find_proof_nodes(path, positions.values.to_numpy())
            for path, positions in zip(paths, leaf_positions)
        ]
        return pa.array(nodes_per_tile, pa.list_(_COORDINATE_TYPE))

    tiles = tiled_leaves.groupBy("tree", "size", "tile").agg(
        F.collect_set("position").alias("held")
    )
    required_keys = tiles.select(
        "tree",
        "tile",
        F.explode(
            find_missing_nodes.asNondeterministic()("tree", "size", "held")
        ).alias("key"),
    )
    required_keys = materialize(required_keys, "missing-nodes")
    # Prune before joining: full tiles skip the low levels, which hold most nodes, and small leaf sets need few nodes.
    min_level = required_keys.agg(F.min("key.level")).first()[0]
    nodes = Scope(required_keys.select("key.*")).prune(
        manifest.nodes.where(F.col("level") >= F.lit(min_level))
    )
    nodes = Lookup(
        nodes.select(F.struct(*_COORDINATE_TYPE.names).alias("key"), "digest")
    )
    proof_nodes = nodes.attach(
        required_keys, F.col("key"), "node", F.struct("tree", "tile"), "inner"
    )
    return proof_nodes.select("tree", "tile", "key", "node.digest")


def build_proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Build an inclusion proof for each row of ``manifest.leaves``, or of the subset given as ``leaves``.

    Each output row has the leaf's id and passthrough columns, its digest as ``leaf``, its group's ``subroot``, and its
    ``proof``: the ``left`` and ``right`` siblings at each level from the leaf up to, but excluding, the root. A node
    with no siblings yields a step with empty lists, and a single-row dataset yields an empty proof.
    """
    num_groups = manifest.groups
    fan_out = manifest.fan_out
    leaves = manifest.leaves if leaves is None else leaves
    tile_expr = f"position div {fan_out ** tile_height(fan_out)} AS tile"
    tiled_leaves = leaves.selectExpr(
        "tree", tile_expr, "size", "position", "digest", "record"
    )

    def expand_multiproof(leaf_batch: pa.Table, proof_nodes: pa.Table) -> pa.Table:
        path = MerklePath(
            leaf_batch["tree"][0].as_py(),
            leaf_batch["size"][0].as_py(),
            num_groups,
            fan_out,
        )
        proof_digests = {
            tuple(node["key"].values()): node["digest"]
            for node in proof_nodes.to_pylist()
        }
        subroot, proofs = _build_tile_proofs(path, leaf_batch, proof_digests)
        subroots = pa.repeat(subroot, len(leaf_batch))
        return pa.table(
            {
                "record": leaf_batch["record"],
                "leaf": leaf_batch["digest"],
                "subroot": subroots,
                "proof": proofs,
            }
        )

    schema_template = tiled_leaves.selectExpr(
        "record", "digest AS leaf", "digest AS subroot"
    )
    schema = schema_template.schema.add(
        "proof", from_arrow_type(pa.list_(_PROOF_STEP_TYPE))
    )
    tiles = tiled_leaves.groupBy("tree", "tile").cogroup(
        _fetch_proof_nodes(manifest, tiled_leaves).groupBy("tree", "tile")
    )
    temp_col = unused_column_name(leaves.select("record.*"), "proved")
    output_cols = ("leaf", "subroot", "proof")
    proofs_df = tiles.applyInArrow(expand_multiproof, schema).select(
        "record.*", F.struct(*output_cols).alias(temp_col)
    )
    return proofs_df.withColumns(
        {name: F.col(temp_col)[name] for name in output_cols}
    ).drop(temp_col)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof. Returns null if either is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(F.array_join(step.left, ""), node, F.array_join(step.right, "")),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def verify(proofs_df: DataFrame, root: str | None, *, leaf: str = "leaf") -> DataFrame:
    """Add ``folded_root``, computed from each row's ``leaf`` and ``proof``, and ``verified``, true if it equals ``root``.

    To verify a row's current contents, pass the ``leaf_digest`` recomputed from its fields. No manifest or shuffle is
    required. A null digest, proof or root fails verification.
    """
    with_root = proofs_df.withColumn(
        "folded_root", compute_root_from_proof(F.col(leaf), F.col("proof"))
    )
    return with_root.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.lit(root), F.lit(False))
    )
