"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the node with the lowest hash among itself and its neighbours."""
    target_expr = (
        f"if(xxhash64(left, {seed}) < xxhash64(right, {seed}), left, right) AS target"
    )
    candidates = edges.selectExpr("explode(array(left, right)) AS node", target_expr)
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(target, xxhash64(target, {seed})) AS component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the ``(left, right)`` edge list to a ``component``, identified by one of its nodes.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then merges nodes with the
    same target, until no edges remain. The hash seed changes every iteration, so even a long chain shrinks by a steady
    fraction and converges in a logarithmic number of iterations. Each iteration is materialized to truncate the
    lineage and let adaptive query execution split skewed joins on high-degree nodes.
    """
    edges = materialize(edges.where("left != right").distinct(), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("left", "a"), "left")
            .join(mapping.toDF("right", "b"), "right")
            .where("a != b")
        )
        edges = materialize(
            contracted.selectExpr(
                "least(a, b) AS left", "greatest(a, b) AS right"
            ).distinct(),
            "edges",
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components
