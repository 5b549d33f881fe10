"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the edge count, paths
shrink geometrically, and neighbourhoods are only aggregated, never collected into lists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.distribution import lookup_join
from comarca.runtime import checkpoint


def find_component_roots(
    df: DataFrame, scope: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root `node` in the edge list `df` to its `root`, the smallest node in its component.

    Node IDs are local to `scope`, and edges never cross scopes.
    """
    edges = df.select(
        *scope,
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root")
    )
    edges = checkpoint(edges.filter("node != root").distinct())
    while not _is_star_forest(edges, scope):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges, scope)), scope))
    return edges


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, node, true, root, false) AS (node, points)"
    )
    node_flags = endpoints.groupBy(*scope, "node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "node").agg(F.expr("min(root) AS lowest"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges, scope).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours_df, [*scope, "root"], "left")
    return joined_df.selectExpr(*scope, "node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _min_neighbours(edges, scope), [*scope, "node"])
    return joined_df.selectExpr(
        *scope, "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
