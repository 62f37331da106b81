"""Connected components by alternating large-star and small-star operations (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). The number of iterations is logarithmic in the component size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.session import materialize


def find_component_roots(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component within each key.

    `edges` has the endpoint columns `node` and `other`. Root nodes have no row of their own in the result.
    """
    oriented_edges = materialize(_orient_edges(edges, key, "node", "other"))
    while not _is_star_forest(oriented_edges, key):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges, key), key))
    return oriented_edges.withColumnRenamed("other", "root")


def _orient_edges(
    edges: DataFrame, key: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Direct each edge from the larger `node` to the smaller `other`, dropping self-loops and duplicates."""
    endpoint_exprs = (
        f"greatest({src}, {dst}) AS node",
        f"least({src}, {dst}) AS other",
    )
    return edges.selectExpr(*key, *endpoint_exprs).filter("node != other").distinct()


def _find_min_neighbours(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    return edges.groupBy(*key, "node").agg(*named_exprs(lowest="min(other)"))


def _large_star(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges, key).withColumnRenamed("node", "other")
    return _orient_edges(
        edges.join(min_neighbours, [*key, "other"], "left"),
        key,
        "node",
        "coalesce(lowest, other)",
    )


def _small_star(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, key), [*key, "node"])
    return _orient_edges(joined, key, "IF(other = lowest, node, other)", "lowest")


def _is_star_forest(edges: DataFrame, key: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        *key, "stack(2, node, true, other, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy(*key, "node").agg(
        *named_exprs(degree="count(*)", points_down="max(points_down)")
    )
    return degrees.filter("points_down AND degree > 1").isEmpty()
