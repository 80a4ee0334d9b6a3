"""Find connected components, either distributed on Spark or locally for one tile's edges within a task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from barloom.operators.relational import aggregate_by
from barloom.session import materialize


def connected_components(
    input_edges: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return (id, component_id) rows that map each node to the smallest id in its component.

    ``input_edges`` has columns (a, b) holding ids of any orderable type. The smallest id in a component
    has no row. Each iteration hooks a node's other smaller neighbours to its minimum neighbour, then
    points the node at that neighbour's own minimum (pointer jumping). Path lengths halve, so the number
    of iterations is logarithmic, and a node's neighbours are never collected into a single row.
    """
    edges = materialize_fn(
        input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        )
    )
    while True:
        parent_bounds = materialize_fn(
            aggregate_by(edges, ["node"], low="min(parent)", high="max(parent)")
        )
        with_grandparents = parent_bounds.join(
            parent_bounds.selectExpr("node AS low", "low AS next"), "low", "left"
        )
        if not with_grandparents.filter("next IS NOT NULL OR low < high").count():
            return parent_bounds.selectExpr("node AS id", "low AS component_id")
        compressed_edges = with_grandparents.selectExpr(
            "node", "coalesce(next, low) AS parent"
        )
        multi_parent_nodes = parent_bounds.filter("low < high").select("node", "low")
        hook_edges = (
            edges.join(multi_parent_nodes, "node")
            .filter("parent > low")
            .selectExpr("parent AS node", "low AS parent")
        )
        edges = materialize_fn(compressed_edges.union(hook_edges).distinct())


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, given zero-based ids and undirected edges (``src``, ``dst``)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
