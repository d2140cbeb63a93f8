"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from afterward.llm.arrays import group_keys
from afterward.llm.groups import (
    join_group_summary,
    store_with_partition_id,
    aggregate_groups,
)
from afterward.runtime import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for every non-root node with an edge.

    ``edges`` has columns ``a`` and ``b`` of any orderable type. In each iteration a node takes its smallest
    neighbour as its parent; the edge to the parent is redirected to the grandparent, and every other edge to
    the parents of its endpoints (Liu and Tarjan's connect, shortcut and alter). Path lengths halve, the edge
    count never grows, and the algorithm converges when all components are star graphs.
    """
    while True:
        oriented_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        distinct_edges = store_with_partition_id(oriented_edges.distinct(), "links")
        endpoints = distinct_edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, smaller)", "home"
        )
        is_leaf_expr = "count(*) = 1 AS is_leaf"
        nodes = aggregate_groups(
            endpoints, ["node"], "min(smaller) AS parent", is_leaf_expr
        ).filter("parent IS NOT NULL")
        nodes = materialize_as_parquet(nodes, "parents")
        if nodes.filter("NOT is_leaf").isEmpty():
            return nodes.selectExpr("node", "parent AS root")
        for endpoint in ("high", "low"):
            parents = nodes.selectExpr(
                f"node AS {endpoint}", f"parent AS {endpoint}_parent", "homes"
            )
            distinct_edges = join_group_summary(
                distinct_edges, parents, [endpoint], "left"
            )
        edges = distinct_edges.selectExpr(
            "IF(high_parent = low, high, high_parent) AS a",
            "coalesce(low_parent, low) AS b",
        )


def contract_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract a task's local edges into star graphs with the same connectivity and one edge per non-root node."""
    endpoints = np.concatenate([a, b])
    first_indices, node_indices = group_keys(endpoints)
    left = node_indices[: len(a)]
    right = node_indices[len(a) :]
    root = np.arange(len(first_indices))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    nodes = endpoints[first_indices]
    leaves = np.flatnonzero(root != np.arange(len(root)))
    return nodes[leaves], nodes[root[leaves]]
