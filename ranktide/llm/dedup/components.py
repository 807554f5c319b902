"""Connected components of the duplicate graph, computed by hooking and shortcutting (Liu and Tarjan, 2019).

Duplicate clusters are nearly star graphs and converge in a few iterations; a chain of n nodes takes about log(n).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import max_or_zero
from ranktide.plans.scratch import MaterializedTable, keep
from ranktide.plans.skew import find_hot_keys_from_counts, skew_aware_join


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the non-root nodes of a two-column edge list. A root is its component's smallest node."""
    edges = _orient_edges(edge_list)
    while True:
        nodes = _find_parents(edges.frame)
        if not nodes.totals["unsettled"]:
            nodes.release()
            return edges.frame
        previous_edges = edges
        edges = _orient_edges(_shortcut_edges(edges.frame, nodes))
        previous_edges.release()
        nodes.release()


def _orient_edges(edges: DataFrame) -> MaterializedTable:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return keep(oriented.filter("node <> root").distinct())


def _find_parents(edges: DataFrame) -> MaterializedTable:
    """Return ``(id, parent, degree)``, where the parent is the minimum of a node and its neighbours.

    The graph has converged to stars once every node with a smaller neighbour has degree 1.
    """
    endpoints = edges.selectExpr("explode(array(node, root)) AS id", "root")
    nodes = endpoints.groupBy("id").agg(
        F.min("root").alias("parent"), F.count("*").alias("degree")
    )
    return keep(
        nodes,
        unsettled=F.count_if(F.expr("parent < id AND degree > 1")),
        widest=max_or_zero("degree"),
    )


def _shortcut_edges(edges: DataFrame, nodes: MaterializedTable) -> DataFrame:
    """Redirect each node-to-parent edge to the grandparent, and every other edge to the parents of its endpoints."""
    hot_keys = find_hot_keys_from_counts(
        nodes.frame, ["id"], "degree", nodes.totals["widest"]
    )
    for side in ("node", "root"):
        edges = skew_aware_join(
            edges,
            nodes.frame.selectExpr(f"id AS {side}", f"parent AS {side}_parent"),
            [side],
            hot_keys,
        )
    return edges.selectExpr(
        "if(root = node_parent, node, node_parent) AS node", "root_parent"
    )
