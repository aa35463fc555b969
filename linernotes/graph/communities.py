"""Community detection by greedy multilevel modularity optimization."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.graph.core import Graph, is_self_loop, assign_group_ids
from linernotes.sources.scratch import (
    checkpoint,
    materialize_with_metrics,
    release_staged,
)

log = logging.getLogger(__name__)


def _compute_nodes_and_modularity(graph: Graph) -> tuple[DataFrame, float]:
    """Return the graph's nodes and its modularity with each node in its own community."""
    total_weight = float(graph.total_weight or 1)
    modularity_term = (
        F.col("loop_weight") / total_weight - (F.col("strength") / total_weight) ** 2
    )
    nodes, metrics = materialize_with_metrics(
        checkpoint, graph.nodes(), modularity=F.sum(modularity_term)
    )
    return nodes, metrics["modularity"] or 0.0


def _select_merge_targets(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Return each node's merge target as ``label``, defaulting to the node itself.

    Each node selects the neighbour with the highest size-normalized modularity gain (Noack and
    Rotta, 2009), which prevents a hub from absorbing all its neighbours. That neighbour becomes
    its parent only if it ranks higher by strength, so the parent pointers form a forest. A node
    merges only into a root at most two hops away, so every community stays connected.
    """
    strength_product = F.col("node_strength").cast("double") * F.col(
        "neighbour_strength"
    )
    gain = F.col("weight") - strength_product / graph.total_weight
    merge_score = F.when(is_self_loop(), 0.0).otherwise(gain / F.sqrt(strength_product))
    is_stronger = F.expr(
        "(neighbour_strength, xxhash64(neighbour)) > (node_strength, xxhash64(node))"
    )
    parent = F.when(is_stronger, F.col("neighbour")).otherwise(F.col("node"))
    parents = checkpoint(
        graph.at_both_ends(nodes, "strength")
        .groupBy("node")
        .agg(
            F.max_by(
                parent, F.struct(merge_score, is_self_loop(), F.xxhash64("neighbour"))
            ).alias("pick")
        )
    )
    roots = parents.selectExpr("node", "if(node = pick, node, null) AS root")
    for _ in range(2):
        parent_roots = roots.selectExpr("node AS pick", "root")
        roots = graph.join(parents, parent_roots, "pick", row_key=["node"])
    return checkpoint(roots.selectExpr("node", "coalesce(root, node) AS label"))


def detect_communities(graph: Graph, min_gain: float = 0.005) -> DataFrame:
    """Return each node's ``strength`` and its community's ``group_id`` (smallest node) and size.

    Each level contracts merged nodes into a coarser graph, until the modularity gain falls below
    ``min_gain``. A level that reduces modularity is discarded.
    """
    nodes, modularity = _compute_nodes_and_modularity(graph)
    members = nodes.select("node", "strength")
    levels = []
    gain = min_gain
    staged_edges = []
    while graph.edge_count and gain >= min_gain:
        labels = _select_merge_targets(graph, nodes)
        graph = Graph(graph.relabelled(labels))
        release_staged(*staged_edges)
        staged_edges = [graph.links]
        nodes, new_modularity = _compute_nodes_and_modularity(graph)
        gain = new_modularity - modularity
        modularity = new_modularity
        log.info(
            "communities: modularity %.4f with %d edges left",
            new_modularity,
            graph.edge_count,
        )
        if gain > 0:
            levels.append(labels)
    release_staged(*staged_edges)
    return assign_group_ids(members, levels)
