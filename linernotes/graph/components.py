"""Connected components by iterative graph contraction."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.graph.core import Graph, assign_group_ids
from linernotes.sources.scratch import checkpoint, release_staged

log = logging.getLogger(__name__)

_STEPS_PER_LEVEL = 4


def connected_components(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Return ``nodes`` with the ``group_id`` (smallest node) and ``group_size`` of their component.

    At each level, a node merges into the node with the lowest hash within a few hops. Hashes are
    pseudorandom, so even a long chain shrinks by a constant factor per level. The number of levels
    therefore grows with the logarithm of a component's size rather than with its diameter.
    """
    levels, staged_edges = [], []
    while graph.edge_count:
        log.info("components: %d edges left on level %d", graph.edge_count, len(levels))
        priority = F.struct(F.xxhash64("neighbour", F.lit(len(levels))), "neighbour")
        state = graph.links.groupBy("node").agg(F.min(priority).alias("lowest"))
        for _ in range(_STEPS_PER_LEVEL - 1):
            state = graph.step(state, F.min("lowest").alias("lowest"))
        levels.append(checkpoint(state.selectExpr("node", "lowest.neighbour AS label")))
        contracted_edges = graph.relabelled(levels[-1]).filter("node < neighbour")
        graph = Graph.from_edges(contracted_edges.toDF("a", "b", "weight"))
        release_staged(*staged_edges)
        staged_edges = [graph.links]
    release_staged(*staged_edges)
    return assign_group_ids(nodes, levels)
