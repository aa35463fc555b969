"""Single-source shortest paths by breadth-first search."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.graph.core import Graph, is_self_loop
from linernotes.sources.scratch import materialize_with_metrics, stage

log = logging.getLogger(__name__)

_STEPS_PER_STAGE = 6


def compute_shortest_paths(graph: Graph, source: str) -> DataFrame:
    """Return the other nodes reachable from ``source``, with their ``distance`` in hops.

    ``via`` is a node's smallest predecessor on a shortest path. An edge can lead back at most one
    BFS level, so each stage passes only the last two levels to the next.
    """
    candidate_path = F.when(is_self_loop(), F.struct("distance", "via")).otherwise(
        F.expr("struct(distance + 1 AS distance, node AS via)")
    )
    shortest_path = F.min(candidate_path).alias("route")
    state = graph.links.filter(is_self_loop() & (F.col("node") == source)).selectExpr(
        "node", "0 AS distance", "string(null) AS via"
    )
    distance = F.col("distance")
    visited_dfs, depth = [], 0
    while True:
        for level in range(depth, depth + _STEPS_PER_STAGE):
            paths = graph.step(
                state, shortest_path, sends=is_self_loop() | (distance == level)
            )
            state = paths.select("node", "route.*")
        state, metrics = materialize_with_metrics(
            stage, state, distance=F.max(distance)
        )
        log.info("distances: reached %s links from the source", metrics["distance"])
        visited_dfs.append(state.filter(distance > depth))
        depth += _STEPS_PER_STAGE
        if metrics["distance"] != depth:
            return reduce(DataFrame.unionByName, visited_dfs)
        state = state.filter(distance >= depth - 1)
