"""Block-partitioned message passing that avoids shuffling one vector per edge.

Nodes are assigned to *blocks* by a min-hash of their neighbours, which tends to co-locate
communities. Edges are partitioned by block once, and each block pre-aggregates its messages per
destination node before the shuffle. Hubs are replicated across several blocks, each holding a
subset of their edges; the ``seat`` column is the replica index.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.graph.core import Graph, is_self_loop
from linernotes.operators.skew import get_hot_key_min_rows
from linernotes.sources.scratch import stage

# Approximate edge limit per block, and a minimum block count to ensure parallelism.
_EDGES_PER_BLOCK = 1_000_000
_MIN_BLOCKS = 12


class EdgeBlocks:
    """Block-partitioned edges of a ``Graph``. Methods take one numeric ``vector`` per ``node``."""

    def __init__(self, graph: Graph):
        self._count = max(
            _MIN_BLOCKS, math.ceil(2 * graph.edge_count / _EDGES_PER_BLOCK)
        )
        # Exclude hubs from the min-hash so that their neighbours do not all land in one block.
        min_hash = F.min(
            F.when(is_self_loop() | ~graph.is_hub("neighbour"), F.xxhash64("neighbour"))
        )
        first_block = F.pmod(min_hash, self._count).cast("int")
        num_replicas = F.least(
            F.ceil(F.count("*") / get_hot_key_min_rows(graph.links)), F.lit(self._count)
        )
        block_range = F.sequence(
            first_block, first_block + num_replicas.cast("int") - 1
        )
        blocks = F.transform(block_range, lambda block: block % self._count).alias(
            "blocks"
        )
        self._homes = stage(graph.links.groupBy("node").agg(blocks))
        block = F.get("node_blocks", F.pmod(F.hash("neighbour"), F.size("node_blocks")))
        edges = graph.at_both_ends(self._homes, "blocks")
        edges = edges.select(
            block.alias("block"), "node", "neighbour", "neighbour_blocks"
        )
        self._links = stage(edges).repartitionById(self._count, "block")

    def averaged(self, vectors: DataFrame, axes: int, steps: int) -> DataFrame:
        """Average each node's vector with its neighbours' vectors for ``steps`` iterations."""
        sums = F.array(*[F.sum(F.get("vector", axis)) for axis in range(axes)])
        means = F.array(
            *[F.sum(F.get("vector", axis)) / F.sum("count") for axis in range(axes)]
        )
        replicas = self._seated(vectors)
        for _ in range(steps):
            partial_sums = (
                self._with_links(replicas)
                .groupBy("block", "neighbour", "neighbour_blocks")
                .agg(sums.alias("vector"), F.count("*").alias("count"))
                .selectExpr(
                    "neighbour AS node", "neighbour_blocks AS blocks", "vector", "count"
                )
            )
            grouped_messages = self._sent(partial_sums).groupBy("block", "seat", "node")
            replicas = grouped_messages.agg(means.alias("vector"))
        return replicas.filter("seat = 0").select("node", "vector")

    def at_both_ends(self, vectors: DataFrame) -> DataFrame:
        """Join vectors to both edge endpoints as ``node_vector`` and ``neighbour_vector``."""
        reverse_block = F.get(
            "neighbour_blocks", F.pmod(F.hash("node"), F.size("neighbour_blocks"))
        )
        replicas = self._seated(vectors)
        edges = self._with_links(replicas)
        # Every edge has a reverse edge, which identifies the block that needs the vector.
        neighbour_vectors = (
            self._links.select("block", "node", reverse_block.alias("target"))
            .distinct()
            .join(replicas.hint("merge"), ["block", "node"])
            .selectExpr(
                "target AS block", "block AS origin", "node AS neighbour", "vector"
            )
            .repartitionById(self._count, "block")
            .withColumnRenamed("vector", "neighbour_vector")
        )
        return (
            edges.withColumns({"origin": reverse_block, "node_vector": F.col("vector")})
            .join(neighbour_vectors.hint("merge"), ["block", "neighbour", "origin"])
            .select("node", "neighbour", "node_vector", "neighbour_vector")
        )

    def _seated(self, vectors: DataFrame) -> DataFrame:
        return self._sent(vectors.join(self._homes, "node"))

    def _sent(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its ``blocks``, with one partition per block."""
        replicas = df.select("*", F.posexplode("blocks").alias("seat", "block")).drop(
            "blocks"
        )
        return replicas.repartitionById(self._count, "block")

    def _with_links(self, replicas: DataFrame) -> DataFrame:
        """Sort-merge join edges with ``replicas``. Co-partitioning avoids a shuffle."""
        return self._links.join(replicas.hint("merge"), ["block", "node"])
