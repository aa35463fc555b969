"""Undirected weighted graph and the primitives shared by the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.skew import (
    join_lookup,
    get_hot_key_min_rows,
    detect_hot_keys,
    salted_join,
)
from linernotes.sources.scratch import checkpoint, materialize_with_metrics, stage

_ENDPOINT_COLUMNS = ("node", "neighbour")


def is_self_loop() -> Column:
    """Return whether an edge connects a node to itself."""
    return F.col("node") == F.col("neighbour")


class Graph:
    """Graph backed by ``links``, a staged edge list of ``node``, ``neighbour`` and ``weight``.

    Every edge is stored in both directions, and every node has a self-loop. The self-loop carries
    the node's own state forward, so each iteration reads the previous state only once and several
    iterations chain into one query plan. Joins are salted for hubs (high-degree nodes).
    """

    def __init__(self, links: DataFrame):
        merged_edges = links.groupBy(*_ENDPOINT_COLUMNS).agg(
            F.sum("weight").alias("weight")
        )
        self.links, metrics = materialize_with_metrics(
            stage,
            merged_edges,
            ends=F.count_if(~is_self_loop()),
            weight=F.sum("weight"),
        )
        self.edge_count = metrics["ends"] // 2
        self.total_weight = metrics["weight"] or 0
        may_have_hubs = self.edge_count >= get_hot_key_min_rows(links)
        self._hubs = detect_hot_keys(self.links, ["node"]) if may_have_hubs else {}

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from ``(a, b, weight)`` rows, summing the weights of duplicate edges."""
        stack_args = "a, b, weight, b, a, weight, a, a, 0L, b, b, 0L"
        return cls(
            edges.selectExpr(f"stack(4, {stack_args}) AS (node, neighbour, weight)")
        )

    def nodes(self) -> DataFrame:
        """Return each node's ``degree``, ``strength`` (total edge weight) and ``loop_weight``."""
        return self.links.groupBy("node").agg(
            F.count_if(~is_self_loop()).alias("degree"),
            F.sum("weight").alias("strength"),
            F.sum(F.when(is_self_loop(), F.col("weight"))).alias("loop_weight"),
        )

    def is_hub(self, endpoint: str) -> Column:
        """Return whether the node in the ``endpoint`` column is a hot key that needs salting."""
        return F.xxhash64(endpoint).isin(list(self._hubs))

    def join(
        self,
        df: DataFrame,
        node_values: DataFrame,
        on: str,
        row_key: Sequence[str] = _ENDPOINT_COLUMNS,
    ) -> DataFrame:
        """Inner join ``df`` with ``node_values`` (one row per node), salting hub keys.

        ``df`` must reference each node at most once per edge.
        """
        return salted_join(df, node_values, [on], "inner", self._hubs, row_key)

    def step(
        self, state: DataFrame, *agg_exprs: Column, sends: Column | None = None
    ) -> DataFrame:
        """Send each node's ``state`` along edges matching ``sends``; aggregate by destination."""
        messages = self.join(self.links, state, "node")
        if sends is not None:
            messages = messages.filter(sends)
        return (
            messages.groupBy("neighbour")
            .agg(*agg_exprs)
            .withColumnRenamed("neighbour", "node")
        )

    def at_both_ends(self, node_values: DataFrame, column: str) -> DataFrame:
        """Join ``column`` to both endpoints as ``node_<column>`` and ``neighbour_<column>``."""
        edges = self.links
        for endpoint in _ENDPOINT_COLUMNS:
            lookup = node_values.select(
                F.col("node").alias(endpoint),
                F.col(column).alias(f"{endpoint}_{column}"),
            )
            edges = self.join(edges, lookup, endpoint)
        return edges

    def relabelled(self, labels: DataFrame) -> DataFrame:
        """Return the edges with each endpoint replaced by its ``label``."""
        return self.at_both_ends(labels, "label").selectExpr(
            "node_label AS node", "neighbour_label AS neighbour", "weight"
        )


def assign_group_ids(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final label across ``levels``, adding ``group_id`` and ``group_size``.

    Each level maps the previous level's labels to new ones. A group's id is its smallest node,
    and a node absent from every level forms a singleton group.
    """
    label_mappings = [nodes.withColumn("label", F.col("node")), *levels]
    members = label_mappings.pop()
    while label_mappings:
        resolved_labels = members.selectExpr("node AS label", "label AS later")
        members = join_lookup(label_mappings.pop(), resolved_labels, ["label"])
        members = members.withColumn("label", F.coalesce("later", "label")).drop(
            "later"
        )
    members = checkpoint(members)
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["label"]).drop("label")
