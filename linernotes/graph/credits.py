"""Build artist collaboration graphs from listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.credits import credited_artists, is_collaboration
from linernotes.graph.core import Graph
from linernotes.operators.pairs import explode_pairs


def get_artist_nodes(listings: DataFrame) -> DataFrame:
    """Return one ``node`` per credited artist, including isolated nodes."""
    return listings.select(
        F.explode(credited_artists("artists")).alias("node")
    ).distinct()


def _aggregate_collaborations(listings: DataFrame) -> DataFrame:
    """Return the ``lineup`` of each distinct collaboration credit, weighted by listing count."""
    return (
        listings.filter(is_collaboration("artists"))
        .groupBy("artists")
        .agg(F.count("*").alias("weight"))
        .select(credited_artists("artists").alias("lineup"), "weight")
    )


def build_collaboration_graph(listings: DataFrame) -> Graph:
    """Build a graph of co-credited artists, with edges weighted by shared listing count."""
    edges = explode_pairs(
        _aggregate_collaborations(listings), "lineup", ("a", "b"), ["weight"]
    )
    return Graph.from_edges(edges)


def build_spanning_graph(listings: DataFrame) -> Graph:
    """Build a graph that connects each credit's first artist to its other artists.

    This preserves the collaboration graph's connectivity without generating all pairs.
    """
    edges = _aggregate_collaborations(listings).select(
        F.get("lineup", 0).alias("a"), F.explode("lineup").alias("b"), "weight"
    )
    return Graph.from_edges(edges.filter("a != b"))
