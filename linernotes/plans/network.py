"""Jobs on the collaboration graph, where an edge connects artists who share a listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.graph.communities import detect_communities
from linernotes.graph.components import connected_components
from linernotes.graph.credits import (
    get_artist_nodes,
    build_collaboration_graph,
    build_spanning_graph,
)
from linernotes.graph.distances import compute_shortest_paths
from linernotes.graph.pagerank import pagerank
from linernotes.models.collaborators import recommend_collaborators
from linernotes.sources.catalogue import read_tracks


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph.

    Shows how fragmented the graph is. Returns one row per artist. A component's id is its minimum
    artist name, and an artist with no collaborators forms a component of size one.
    """
    tracks = read_tracks(spark, data_dir)
    return connected_components(
        build_spanning_graph(tracks), get_artist_nodes(tracks)
    ).selectExpr(
        "node AS artist", "group_id AS component_id", "group_size AS component_size"
    )


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artist influence with weighted PageRank, normalised to mean 1 and accurate to 1%.

    Artists score highly by collaborating often with other high-scoring artists. Returns one row per
    artist with at least one collaborator; edges are weighted by the number of shared listings.
    """
    return pagerank(build_collaboration_graph(read_tracks(spark, data_dir))).selectExpr(
        "node AS artist",
        "degree AS partner_count",
        "strength AS link_weight",
        "score AS influence",
    )


def artist_distance_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance from the hub, the highest-degree artist.

    Returns one row per artist. ``via_artist`` is the next hop on a shortest path to the hub; both
    it and ``distance`` are null if the hub is unreachable.
    """
    tracks = read_tracks(spark, data_dir)
    graph = build_collaboration_graph(tracks)
    artists = get_artist_nodes(tracks)
    candidates = (
        graph.nodes() if graph.edge_count else artists.withColumn("degree", F.lit(0))
    )
    hub_row = candidates.orderBy(F.desc("degree"), "node").first()
    hub = hub_row.node if hub_row else None
    return artists.join(compute_shortest_paths(graph, hub), "node", "left").select(
        F.col("node").alias("artist"),
        F.lit(hub).cast("string").alias("hub"),
        F.when(F.col("node") == hub, 0).otherwise(F.col("distance")).alias("distance"),
        F.col("via").alias("via_artist"),
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who collaborate much more with each other than with others.

    Communities subdivide the giant component. Returns one row per artist with at least one
    collaborator. Each community is connected, and its id is its minimum artist name.
    """
    return detect_communities(
        build_collaboration_graph(read_tracks(spark, data_dir))
    ).selectExpr(
        "node AS artist",
        "strength AS link_weight",
        "group_id AS community_id",
        "group_size AS community_size",
    )


def suggest_collaborators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Recommend new collaborators based on existing collaborators, genres and audio features.

    Returns ``k`` rows per artist, ranked by ``suggestion_rank`` and excluding existing
    collaborators. A smaller ``distance`` means a closer match.
    """
    return recommend_collaborators(read_tracks(spark, data_dir), k)
