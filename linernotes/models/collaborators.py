"""Collaborator recommendations based on artist embeddings.

Each artist's initial vector concatenates their mean audio features, a random projection of their
genres and a random projection of their node id. A few rounds of neighbour averaging (Chen et al.,
2019) bring artists in the same community together without enumerating two-hop neighbours, which
would explode on hub nodes. Each axis is then weighted by how similar existing collaborators are
along it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.numeric import finite
from linernotes.graph.blocks import EdgeBlocks
from linernotes.graph.core import Graph, is_self_loop
from linernotes.graph.credits import build_collaboration_graph
from linernotes.models.neighbours import NeighbourIndex
from linernotes.models.sound import compute_feature_scales, standardize_features
from linernotes.operators.artists import explode_artists
from linernotes.schemas import AUDIO_FEATURES
from linernotes.sources.scratch import stage

_GENRE_DIMS = 4
_SIGNATURE_DIMS = 7
_EMBEDDING_DIMS = len(AUDIO_FEATURES) + _GENRE_DIMS + _SIGNATURE_DIMS
_SMOOTHING_STEPS = 6
_RADIUS_FACTOR = 0.3

# Caps the weight of an axis on which collaborators do not differ.
_MIN_AXIS_DIFFERENCE = 0.001

# Round coordinates so that floating-point summation order cannot affect ties between artists.
_DECIMALS = 6


def _random_projection(column: str, axis: int) -> Column:
    """Hash the column value and axis to a deterministic pseudo-random number in [-2, 2]."""
    return F.xxhash64(column, F.lit(axis)) / 2.0**62


def _build_vector(
    coordinate_fn: Callable[[int], Column], dims: int = _EMBEDDING_DIMS
) -> Column:
    return F.array(*map(coordinate_fn, range(dims)))


def _build_artist_features(listings: DataFrame) -> DataFrame:
    """Return standardised audio features and genre projections (``taste``) per artist ``node``."""
    genres = _build_vector(
        lambda axis: F.avg(_random_projection("track_genre", axis)), _GENRE_DIMS
    )
    audio_aggs = [F.avg(finite(name)).alias(name) for name in AUDIO_FEATURES]
    means = stage(
        explode_artists(listings)
        .groupBy("artist")
        .agg(*audio_aggs, genres.alias("genres"))
    )
    z_scores = standardize_features(
        compute_feature_scales(means, AUDIO_FEATURES), AUDIO_FEATURES
    )
    return means.select(
        F.col("artist").alias("node"), F.concat(z_scores, "genres").alias("taste")
    )


def _smooth_features(features: DataFrame, blocks: EdgeBlocks) -> DataFrame:
    """Return each connected artist's ``vector``, smoothed by neighbour averaging."""
    signature = _build_vector(
        lambda axis: _random_projection("node", axis), _SIGNATURE_DIMS
    )
    vectors = features.select("node", F.concat("taste", signature).alias("vector"))
    return stage(blocks.averaged(vectors, _EMBEDDING_DIMS, _SMOOTHING_STEPS))


def _compute_axis_weights(vectors: DataFrame, blocks: EdgeBlocks) -> list[float]:
    """Weight each axis by the inverse RMS difference between existing collaborators."""

    def rms_difference(axis: int) -> Column:
        return F.sqrt(
            F.avg((F.get("node_vector", axis) - F.get("neighbour_vector", axis)) ** 2)
        )

    edges = blocks.at_both_ends(vectors).filter(~is_self_loop())
    (rms_diffs,) = edges.agg(_build_vector(rms_difference)).first()
    return [1 / max(diff or 0.0, _MIN_AXIS_DIFFERENCE) for diff in rms_diffs]


def embed_artists(listings: DataFrame, graph: Graph) -> DataFrame:
    """Return an embedding ``vector`` per artist ``id``; likely collaborators are close together."""
    features = _build_artist_features(listings)
    blocks = EdgeBlocks(graph)
    smoothed = _smooth_features(features, blocks)
    vector = F.coalesce(
        "vector", F.concat("taste", F.array_repeat(F.lit(0.0), _SIGNATURE_DIMS))
    )
    weights = F.lit(_compute_axis_weights(smoothed, blocks))
    weighted = F.zip_with(
        vector, weights, lambda value, weight: F.round(value * weight, _DECIMALS)
    )
    return features.join(smoothed, "node", "left").select(
        F.col("node").alias("id"), weighted.alias("vector")
    )


def recommend_collaborators(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return each artist's approximate ``k`` nearest neighbours, excluding past collaborators."""
    graph = build_collaboration_graph(listings)
    existing_pairs = graph.links.filter(~is_self_loop()).selectExpr(
        "node AS id", "neighbour AS neighbour_id"
    )
    recommendations = NeighbourIndex(embed_artists(listings, graph)).nearest(
        k, _RADIUS_FACTOR, existing_pairs
    )
    return recommendations.toDF(
        "artist", "suggestion_rank", "suggested_artist", "distance"
    )
