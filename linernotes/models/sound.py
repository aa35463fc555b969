"""Clustering and nearest-neighbour search on standardised audio features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import has_multiple_values
from linernotes.functions.numeric import all_finite, finite
from linernotes.models.features import settled
from linernotes.models.neighbours import DEFAULT_RADIUS_FACTOR, NeighbourIndex
from linernotes.operators.reshape import first_per_key, melt
from linernotes.schemas import AUDIO_FEATURES
from linernotes.sources.scratch import stage

# Round scales to this many digits so they do not depend on floating-point summation order.
_SCALE_DIGITS = 10


def compute_feature_scales(
    df: DataFrame, features: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and population stddev of each non-constant feature's finite values."""
    moments = (
        melt(df, features, value=finite)
        .groupBy("column_index")
        .agg(
            F.avg("value"), F.when(has_multiple_values("value"), F.stddev_pop("value"))
        )
    )
    return {
        features[index]: (settled(mean, _SCALE_DIGITS), settled(stddev, _SCALE_DIGITS))
        for index, mean, stddev in moments.collect()
        if stddev
    }


def standardize_features(
    scales: dict[str, tuple[float, float]], features: Sequence[str]
) -> Column:
    """Return an array of z-scores using ``scales``; constant features and nulls become 0."""
    z_scores = {
        name: F.zeroifnull((F.col(name) - mean) / stddev)
        for name, (mean, stddev) in scales.items()
    }
    return F.array(*[z_scores.get(name, F.lit(0.0)) for name in features])


def cluster_by_audio_features(
    listings: DataFrame, k: int = 12, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster_id`` and a ``usable`` flag (all features finite) to each listing.

    The model is fitted on all usable listings, and each is assigned to its nearest centroid.
    Other listings get a null ``cluster_id``.
    """
    flagged = listings.withColumn("usable", all_finite(AUDIO_FEATURES))
    is_usable = F.col("usable")
    scales = compute_feature_scales(flagged.filter(is_usable), AUDIO_FEATURES)
    num_features = len(AUDIO_FEATURES)
    if not scales:
        # All feature vectors are identical, which Spark's k-means cannot handle.
        return flagged.withColumn("cluster_id", F.when(is_usable, 0))
    z_scores = F.when(is_usable, standardize_features(scales, AUDIO_FEATURES))
    points = flagged.withColumn(
        "scores", z_scores.otherwise(F.array_repeat(F.lit(0.0), num_features))
    )
    points = points.withColumn("features", array_to_vector("scores"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(points.filter(is_usable))
    return model.transform(points).select(
        *flagged.columns, F.when(is_usable, F.col("prediction")).alias("cluster_id")
    )


def find_similar_tracks(
    listings: DataFrame, k: int = 5, radius_factor: float = DEFAULT_RADIUS_FACTOR
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each track whose features are all finite."""
    usable = listings.filter(F.isnotnull("track_id") & all_finite(AUDIO_FEATURES))
    track_features = usable.select("track_id", "number", *AUDIO_FEATURES)
    tracks = stage(first_per_key(track_features, ["track_id"]))
    z_scores = standardize_features(
        compute_feature_scales(tracks, AUDIO_FEATURES), AUDIO_FEATURES
    )
    points = tracks.select(F.col("track_id").alias("id"), z_scores.alias("vector"))
    return (
        NeighbourIndex(points)
        .nearest(k, radius_factor)
        .withColumnRenamed("id", "track_id")
    )
