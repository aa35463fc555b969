"""Jobs that fit a model to the catalogue.

The three ``predict_*`` jobs hold out about a sixth of the tracks from training and flag their
listings as ``held_out``, so the returned rows can be used to evaluate the model on unseen tracks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.credits import lead_artist
from linernotes.models import effects, linear, predictors, sound
from linernotes.models.features import is_held_out
from linernotes.operators.genres import with_genre_family
from linernotes.reports import MS_PER_MINUTE
from linernotes.schemas import AUDIO_FEATURES
from linernotes.sources.catalogue import read_genres, read_tracks
from linernotes.sources.scratch import resolve_output_folder


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress popularity on the audio features, duration and the explicit flag.

    Pairwise correlations are misleading when features are correlated. Fits ordinary least squares
    on listings with no missing values and returns one row per term, in its original unit.
    """
    minutes = F.col("duration_ms") / MS_PER_MINUTE
    tracks = read_tracks(spark, data_dir).withColumn("duration_min", minutes)
    return linear.fit_least_squares(
        tracks, [*AUDIO_FEATURES, "duration_min", "explicit"], "popularity"
    )


def artist_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the crossed effects of lead artist and genre on popularity.

    Simple group means confound the two. Returns one row per artist and one per genre; ``effect``
    is in points above the overall mean, shrunk toward 0 for groups with few listings.
    """
    listings = read_tracks(spark, data_dir).select(
        lead_artist("artists").alias("artist"),
        F.col("track_genre").alias("genre"),
        "popularity",
    )
    fitted_effects = effects.fit_crossed_effects(
        listings, "artist", "genre", "popularity"
    )
    return fitted_effects.withColumnRenamed("row_count", "listing_count")


def audio_principal_components(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Compute the top ``count`` principal components of the nine audio features.

    Returns one row per component and feature, with the feature's ``loading`` and the component's
    explained variance ratio.
    """
    return linear.principal_components(
        read_tracks(spark, data_dir), AUDIO_FEATURES, count
    )


def sound_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Group listings into ``k`` clusters by audio features, ignoring genre labels.

    Returns one row per listing. Features are standardised first; a listing with a missing feature
    is not ``usable`` and is not assigned a cluster.
    """
    clustered = sound.cluster_by_audio_features(read_tracks(spark, data_dir), k)
    return clustered.select("number", "usable", "cluster_id")


def similar_tracks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each track's approximate nearest neighbours by audio features.

    Intended for "more like this" recommendations. Returns ``k`` rows per track with complete audio
    features, with the exact distance between the standardised feature vectors.
    """
    return sound.find_similar_tracks(read_tracks(spark, data_dir), k)


def _read_tracks_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tracks(spark, data_dir).withColumn("held_out", is_held_out())


def predict_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and apply a popularity model using audio features, artist, album and genre.

    Useful for new tracks with no listening history. Returns one row per listing, with a prediction
    clipped to [0, 100], even for unseen categories or missing features.
    """
    listings = _read_tracks_with_holdout(spark, data_dir)
    model_path = resolve_output_folder(spark, output, "model")
    predictors.train_estimator(
        listings.filter("NOT held_out"), "popularity", model_path
    )
    return predictors.estimate(listings, model_path).selectExpr(
        "number",
        "held_out",
        "popularity",
        "least(greatest(estimate, 0), 100) AS predicted_popularity",
    )


def predict_explicit_flag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and apply a model that predicts the explicit flag, to help fill in missing flags.

    Returns one row per listing, with the probability in ``explicit_score``. Review unflagged
    listings in descending score order.
    """
    listings = _read_tracks_with_holdout(spark, data_dir)
    model_path = resolve_output_folder(spark, output, "model")
    predictors.train_estimator(listings.filter("NOT held_out"), "explicit", model_path)
    return predictors.estimate(listings, model_path).selectExpr(
        "number", "held_out", "explicit", "estimate AS explicit_score"
    )


def predict_genre_family(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and apply a genre family classifier that uses only audio features.

    Useful for listings whose genre is missing or not mapped to a family. Returns one row per
    listing, with the actual and predicted family.
    """
    listings = with_genre_family(
        _read_tracks_with_holdout(spark, data_dir), read_genres(spark, data_dir)
    )
    model_path = resolve_output_folder(spark, output, "model")
    predictors.train_classifier(
        listings.filter("NOT held_out"), "genre_family", model_path
    )
    return predictors.classify(listings, model_path).selectExpr(
        "number", "held_out", "genre_family", "predicted AS predicted_family"
    )
