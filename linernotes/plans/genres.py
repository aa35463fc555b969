"""Jobs that compare genres, or compare listings within a genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.numeric import finite
from linernotes.operators import (
    bands,
    consistency,
    distributions,
    genres,
    groups,
    profiles,
)
from linernotes.operators.reshape import first_per_key
from linernotes.reports import DANCEABILITY_THRESHOLD
from linernotes.schemas import AUDIO_FEATURES, LISTING_KEY, NUMERIC_COLUMNS
from linernotes.sources.catalogue import read_genres, read_tracks

OUTLIER_COLUMNS = ("popularity", "duration_ms", "loudness", "tempo")


def genre_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by mean popularity.

    Returns one row per genre, including its listing count, since small genres can more easily rank
    first. Listings with a null genre are ranked as a separate group.
    """
    return groups.rank_groups(
        read_tracks(spark, data_dir), "track_genre", "popularity"
    ).selectExpr(
        "track_genre",
        "row_count AS listing_count",
        "avg_popularity",
        "int(group_rank) AS genre_rank",
    )


def best_tempo_band_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each genre into three tempo bands and flag the one with the highest mean popularity.

    Extends ``tempo_sweet_spot`` to all genres. Returns one row per genre and non-empty band, with
    that band's share of the genre.
    """
    tracks = read_tracks(spark, data_dir)
    return bands.flag_best_bands(
        tracks, "track_genre", "tempo", "popularity"
    ).withColumnsRenamed(
        {
            "band": "tempo_range",
            "band_count": "song_count",
            "band_share": "genre_share",
            "band_mean": "avg_popularity",
        }
    )


def tempo_effect_significance(
    spark: SparkSession, data_dir: str, level: float = bands.SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test whether each genre's best tempo band is significantly more popular than the others.

    Tracks with known popularity and tempo are counted once per genre. ``is_significant`` is true
    if both the overall difference between bands (``p_value``) and the best band's ``lead`` over
    the runner-up (``lead_p_value``) are significant at the given ``level``.
    """
    valid_df = (
        read_tracks(spark, data_dir)
        .select(*LISTING_KEY, "number", "tempo", "popularity")
        .dropna()
        .filter(finite("tempo") > 0)
    )
    tracks = first_per_key(valid_df, LISTING_KEY)
    significance_df = bands.compute_band_significance(
        tracks, "track_genre", "tempo", "popularity", level=level
    )
    return significance_df.withColumnsRenamed(
        {
            "group_count": "track_count",
            "best_band": "best_tempo_range",
            "runner_up_band": "runner_up_range",
        }
    )


def feature_effect_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate duration and each audio feature with popularity per genre, and label the effect.

    A feature can have opposite effects in different genres, which a catalogue-wide correlation
    would hide. Returns one row per genre and feature.
    """
    tracks = read_tracks(spark, data_dir)
    features = ("duration_ms", *AUDIO_FEATURES)
    return groups.compute_feature_effects(tracks, "track_genre", features, "popularity")


def genre_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column per genre and compare it with the whole catalogue.

    Returns one row per genre and column, using finite values only. ``standard_score`` is the
    z-score of the genre's mean against the catalogue, so the largest scores characterise a genre.
    """
    return profiles.compute_group_profile(
        read_tracks(spark, data_dir), NUMERIC_COLUMNS, "track_genre"
    )


def genre_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose popularity, duration, loudness or tempo is an outlier for their genre.

    These are often misclassified or mismeasured. Returns one row per listing and column whose value
    is more than 1.5 interquartile ranges outside the genre's exact quartiles.
    """
    tracks = read_tracks(spark, data_dir)
    return distributions.find_outliers(tracks, OUTLIER_COLUMNS, "track_genre", "number")


def popularity_percentile_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each listing by popularity within its genre, to make tracks comparable across genres.

    Returns one row per listing with a non-null genre and popularity. Ties share a rank, and
    ``percentile`` is the fraction of the genre with equal or lower popularity.
    """
    columns = ("number", "track_genre", "popularity")
    listings = read_tracks(spark, data_dir).select(*columns)
    return distributions.with_group_rank(
        listings, "track_genre", "popularity"
    ).selectExpr(
        *columns, "group_size AS genre_size", "group_rank AS genre_rank", "percentile"
    )


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between pairs of genres by the tracks listed under both.

    A high Jaccard index suggests two names for the same genre. Returns one row per pair of genres
    that share a track.
    """
    return genres.compute_genre_overlap(read_tracks(spark, data_dir))


def genre_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the catalogue by genre, by family and in total, counting distinct tracks.

    ``level`` identifies each row's aggregation level. Listing counts are additive across levels;
    track counts are not, as a track may be in several genres.
    """
    return genres.roll_up_families(
        read_tracks(spark, data_dir), read_genres(spark, data_dir)
    )


def consistency_by_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether consistent popularity is more common among artists with fewer genres.

    Consistent artists alone give no baseline, so all credits with at least three rated listings
    are included. Returns one row per genre count, with the share of credits that are consistent.
    """
    dispersion_df = consistency.compute_credit_dispersion(read_tracks(spark, data_dir))
    return consistency.summarise_consistency_by_genre_count(dispersion_df)


def longest_danceable_by_genre(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compare each genre's ``k`` longest highly danceable tracks with its mean popularity.

    A catalogue-wide ranking would be dominated by a few genres with long mixes. Returns one row
    per genre and ``length_rank``, with tracks deduplicated within each genre.
    """
    tracks = read_tracks(spark, data_dir)
    output_cols = ("track_id", "track_name", "duration_ms", "popularity")
    danceable_tracks = (
        tracks.dropna(subset=["track_id", "track_genre", "duration_ms"])
        .filter(finite("danceability") > DANCEABILITY_THRESHOLD)
        .select("track_genre", "number", *output_cols)
    )
    duration_desc = F.struct(-F.col("duration_ms").cast("bigint"), "number")
    longest_tracks = groups.get_top_items_per_group(
        danceable_tracks,
        "track_genre",
        "track_id",
        duration_desc,
        k,
        rank="length_rank",
    )
    genre_means = groups.compute_group_means(
        tracks, "track_genre", "popularity", "avg_genre_popularity"
    )
    return longest_tracks.join(genre_means, "track_genre").selectExpr(
        "track_genre",
        "length_rank",
        *output_cols,
        "avg_genre_popularity",
        "popularity - avg_genre_popularity AS popularity_diff",
    )
