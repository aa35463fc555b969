"""Cross-genre analysis: instrumental vs. vocal comparison, track overlap and family rollups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.pairs import explode_pairs
from linernotes.operators.reshape import reuse_aggregate
from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import checkpoint

# Mean scores above which a genre is classified as acoustic/instrumental or as speech-heavy.
INSTRUMENTAL_THRESHOLD = 0.8
SPEECH_THRESHOLD = 0.66

# Labels for the two genre families defined by these thresholds.
INSTRUMENTAL_FAMILY = "instrumental_genres"
VOCAL_FAMILY = "vocal_heavy_genres"


def rated_mean_exprs() -> list[Column]:
    """Return mean popularity and audio feature aggregates over rows with non-null popularity."""
    return [
        F.avg(F.when(F.isnotnull("popularity"), F.col(name))).alias(name)
        for name in ("popularity", "acousticness", "instrumentalness", "speechiness")
    ]


def compare_instrumental_and_vocal(
    listings: DataFrame,
    instrumental_threshold: float = INSTRUMENTAL_THRESHOLD,
    speech_threshold: float = SPEECH_THRESHOLD,
    require_both: bool = False,
    per_genre: DataFrame | None = None,
) -> DataFrame:
    """Compare the popularity of acoustic/instrumental and speech-heavy genres, one row per family.

    Genres are weighted equally in ``average_popularity`` and may belong to both families. With
    ``require_both``, a genre must be acoustic *and* instrumental to be in the instrumental family.
    ``per_genre`` may supply precomputed ``rated_mean_exprs`` aggregates.
    """
    is_acoustic = F.col("acousticness") > instrumental_threshold
    is_instrumental = F.col("instrumentalness") > instrumental_threshold
    in_instrumental_family = (
        is_acoustic & is_instrumental if require_both else is_acoustic | is_instrumental
    )
    genres = (
        reuse_aggregate(
            per_genre, listings.groupBy("track_genre").agg(*rated_mean_exprs())
        )
        .dropna(subset=["popularity", "track_genre"])
        .select(
            "track_genre",
            "popularity",
            in_instrumental_family.alias(INSTRUMENTAL_FAMILY),
            (F.col("speechiness") > speech_threshold).alias(VOCAL_FAMILY),
        )
    )

    def avg_popularity_expr(family: str) -> Column:
        return F.avg(F.when(F.col(family), F.col("popularity")))

    def summary_expr(family: str) -> Column:
        genre = F.when(F.col(family), F.col("track_genre"))
        return F.struct(
            F.lit(family).alias("family"),
            F.count(genre).alias("genre_count"),
            F.sort_array(F.collect_list(genre)).alias("genres"),
            F.round(avg_popularity_expr(family), 3).alias("average_popularity"),
        )

    popularity_diff = avg_popularity_expr(INSTRUMENTAL_FAMILY) - avg_popularity_expr(
        VOCAL_FAMILY
    )
    conclusion = (
        F.when(popularity_diff > 0, "instrumental_higher")
        .when(popularity_diff < 0, "vocal_higher")
        .when(popularity_diff == 0, "equal")
        .otherwise("not_enough_data")
    )
    return genres.agg(
        F.array(summary_expr(INSTRUMENTAL_FAMILY), summary_expr(VOCAL_FAMILY)).alias(
            "families"
        ),
        conclusion.alias("conclusion"),
    ).select(F.inline("families"), "conclusion")


def compute_genre_overlap(listings: DataFrame) -> DataFrame:
    """Compute track counts and the Jaccard index for each pair of genres that share a track."""
    genre_sets = checkpoint(
        listings.dropna(subset=["track_id", "track_genre"])
        .groupBy("track_id")
        .agg(F.sort_array(F.collect_set("track_genre")).alias("genres"))
        .groupBy("genres")
        .agg(F.count("*").alias("tracks"))
    )

    def count_tracks_per_genre(suffix: str) -> DataFrame:
        return (
            genre_sets.select(F.explode("genres").alias(f"genre_{suffix}"), "tracks")
            .groupBy(f"genre_{suffix}")
            .agg(F.sum("tracks").alias(f"tracks_{suffix}"))
        )

    return (
        explode_pairs(genre_sets, "genres", ("genre_a", "genre_b"), ["tracks"])
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("tracks").alias("shared_tracks"))
        .join(count_tracks_per_genre("a"), "genre_a")
        .join(count_tracks_per_genre("b"), "genre_b")
        .selectExpr(
            "genre_a",
            "genre_b",
            "tracks_a",
            "tracks_b",
            "shared_tracks",
            "shared_tracks / (tracks_a + tracks_b - shared_tracks) AS jaccard",
        )
    )


def with_genre_family(listings: DataFrame, genres: DataFrame) -> DataFrame:
    """Add each listing's ``genre_family``, which is null for unknown or unmapped genres."""
    return join_lookup(
        listings, genres.select("track_genre", "genre_family"), ["track_genre"]
    )


def roll_up_families(listings: DataFrame, genres: DataFrame) -> DataFrame:
    """Aggregate listings per genre, per family and overall; ``track_count`` is a distinct count.

    The distinct count shuffles by track, so the grand total does not become a hot key.
    """
    level = (
        F.when(F.grouping("genre_family") == 1, "total")
        .when(F.grouping("track_genre") == 1, "family")
        .otherwise("genre")
    )
    # A rollup of empty input has no grand total. This row forces one without affecting aggregates.
    placeholder = listings.sparkSession.sql("SELECT false AS listed")
    return (
        with_genre_family(listings, genres)
        .withColumn("listed", F.lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("genre_family", "track_genre")
        .agg(
            level.alias("level"),
            F.count_if("listed").alias("listing_count"),
            F.count_distinct("track_id").alias("track_count"),
            F.avg("popularity").alias("avg_popularity"),
            F.avg(F.col("explicit").cast("int")).alias("explicit_share"),
        )
        .filter("listing_count > 0 OR level = 'total'")
        .selectExpr("level", "* EXCEPT (level)")
    )
