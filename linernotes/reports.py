"""The eight standard reports on a table of listings.

Each takes listings in the catalogue's schema and returns a DataFrame, sorted if the report defines
an order. Thresholds are keyword arguments. ``REPORTS`` maps names to reports. The ``GENRE_REPORTS``
share one scan when passed the result of ``compute_genre_aggregates`` as ``per_genre``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.numeric import (
    MID_TEMPO,
    STRONG_CORRELATION,
    WEAK_CORRELATION,
    bin_start,
)
from linernotes.operators import (
    bands,
    breakthroughs,
    consistency,
    flags,
    genres,
    groups,
    lineups,
)
from linernotes.sources.scratch import checkpoint

# A listing is highly danceable above this score.
DANCEABILITY_THRESHOLD = 0.8
POPULARITY_BIN_WIDTH = 10
MS_PER_MINUTE = 60_000


def popularity_bin(width: int = POPULARITY_BIN_WIDTH) -> Column:
    """Return the lower bound of each listing's popularity bin."""
    return bin_start(F.col("popularity"), width).alias("popularity_bin")


def compute_genre_aggregates(
    listings: DataFrame, mid_tempo: tuple[float, float] = MID_TEMPO
) -> DataFrame:
    """Compute the aggregates used by ``GENRE_REPORTS``, one row per genre (including null).

    Runs eagerly in a single scan. ``mid_tempo`` determines the ranges in ``tempo_sweet_spot``.
    """
    extra_aggs = (
        *bands.band_agg_exprs("tempo", "popularity", mid_tempo),
        *genres.rated_mean_exprs(),
    )
    aggregates = flags.compute_flag_correlation(
        listings, "track_genre", "explicit", "popularity", *extra_aggs
    )
    return checkpoint(aggregates)


def top_collaborations(listings: DataFrame, k: int = 10) -> DataFrame:
    """Compare the ``k`` most frequent collaborations with their least popular member."""
    ranking = lineups.rank_collaborations(lineups.compute_lineup_totals(listings), k)
    return ranking.withColumnRenamed("listing_count", "count")


def breakthrough_tracks(
    listings: DataFrame, rule: breakthroughs.HitRule = breakthroughs.DEFAULT_RULE
) -> DataFrame:
    """Compare hits on unpopular albums with the rest by energy, danceability and valence."""
    return breakthroughs.find_breakthroughs(listings, rule)


def tempo_sweet_spot(
    listings: DataFrame,
    k: int = 5,
    mid_tempo: tuple[float, float] = MID_TEMPO,
    *,
    per_genre: DataFrame | None = None,
) -> DataFrame:
    """Compare mean popularity across tempo ranges in the ``k`` most popular genres."""
    return (
        bands.get_top_group_bands(
            listings, "track_genre", "tempo", "popularity", k, mid_tempo, per_genre
        )
        .selectExpr(
            "track_genre",
            "band AS tempo_range",
            "group_mean AS avg_genre_popularity",
            "band_count AS song_count",
            "band_mean AS avg_song_popularity",
        )
        .orderBy("track_genre", "tempo_range")
    )


def explicit_effect_by_genre(
    listings: DataFrame,
    weak: float = WEAK_CORRELATION,
    strong: float = STRONG_CORRELATION,
    *,
    per_genre: DataFrame | None = None,
) -> DataFrame:
    """Measure the correlation between explicit content and popularity in each genre."""
    effects = flags.compute_flag_effect(
        listings, "track_genre", "explicit", "popularity", weak, strong, per_genre
    )
    return effects.orderBy("track_genre")


def longest_danceable_tracks(
    listings: DataFrame,
    k: int = 10,
    danceable: float = DANCEABILITY_THRESHOLD,
    *,
    per_genre: DataFrame | None = None,
) -> DataFrame:
    """Compare the ``k`` longest highly danceable listings with their genre's mean popularity."""
    required_columns = (
        "number",
        "track_name",
        "track_genre",
        "duration_ms",
        "danceability",
        "popularity",
    )
    longest = groups.get_top_rows_with_group_mean(
        listings.select(*required_columns),
        qualifies=F.col("danceability") > danceable,
        order=[
            F.desc_nulls_last("duration_ms"),
            F.asc_nulls_last("number"),
            F.asc("track_genre"),
        ],
        group="track_genre",
        metric="popularity",
        k=k,
        per_group=per_genre,
    )
    return longest.selectExpr(
        "number",
        "track_name",
        "track_genre",
        f"round(duration_ms / {MS_PER_MINUTE}, 3) AS duration_min",
        "round(danceability, 3) AS danceability",
        "popularity",
        "round(group_mean, 3) AS avg_genre_popularity",
        "popularity - group_mean AS popularity_diff",
        "popularity > group_mean AS is_more_popular_than_genre_avg",
    )


def valence_by_popularity_bin(
    listings: DataFrame, width: int = POPULARITY_BIN_WIDTH
) -> DataFrame:
    """Compare the mean valence of explicit and non-explicit listings in each popularity bin."""
    return (
        flags.compare_by_flag(listings, popularity_bin(width), "explicit", "valence")
        .withColumnsRenamed(
            {
                f"{label}_avg": f"avg_valence_{label}"
                for label in ("non_explicit", "explicit")
            }
        )
        .orderBy("popularity_bin")
    )


def consistent_artists(
    listings: DataFrame,
    min_listings: int = consistency.MIN_LISTINGS,
    max_deviation: float = consistency.MAX_DEVIATION,
) -> DataFrame:
    """Return artists with low variance in popularity, along with their genre counts."""
    dispersion = consistency.compute_credit_dispersion(
        listings, min_listings, max_deviation
    )
    return consistency.filter_consistent_credits(dispersion)


def instrumental_vs_vocal_genres(
    listings: DataFrame,
    instrumental_cut: float = genres.INSTRUMENTAL_THRESHOLD,
    speech_cut: float = genres.SPEECH_THRESHOLD,
    require_both: bool = False,
    *,
    per_genre: DataFrame | None = None,
) -> DataFrame:
    """Compare the popularity of acoustic or instrumental genres with speech-heavy ones."""
    return genres.compare_instrumental_and_vocal(
        listings, instrumental_cut, speech_cut, require_both, per_genre
    )


REPORTS = {
    report.__name__: report
    for report in (
        top_collaborations,
        breakthrough_tracks,
        tempo_sweet_spot,
        explicit_effect_by_genre,
        longest_danceable_tracks,
        valence_by_popularity_bin,
        consistent_artists,
        instrumental_vs_vocal_genres,
    )
}

GENRE_REPORTS = (
    "tempo_sweet_spot",
    "explicit_effect_by_genre",
    "longest_danceable_tracks",
    "instrumental_vs_vocal_genres",
)

# The key columns that uniquely identify a row in each report.
REPORT_KEYS = {
    "top_collaborations": ["artists"],
    "breakthrough_tracks": ["track_id"],
    "tempo_sweet_spot": ["track_genre", "tempo_range"],
    "explicit_effect_by_genre": ["track_genre"],
    "longest_danceable_tracks": ["number"],
    "valence_by_popularity_bin": ["popularity_bin"],
    "consistent_artists": ["artists"],
    "instrumental_vs_vocal_genres": ["family"],
}
