"""Jobs that analyse artists and their line-ups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.credits import credited_artists
from linernotes.operators import artists, flags, groups, lineups
from linernotes.sources.catalogue import read_tracks
from linernotes.sources.outputs import Table
from linernotes.sources.scratch import resolve_output_folder


def lineup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each credit to a canonical line-up key that is independent of artist order.

    Group by this key so that ``A;B`` and ``B;A`` count as one line-up. Returns one row per distinct
    credit; ``order_count`` is the number of credit variants for its line-up.
    """
    return lineups.map_credits_to_lineups(read_tracks(spark, data_dir))


def artist_solo_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's mean popularity over their solo listings.

    This is the baseline for evaluating collaborations. Returns one row per artist with a solo
    listing.
    """
    return lineups.compute_solo_baselines(
        lineups.compute_lineup_totals(read_tracks(spark, data_dir))
    )


def lineup_weakest_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members of each collaboration with the lowest and highest solo popularity.

    Indicates who drives a line-up's popularity and who may benefit from it. Returns one row per
    line-up; the names are null if no member has a solo listing with a popularity score.
    """
    extremes = lineups.find_member_extremes(
        lineups.compute_lineup_totals(read_tracks(spark, data_dir))
    )
    return extremes.drop("listing_count", "avg_collab_popularity")


def explicit_pivot_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity of each artist's explicit and non-explicit listings.

    Comparing within an artist controls for their overall popularity. Returns one row per artist,
    covering solo and shared credits; a category without listings is null.
    """
    artist_listings = artists.explode_artists(read_tracks(spark, data_dir))
    return flags.compare_by_flag(artist_listings, "artist", "explicit", "popularity")


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names that differ only in case, leading or trailing spaces, or Unicode form.

    Returns one row per spelling that has another variant. ``preferred_spelling`` is the variant
    with the most listings.
    """
    return artists.find_name_variants(read_tracks(spark, data_dir))


def collaboration_lift_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity of each artist's collaborations with their solo work.

    Returns one row per artist with a shared credit. ``popularity_lift`` is positive if their
    collaborations are more popular, and null if they have no solo work.
    """
    return artists.compute_collaboration_lift(read_tracks(spark, data_dir))


def popularity_by_lineup_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity relative to the genre mean for each line-up size.

    Returns one row per number of distinct credited artists, with the mean difference from the
    genre's mean popularity and its standard error.
    """
    artist_count = F.array_size(credited_artists("artists"))
    return groups.compute_group_mean_gaps(
        read_tracks(spark, data_dir),
        qualifies=artist_count > 0,
        by=artist_count.alias("artist_count"),
        group="track_genre",
        metric="popularity",
    ).withColumnsRenamed({"row_count": "listing_count", "avg_gap": "avg_genre_diff"})


def artist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and popularity for pairs of artists credited together.

    These are the edges of the collaboration graph. Returns one row per pair, including pairs
    within larger line-ups, with their shared listing and track counts.
    """
    return artists.aggregate_artist_pairs(read_tracks(spark, data_dir))


def artist_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a summary per artist: catalogue size, popularity, dispersion, main genre and top track.

    Dashboards can read this table instead of parsing credits. Returns one row per artist; each
    listing counts in full towards every artist it credits.
    """
    table = Table(spark, resolve_output_folder(spark, output, "scorecards"))
    return table.replace(
        artists.build_artist_scorecards(read_tracks(spark, data_dir))
    ).read()
