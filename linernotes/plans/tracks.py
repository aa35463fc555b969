"""Track-level jobs: deduplication, conflict detection, and album and genre comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.numeric import finite
from linernotes.operators import breakthroughs, duplicates, flags, groups
from linernotes.operators.reshape import first_per_key
from linernotes.reports import DANCEABILITY_THRESHOLD, MS_PER_MINUTE, popularity_bin
from linernotes.sources.catalogue import read_tracks
from linernotes.sources.outputs import Table
from linernotes.sources.scratch import resolve_output_folder


def unique_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated table with one row per track and the set of its genres.

    Join to this table to avoid counting a track once per genre. When listings conflict, the one
    with the lowest ``number`` takes precedence.
    """
    table = Table(spark, resolve_output_folder(spark, output, "tracks"))
    return table.replace(
        duplicates.deduplicate_tracks(read_tracks(spark, data_dir))
    ).read()


def conflicting_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose listings have conflicting values, and the affected columns.

    Shows what ``unique_tracks`` discards. Returns one row per track and column with two or more
    distinct values; nulls do not count as conflicts.
    """
    return duplicates.find_conflicts(read_tracks(spark, data_dir))


def rerelease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track ids that are re-releases of the same recording, since they inflate counts.

    Two tracks match if they have the same artists and title, ignoring case and a suffix, and
    durations within two seconds. Matches are grouped transitively. Returns one row per track in a
    group, using the group's minimum track id as its id.
    """
    return duplicates.group_rereleases(read_tracks(spark, data_dir))


def listing_vs_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's deviation from the mean popularity of its album and of its genre.

    Separates a track's own popularity from that of its album or genre. Returns one row per
    listing; if the album or genre is missing, the corresponding comparison is null.
    """
    columns = ("number", "album_name", "track_genre", "popularity")
    listings = read_tracks(spark, data_dir).select(*columns)
    group_columns = {"album": "album_name", "genre": "track_genre"}
    return groups.with_group_means(listings, group_columns, "popularity")


def danceable_popularity_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity of highly danceable listings with their genre mean, by duration.

    Covers all durations, since the ten longest tracks are too small a sample. Returns one row per
    whole minute; an ``avg_genre_diff`` within two ``standard_error`` of zero indicates no
    significant difference.
    """
    return groups.compute_group_mean_gaps(
        read_tracks(spark, data_dir),
        qualifies=(finite("danceability") > DANCEABILITY_THRESHOLD)
        & (F.col("duration_ms") > 0),
        by=F.floor(F.col("duration_ms") / MS_PER_MINUTE).alias("whole_minutes"),
        group="track_genre",
        metric="popularity",
    ).withColumnsRenamed({"row_count": "listing_count", "avg_gap": "avg_genre_diff"})


def album_baseline_without_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each album's mean audio features, excluding breakthrough tracks.

    Breakthroughs are compared with this baseline. Returns one row per album title, with included
    and excluded listing counts and the mean energy, danceability and valence of those included.
    """
    return breakthroughs.compute_album_baselines(read_tracks(spark, data_dir))


def breakthroughs_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breakthrough tracks per release, deduplicating tracks across genres.

    A release is keyed by lead artist and album title, since unrelated artists share titles such as
    "Best Of", which distorts album means. Returns one row per breakthrough track and release.
    """
    return breakthroughs.find_release_breakthroughs(read_tracks(spark, data_dir))


def breakthrough_sound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the audio features of breakthroughs differ from the rest of their albums.

    Returns one row per audio feature, with the number of breakthroughs above and below their album
    baseline and the mean and spread of the difference.
    """
    return breakthroughs.summarise_breakthrough_features(read_tracks(spark, data_dir))


def valence_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether explicit tracks differ significantly in valence within each popularity bin.

    Tracks are deduplicated first, since listings of one track are not independent observations.
    """
    valid_listings = (
        read_tracks(spark, data_dir)
        .withColumn("valence", finite("valence"))
        .select("track_id", "number", "explicit", popularity_bin(), "valence")
        .dropna()
    )
    tracks = first_per_key(valid_listings, ["track_id"])
    return flags.compute_flag_significance(
        tracks, "popularity_bin", "explicit", "valence"
    )
