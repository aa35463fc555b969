"""Find breakthroughs (hits on low-popularity albums) and compare their features to the album's."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.credits import lead_artist
from linernotes.functions.numeric import finite
from linernotes.operators.reshape import (
    as_double,
    first_per_key,
    melt,
    reindex_by_columns,
)
from linernotes.operators.skew import (
    HotKeyFinder,
    Lookup,
    join_lookup,
    build_hot_key_finders,
)
from linernotes.schemas import AUDIO_FEATURES
from linernotes.sources.scratch import checkpoint

# The features on which a hit is compared with its album.
BREAKTHROUGH_FEATURES = ("energy", "danceability", "valence")


@dataclass(frozen=True)
class HitRule:
    """Popularity thresholds: a breakthrough exceeds ``above``, with an album mean under ``below``."""

    above: float = 80
    below: float = 50

    @property
    def is_popular(self) -> Column:
        return F.col("popularity") > self.above


DEFAULT_RULE = HitRule()


def find_low_popularity_albums(
    listings: DataFrame, rule: HitRule = DEFAULT_RULE
) -> DataFrame:
    """Return album titles with a low ``avg_album_popularity``, each with a ``has_hit`` flag."""
    return (
        listings.filter(F.isnotnull("album_name"))
        .groupBy("album_name")
        .agg(
            F.avg("popularity").alias("avg_album_popularity"),
            F.bool_or(rule.is_popular).alias("has_hit"),
        )
        .filter(F.col("avg_album_popularity") < rule.below)
    )


def _build_breakthrough_album_lookup(listings: DataFrame, rule: HitRule) -> Lookup:
    """Build a lookup of ``avg_album_popularity`` for albums that contain a breakthrough."""
    return Lookup(
        find_low_popularity_albums(listings, rule).filter("has_hit").drop("has_hit"),
        ["album_name"],
    )


def _compute_baselines(
    listings: DataFrame,
    hits: Lookup,
    features: Sequence[str],
    feature_fn: Callable[[str], Column],
    hot_tracks: HotKeyFinder,
) -> DataFrame:
    """Compute feature means per album, excluding ``hits``, which must have one row per track."""
    is_included = F.isnull("excluded")
    return (
        hits.attach_to(listings, values=[F.lit(True).alias("excluded")], hot=hot_tracks)
        .groupBy("album_name")
        .agg(
            F.count_if(is_included).alias("kept_count"),
            F.count("excluded").alias("excluded_count"),
            *[
                F.avg(F.when(is_included, feature_fn(name))).alias(f"avg_{name}")
                for name in features
            ],
        )
    )


def compute_album_baselines(
    listings: DataFrame,
    rule: HitRule = DEFAULT_RULE,
    features: Sequence[str] = BREAKTHROUGH_FEATURES,
) -> DataFrame:
    """Compute feature means per album, excluding breakthrough tracks wherever they are listed.

    A listing with a null ``track_id`` never matches a breakthrough, so it is always included.
    """
    hot_albums, hot_tracks = build_hot_key_finders(
        listings, ["album_name"], ["track_id"]
    )
    popular_listings = listings.filter(rule.is_popular)
    album_listings = listings.filter(F.isnotnull("album_name"))
    hits = _build_breakthrough_album_lookup(listings, rule).attach_to(
        popular_listings, "semi", hot=hot_albums
    )
    hit_ids = Lookup(hits.select("track_id").distinct(), ["track_id"])
    return _compute_baselines(album_listings, hit_ids, features, as_double, hot_tracks)


def find_breakthroughs(
    listings: DataFrame,
    rule: HitRule = DEFAULT_RULE,
    features: Sequence[str] = BREAKTHROUGH_FEATURES,
    feature_fn: Callable[[str], Column] = as_double,
) -> DataFrame:
    """Return one row per breakthrough track, with feature differences from its album's baseline.

    A track with several qualifying listings is deduplicated to the first. ``feature_fn`` maps a
    feature name to a column: pass ``finite`` to skip NaN instead of propagating it.
    """
    output_cols = (
        "track_id",
        "album_name",
        "track_name",
        "popularity",
        "avg_album_popularity",
    )
    albums = _build_breakthrough_album_lookup(listings, rule)
    hot_albums, hot_tracks = build_hot_key_finders(
        listings, ["album_name"], ["track_id"]
    )
    hit_listings = albums.attach_to(
        listings.filter(rule.is_popular), "inner", hot=hot_albums
    )
    # Source row numbers may be duplicated or null, so break remaining ties on the output values.
    sort_key = F.struct(F.isnull("number"), "number", *output_cols, *features)
    hits = Lookup(
        first_per_key(
            hit_listings.select("number", *output_cols, *features),
            ["track_id"],
            sort_key,
        ),
        ["track_id"],
    )
    hit_album_listings = albums.attach_to(listings, "semi", hot=hot_albums)
    baselines = _compute_baselines(
        hit_album_listings, hits, features, feature_fn, hot_tracks
    )
    comparison_cols = []
    for name in features:
        baseline = F.col(f"avg_{name}")
        difference = (feature_fn(name) - baseline).alias(f"{name}_diff")
        comparison_cols += [name, baseline.alias(f"avg_album_{name}"), difference]
    return join_lookup(hits.df, baselines, ["album_name"]).select(
        *output_cols, *comparison_cols
    )


def summarise_breakthrough_features(
    listings: DataFrame,
    rule: HitRule = DEFAULT_RULE,
    features: Sequence[str] = AUDIO_FEATURES,
) -> DataFrame:
    """Summarise, per feature, how often and how much breakthroughs differ from album baselines."""
    hits = find_breakthroughs(listings, rule, features, finite)
    difference = F.col("value")
    summary = (
        melt(hits, [f"{name}_diff" for name in features])
        .groupBy("column_index")
        .agg(
            F.count(difference).alias("hit_count"),
            F.count_if(difference > 0).alias("above_count"),
            F.count_if(difference < 0).alias("below_count"),
            F.avg(difference).alias("avg_diff"),
            F.stddev_samp(difference).alias("stddev_diff"),
        )
    )
    count_cols = ["hit_count", "above_count", "below_count"]
    return reindex_by_columns(summary, features, count_cols, "feature")


def find_release_breakthroughs(
    listings: DataFrame,
    rule: HitRule = DEFAULT_RULE,
    features: Sequence[str] = BREAKTHROUGH_FEATURES,
) -> DataFrame:
    """Find breakthroughs per release, keyed by lead artist and album title.

    Same-titled albums by different artists stay separate, and a track listed under several genres
    counts once per release. Only releases with a popular listing go through deduplication.
    """
    release_key = ["lead_artist", "album_name"]
    release_listings = listings.dropna(
        subset=["track_id", "artists", "album_name"]
    ).select(
        lead_artist("artists").alias("lead_artist"),
        "album_name",
        "track_id",
        "number",
        "track_name",
        "popularity",
        *features,
    )
    candidate_releases = (
        release_listings.filter(rule.is_popular).select(*release_key).distinct()
    )
    tracks = checkpoint(
        first_per_key(
            join_lookup(release_listings, candidate_releases, release_key, "semi"),
            [*release_key, "track_id"],
        )
    )
    is_baseline_track = ~rule.is_popular.eqNullSafe(True)
    low_popularity_releases = (
        tracks.groupBy(*release_key)
        .agg(
            F.count("*").alias("release_tracks"),
            F.avg("popularity").alias("avg_release_popularity"),
            *[
                F.avg(F.when(is_baseline_track, finite(name))).alias(f"avg_{name}")
                for name in features
            ],
        )
        .filter(F.col("avg_release_popularity") < rule.below)
    )
    return join_lookup(
        tracks.filter(rule.is_popular), low_popularity_releases, release_key, "inner"
    ).select(
        *release_key,
        "track_id",
        "track_name",
        "popularity",
        "release_tracks",
        "avg_release_popularity",
        *[
            (finite(name) - F.col(f"avg_{name}")).alias(f"{name}_diff")
            for name in features
        ],
    )
