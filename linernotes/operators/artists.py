"""Statistics per artist and per artist pair, covering both solo credits and collaborations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import (
    PARTIAL_AGG_COLUMNS,
    mean_from_partial_aggregates,
    merge_partial_aggregates,
    partial_aggregates,
)
from linernotes.functions.credits import (
    credited_artists,
    is_collaboration,
    lineup_key,
    name_key,
)
from linernotes.operators.pairs import explode_pairs
from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import checkpoint


def explode_artists(listings: DataFrame) -> DataFrame:
    """Explode each listing into one row per credited ``artist``."""
    return listings.withColumn("artist", F.explode(credited_artists("artists")))


def compute_collaboration_lift(listings: DataFrame) -> DataFrame:
    """Compare mean collaboration and solo popularity for each artist who collaborates."""
    is_collab = is_collaboration("artists")
    popularity = F.col("popularity")
    return (
        explode_artists(listings)
        .groupBy("artist")
        .agg(
            F.count_if(is_collab).alias("collab_count"),
            F.count_if(~is_collab).alias("solo_count"),
            F.avg(F.when(is_collab, popularity)).alias("avg_collab_popularity"),
            F.avg(F.when(~is_collab, popularity)).alias("avg_solo_popularity"),
        )
        .filter(F.col("collab_count") > 0)
        .withColumn(
            "popularity_lift", F.expr("avg_collab_popularity - avg_solo_popularity")
        )
    )


def build_artist_scorecards(listings: DataFrame) -> DataFrame:
    """Return each artist's catalogue counts, popularity statistics, top genre and top track.

    Track, album and genre are unpivoted into (facet, value) rows. Shuffling on artist, facet and
    value avoids skew from prolific artists and reduces the distinct counts to plain row counts.
    """
    artist_listings = explode_artists(listings)
    facets = ("track_id", "album_name", "track_genre")
    is_track, is_album, is_genre = (
        F.col("facet") == index for index in range(len(facets))
    )

    def get_top_value(condition: Column, score_col: str) -> Column:
        sort_key = F.struct(-F.col(score_col).cast("bigint"), "value")
        return F.min(F.when(condition & F.isnotnull(score_col), sort_key)).value

    facet_values = F.posexplode(F.array(*facets)).alias("facet", "value")
    facet_stats = (
        artist_listings.select("artist", "popularity", facet_values)
        .filter(F.isnotnull("value"))
        .groupBy("artist", "facet", "value")
        .agg(F.count("*").alias("listings"), F.max("popularity").alias("peak"))
        .groupBy("artist")
        .agg(
            F.count_if(is_track).alias("track_count"),
            F.count_if(is_album).alias("album_count"),
            F.count_if(is_genre).alias("genre_count"),
            get_top_value(is_genre, "listings").alias("top_genre"),
            get_top_value(is_track, "peak").alias("top_track_id"),
        )
    )
    count_cols = ["track_count", "album_count", "genre_count"]
    return (
        artist_listings.groupBy("artist")
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("popularity").alias("avg_popularity"),
            F.stddev_samp("popularity").alias("stddev_popularity"),
        )
        .join(facet_stats, "artist", "left")
        .fillna(0, count_cols)
        .select(
            "artist",
            "listing_count",
            *count_cols,
            "avg_popularity",
            "stddev_popularity",
            "top_genre",
            "top_track_id",
        )
    )


def find_name_variants(listings: DataFrame) -> DataFrame:
    """Find artist spellings that share a ``name_key``, and the most frequent one for each key."""
    spellings = checkpoint(
        explode_artists(listings)
        .groupBy(F.col("artist").alias("spelling"))
        .agg(F.count("*").alias("listing_count"))
        .withColumn("name_key", name_key("spelling"))
    )
    most_frequent = F.min(F.struct(-F.col("listing_count"), "spelling")).spelling
    keys_with_variants = (
        spellings.filter(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(
            F.count("*").alias("spelling_count"),
            most_frequent.alias("preferred_spelling"),
        )
        .filter(F.col("spelling_count") > 1)
    )
    return join_lookup(spellings, keys_with_variants, ["name_key"], "inner").select(
        "spelling", "name_key", "listing_count", "spelling_count", "preferred_spelling"
    )


def aggregate_artist_pairs(listings: DataFrame) -> DataFrame:
    """Return the listing count, distinct track count and mean popularity per co-credited pair.

    Nearly every track has a single line-up, so tracks can be pre-aggregated by line-up. Only tracks
    with multiple line-ups keep their id, to avoid double counting for pairs those line-ups share.
    """
    credits = checkpoint(
        listings.filter(is_collaboration("artists"))
        .groupBy(lineup_key("artists").alias("lineup"), "track_id")
        .agg(*partial_aggregates("popularity"))
    )
    multi_lineup_tracks = (
        credits.filter(F.isnotnull("track_id"))
        .groupBy("track_id")
        .count()
        .filter(F.col("count") > 1)
        .select("track_id", F.col("track_id").alias("disputed_id"))
    )
    lineups = (
        join_lookup(credits, multi_lineup_tracks, ["track_id"])
        .groupBy("lineup", "disputed_id")
        .agg(
            *merge_partial_aggregates(),
            (F.count("track_id") - F.count("disputed_id")).alias("own_tracks"),
        )
        .withColumn("lineup", credited_artists("lineup"))
    )
    return (
        explode_pairs(
            lineups,
            "lineup",
            ("artist_a", "artist_b"),
            [*PARTIAL_AGG_COLUMNS, "own_tracks"],
        )
        .groupBy("artist_a", "artist_b")
        .agg(
            *merge_partial_aggregates(),
            (F.sum("own_tracks") + F.count_distinct("disputed_id")).alias(
                "track_count"
            ),
        )
        .select(
            "artist_a",
            "artist_b",
            F.col("row_count").alias("listing_count"),
            "track_count",
            mean_from_partial_aggregates().alias("avg_popularity"),
        )
    )
