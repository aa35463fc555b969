"""Track deduplication, conflict detection across listings, and re-release grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from linernotes.functions.aggregates import has_multiple_values
from linernotes.functions.credits import base_title, lineup_key
from linernotes.operators.reshape import (
    as_double,
    as_text,
    first_per_key,
    melt,
    with_column_names,
)
from linernotes.operators.skew import join_lookup
from linernotes.schemas import LISTING_COLUMNS, LISTING_KEY
from linernotes.sources.scratch import checkpoint, stage

TRACK_COLUMNS = (
    "artists",
    "album_name",
    "track_name",
    "popularity",
    "duration_ms",
    "explicit",
)
COMPARED_COLUMNS = tuple(name for name in LISTING_COLUMNS if name not in LISTING_KEY)


def deduplicate_tracks(
    listings: DataFrame, columns: Sequence[str] = TRACK_COLUMNS
) -> DataFrame:
    """Return one row per track with its first listing's values, listing count and genres."""
    return (
        listings.filter(F.isnotnull("track_id"))
        .groupBy("track_id")
        .agg(
            F.min_by(F.struct("number", *columns), "number").alias("first"),
            F.count("*").alias("listing_count"),
            F.sort_array(F.collect_set("track_genre")).alias("genres"),
        )
        .select("track_id", "first.*", "listing_count", "genres")
    )


def find_conflicts(
    df: DataFrame, key: str = "track_id", columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return each (key, column) pair that has more than one distinct non-null value.

    The first pass shuffles only a 64-bit hash of each row. Only keys with differing hashes are
    then compared column by column.
    """
    rows = df.filter(F.isnotnull(key))
    # xxhash64 skips nulls, so hash the null flags too to detect values shifted between columns.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    candidates = (
        rows.groupBy(key)
        .agg(has_multiple_values(row_hash).alias("differs"))
        .filter("differs")
        .select(key)
    )

    def normalize_value(name: str) -> Column:
        if isinstance(df.schema[name].dataType, FractionalType):
            # Adding zero normalizes -0.0 to 0.0.
            return (as_double(name) + 0.0).cast("string")
        return as_text(name)

    listing_count = F.col("count")
    conflicts = (
        melt(
            join_lookup(rows, candidates, [key], "semi"),
            columns,
            [key],
            normalize_value,
        )
        .groupBy(key, "column_index", "value")
        .count()
        .groupBy(key, "column_index")
        .agg(
            F.count("value").alias("value_count"),
            F.sum(F.when(F.isnull("value"), listing_count).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(listing_count).alias("listing_count"),
        )
        .filter(F.col("value_count") > 1)
    )
    return with_column_names(conflicts, columns)


def _find_rerelease_candidates(listings: DataFrame) -> DataFrame:
    """Return tracks that may share their ``lineup`` and base ``title`` with another track.

    Most tracks are unique; counting by 64-bit hash filters them out without shuffling their text.
    """
    required_columns = ["artists", "track_name", "duration_ms"]
    first_listings = first_per_key(
        listings.filter(F.isnotnull("track_id")).select(
            "track_id", "number", "popularity", *required_columns
        ),
        ["track_id"],
    )
    tracks = stage(
        first_listings.dropna(subset=required_columns)
        .withColumns(
            {"lineup": lineup_key("artists"), "title": base_title("track_name")}
        )
        .withColumn("digest", F.xxhash64("lineup", "title"))
        .drop("number", "artists", "track_name")
    )
    duplicate_hashes = (
        tracks.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    return join_lookup(tracks, duplicate_hashes, ["digest"], "semi")


def group_rereleases(listings: DataFrame, tolerance_ms: int = 2000) -> DataFrame:
    """Group tracks by lineup and base title, splitting at duration gaps over ``tolerance_ms``.

    Uses gaps-and-islands to avoid pairwise comparison. Durations are bucketed into slots narrow
    enough that all tracks in a slot match, and consecutive slots merge when their gap is within
    tolerance. The window processes one row per slot, regardless of the number of duplicates.
    """
    tracks = checkpoint(
        _find_rerelease_candidates(listings).withColumn(
            "slot", F.floor(F.col("duration_ms") / (tolerance_ms + 1))
        )
    )
    duration_window = Window.partitionBy("lineup", "title").orderBy("slot")
    gap_ms = F.col("shortest").cast("bigint") - F.lag("longest").over(duration_window)
    group_window = Window.partitionBy("lineup", "title", "chain")
    slot_keys = ["lineup", "title", "slot"]
    groups = (
        tracks.groupBy(*slot_keys)
        .agg(
            F.min("duration_ms").alias("shortest"),
            F.max("duration_ms").alias("longest"),
            F.min("track_id").alias("first_id"),
            F.count("*").alias("tracks"),
            F.max("popularity").alias("peak"),
        )
        .withColumn("breaks", gap_ms > tolerance_ms)
        .withColumn("chain", F.count_if("breaks").over(duration_window))
        .select(
            *slot_keys,
            F.min("first_id").over(group_window).alias("group_id"),
            F.sum("tracks").over(group_window).alias("group_size"),
            F.max("peak").over(group_window).alias("best_popularity"),
        )
        .filter(F.col("group_size") > 1)
    )
    return join_lookup(tracks, groups, slot_keys, "inner").select(
        "track_id", "group_id", "group_size", "best_popularity"
    )
