"""Streaming jobs over the update feed. Late messages are kept and duplicates are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linernotes.operators import breakthroughs, flags
from linernotes.operators.changes import is_late, filter_valid_updates, recency_sort_key
from linernotes.operators.reshape import last_per_key
from linernotes.operators.skew import Lookup
from linernotes.schemas import LISTING_KEY
from linernotes.sources.catalogue import read_tracks
from linernotes.sources.outputs import Table
from linernotes.sources.scratch import checkpoint, resolve_output_folder
from linernotes.streaming.delivery import (
    idempotent_batch_writer,
    run_available_now,
    deduplicate_messages,
    get_result_table,
)
from linernotes.streaming.replacements import build_changelog
from linernotes.streaming.replay import replay_updates

_LATEST_STATE_COLUMNS = (
    "update_id",
    "fetched_at",
    "removed",
    "track_name",
    "popularity",
)


def _merge_listing_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per listing. The merge is idempotent and order-independent."""
    return (
        states.groupBy(*LISTING_KEY)
        .agg(
            F.max_by(F.struct(*_LATEST_STATE_COLUMNS), recency_sort_key()).alias(
                "newest"
            ),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("peak_popularity").alias("peak_popularity"),
        )
        .select(*LISTING_KEY, "newest.*", "first_fetched_at", "peak_popularity")
    )


def latest_listings_writer(updates: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer that upserts each listing's latest state; see ``read_latest_listings``.

    The merge is idempotent and order-independent, so the output table is the only state needed.
    """
    states = filter_valid_updates(updates).selectExpr(
        *LISTING_KEY,
        *_LATEST_STATE_COLUMNS,
        "fetched_at AS first_fetched_at",
        "if(removed, null, popularity) AS peak_popularity",
    )

    def upsert_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            _merge_listing_states(batch_df), _merge_listing_states, batch_id=batch_id
        )

    return idempotent_batch_writer(states, output, upsert_batch)


def read_latest_listings(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest state of every listing seen so far, including removed listings."""
    return _merge_listing_states(get_result_table(spark, output).read())


def stream_latest_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each listing's latest state, first fetch time and peak popularity from the feed.

    Returns one row per listing ever seen. Deleted listings are kept as tombstones, marked
    ``removed``, so that an older, late-arriving update cannot restore them.
    """
    output = resolve_output_folder(spark, output, "latest-listings")
    updates = replay_updates(spark, data_dir, ["track_name", "popularity"], output)
    run_available_now(latest_listings_writer(updates, output))
    return read_latest_listings(spark, output)


def _get_latest_daily_rows(days: DataFrame) -> DataFrame:
    """Return the latest row per day and genre, using ``update_count`` as it only ever increases."""
    return last_per_key(days, ["fetch_day", "track_genre"], "update_count")


def daily_popularity_writer(updates: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer for popularity per genre and fetch date; see ``read_daily_popularity``.

    Each batch writes only the rows it changes, including past days corrected by late updates.
    """
    fetches = (
        updates.filter("NOT removed")
        .dropna(subset=["fetched_at", "track_genre"])
        .select(
            "update_id",
            "track_genre",
            "popularity",
            F.col("fetched_at").cast("date").alias("fetch_day"),
            is_late().alias("is_late"),
        )
    )
    daily_stats = (
        deduplicate_messages(fetches, "update_id")
        .groupBy("fetch_day", "track_genre")
        .agg(
            F.count("*").alias("update_count"),
            F.count_if("is_late").alias("late_count"),
            F.avg("popularity").alias("avg_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
    )

    def upsert_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, _get_latest_daily_rows, batch_id=batch_id)

    return idempotent_batch_writer(daily_stats, output, upsert_batch).outputMode(
        "update"
    )


def read_daily_popularity(spark: SparkSession, output: str) -> DataFrame:
    """Return the current popularity statistics for each genre and day."""
    return _get_latest_daily_rows(get_result_table(spark, output).read())


def stream_daily_genre_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily popularity and late update counts for each genre.

    Returns one row per genre and fetch date. A late update is applied to its fetch date, however
    old, and duplicates are counted once.
    """
    output = resolve_output_folder(spark, output, "daily-popularity")
    updates = replay_updates(spark, data_dir, ["popularity"], output)
    run_available_now(daily_popularity_writer(updates, output))
    return read_daily_popularity(spark, output)


def breakthrough_alerts_writer(
    updates: DataFrame,
    listings: DataFrame,
    output: str,
    rule: breakthroughs.HitRule = breakthroughs.DEFAULT_RULE,
) -> DataStreamWriter:
    """Return a writer that appends one alert per update showing a hit on a low-popularity album.

    The album and known-hit lookups are built from ``listings`` once rather than for every batch.
    """
    albums = Lookup(
        breakthroughs.find_low_popularity_albums(listings, rule).drop("has_hit"),
        ["album_name"],
    )
    known_hits = Lookup(
        listings.filter(rule.is_popular)
        .selectExpr("track_id", "true AS known")
        .distinct(),
        ["track_id"],
    )
    alert_columns = ("update_id", "fetched_at", "track_id", "album_name", "popularity")
    hits = updates.filter(~F.col("removed") & F.isnotnull("track_id") & rule.is_popular)

    def append_alerts(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        matched_hits = albums.narrowed_to(batch_df).attach_to(batch_df, "inner")
        enriched_hits = known_hits.narrowed_to(batch_df).attach_to(matched_hits)
        alerts = enriched_hits.select(
            *alert_columns,
            "avg_album_popularity",
            F.isnull("known").alias("is_new_hit"),
        )
        table.append(alerts, batch_id=batch_id)

    return idempotent_batch_writer(
        deduplicate_messages(hits.select(*alert_columns), "update_id"),
        output,
        append_alerts,
    )


def stream_breakthrough_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert exactly once for each update that shows a hit on a low-popularity album.

    Returns one row per matching update. Album popularity comes from the static catalogue only, and
    ``is_new_hit`` marks tracks that were not already popular in it.
    """
    output = resolve_output_folder(spark, output, "alerts")
    updates = replay_updates(spark, data_dir, ["album_name", "popularity"], output)
    run_available_now(
        breakthrough_alerts_writer(updates, read_tracks(spark, data_dir), output)
    )
    return get_result_table(spark, output).read()


def explicit_effect_writer(updates: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer that refreshes per-genre explicit-content popularity statistics every batch.

    Only each listing's latest update counts. The statistics are derived from integer sums, from
    which superseded updates are retracted. Each batch scans the state table ``output/listings`` to
    find those updates and upserts only the listings that changed.
    """
    column_roles = {"group": "track_genre", "flag": "explicit", "metric": "popularity"}

    def update_stats(stats_table: Table, batch_df: DataFrame, batch_id: int) -> None:
        states = Table(batch_df.sparkSession, f"{output}/listings")
        if stats_table.exists and not states.exists:
            raise ValueError(
                f"{states.path} is missing; stream into a new output folder"
            )
        changelog = build_changelog(
            batch_df, ["removed", *column_roles.values()], states, batch_id
        )
        sums = flags.compute_signed_deltas(
            changelog.filter("NOT removed"), **column_roles
        )
        if stats_table.exists:
            sums = sums.unionByName(stats_table.read().select(*sums.columns))
        stats_table.replace(
            flags.compute_effect_from_sums(sums, **column_roles), batch_id=batch_id
        )

    return idempotent_batch_writer(updates, output, update_stats)


def read_explicit_effect(spark: SparkSession, output: str) -> DataFrame:
    """Return the current explicit-content counts, mean popularity and correlation per genre."""
    return (
        get_result_table(spark, output)
        .read()
        .drop("non_explicit_sum", "explicit_sum", "squares")
    )


def stream_explicit_effect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compare explicit and non-explicit listings as updates arrive.

    Returns one row per genre, based on each listing's latest state in the feed: the count and mean
    popularity of both groups, and the correlation between the explicit flag and popularity.
    """
    output = resolve_output_folder(spark, output, "explicit-effect")
    updates = replay_updates(spark, data_dir, ["explicit", "popularity"], output)
    run_available_now(explicit_effect_writer(updates, output))
    return read_explicit_effect(spark, output)
