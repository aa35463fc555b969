"""Jobs that merge the update feed into the catalogue and analyse its changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators import changes, distributions, monitoring, summaries
from linernotes.operators.differences import compare_rows
from linernotes.schemas import LISTING_COLUMNS, LISTING_KEY, NUMERIC_COLUMNS
from linernotes.sources.catalogue import read_tracks, read_updates
from linernotes.sources.outputs import Table
from linernotes.sources.scratch import resolve_output_folder, stage


def merge_track_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the catalogue table, initialising it from the listings on the first run.

    A single commit appends the changed listings and leaves existing files in place. The merge is
    idempotent, and applying batches of the feed in any order gives the same listings.
    """
    table = _prepare_catalogue_table(spark, data_dir, output)
    return changes.get_current_listings(
        _apply_feed(table, read_updates(spark, data_dir))[1]
    )


def compare_catalogue_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the catalogue table and diff the old and new versions.

    Only the two stored versions are compared, so listings with no net change are omitted. Returns
    one row per added, dropped or changed listing, with its ``changed_columns``. Files shared by
    both versions are read once; if any file was rewritten, all listings are compared.
    """
    table = _prepare_catalogue_table(spark, data_dir, output)
    old_parts = table.parts
    versions = _apply_feed(table, read_updates(spark, data_dir))
    if (appended_rows := table.added_to(old_parts)) is not None:
        versions = changes.filter_affected_listings(*versions, appended_rows)
    old, new = (
        changes.get_current_listings(version).select(*LISTING_COLUMNS)
        for version in versions
    )
    return (
        compare_rows(old, new, LISTING_KEY)
        .filter("change_kind != 'same'")
        .selectExpr(
            "* EXCEPT (old, new)",
            "old.popularity old_popularity",
            "new.popularity new_popularity",
        )
    )


def _prepare_catalogue_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> Table:
    table = Table(spark, resolve_output_folder(spark, output, "catalogue"))
    if not table.exists:
        table.replace(changes.build_initial_catalogue(read_tracks(spark, data_dir)))
    return table


def _apply_feed(table: Table, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a feed and return the catalogue snapshots from before and after the upsert."""
    before = (
        changes.newest_versions(table.read()) if len(table.parts) > 1 else table.read()
    )
    table.upsert(
        changes.get_unapplied_updates(before, updates), changes.newest_versions
    )
    return before, changes.newest_versions(table.read())


def popularity_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each listing's popularity history as validity intervals (SCD Type 2).

    Supports point-in-time lookups. Returns one row per run of consecutive equal values, from
    ``valid_from`` up to ``valid_to``, which is null for the current interval. A withdrawal leaves
    a gap in the history.
    """
    table = Table(spark, resolve_output_folder(spark, output, "history"))
    return table.replace(
        changes.build_value_history(read_updates(spark, data_dir))
    ).read()


def refresh_genre_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date | str] | None = None,
) -> DataFrame:
    """Refresh the table of listing count and mean popularity per genre, partitioned by report day.

    Each partition is an end-of-day snapshot, so a late update counts from its publication date.
    Only the partitions for ``days`` are overwritten; the default is every publication date.
    """
    updates = read_updates(spark, data_dir)
    if days is None:
        days = changes.get_publication_dates(updates)
    else:
        days = [date.fromisoformat(str(day)) for day in days]
    stats = changes.compute_daily_genre_stats(
        read_tracks(spark, data_dir), updates, days
    )
    table = Table(spark, resolve_output_folder(spark, output, "genre-stats"))
    return table.replace_partitions(
        stats.repartition("report_day"), "report_day", days
    ).read()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the catalogue and the feed for each numeric column.

    A large ``ks_distance`` suggests that the source has changed or that models need retraining.
    Returns one row per column; messages are deduplicated first.
    """
    feed = stage(
        summaries.deduplicate_updates(read_updates(spark, data_dir), NUMERIC_COLUMNS)
    )
    return distributions.compare_distributions(
        read_tracks(spark, data_dir), feed, NUMERIC_COLUMNS
    )


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and invalid messages per day, and measure message latency.

    Check this before relying on metrics derived from the feed. Returns one row per publication day.
    """
    return monitoring.compute_daily_health(read_updates(spark, data_dir))


def biggest_risers_by_genre(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` listings in each genre by popularity gain over the feed.

    Returns one row per genre and ``rise_rank``, comparing a listing's first and last rated fetch.
    Listings whose final state is withdrawn are excluded.
    """
    return monitoring.find_top_popularity_gains(read_updates(spark, data_dir), k)


def approx_weekly_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store compact daily summaries of the feed and roll them up into weekly profiles.

    Returns one row per week (starting Monday), with the exact update count and estimates of
    distinct tracks, distinct albums and median duration. Old messages need not be retained: rerun
    with the same ``output`` on the next batch, which may overlap the last. Late messages are merged
    into their day's summary, those already counted are skipped, and other partitions are untouched.
    """
    table = Table(spark, resolve_output_folder(spark, output, "daily-summaries"))
    existing_summaries = table.read() if table.exists else None
    updated_summaries = summaries.build_daily_summaries(
        read_updates(spark, data_dir), existing_summaries
    )
    return summaries.build_weekly_profile(
        table.replace_partitions(updated_summaries, "fetch_day").read()
    )
