"""Apply the update feed to the catalogue to derive current state, history and daily totals.

Updates to a listing are ordered by fetch time, then by id, and the latest wins. Results are
unaffected by out-of-order or duplicate delivery.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import (
    PARTIAL_AGG_COLUMNS,
    mean_from_partial_aggregates,
)
from linernotes.operators.reshape import first_per_key, last_per_key
from linernotes.operators.skew import Lookup, join_lookup, no_hot_keys
from linernotes.schemas import LISTING_COLUMNS, LISTING_KEY
from linernotes.sources.scratch import materialize_with_metrics

# An update counts as late when it is published more than this long after it was fetched.
LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"


def is_valid_update() -> Column:
    """Return whether an update has a non-null listing key and fetch timestamp."""
    return (
        F.isnotnull("track_id") & F.isnotnull("track_genre") & F.isnotnull("fetched_at")
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that can be applied to a listing."""
    return updates.filter(is_valid_update())


def recency_sort_key() -> Column:
    """Return a sort key that orders a listing's updates from oldest to latest."""
    return F.struct("fetched_at", "update_id")


def is_late() -> Column:
    """Return whether an update was published late, or null if ``fetched_at`` is null."""
    return F.col("published_at") > F.col("fetched_at") + F.expr(LATE_ARRIVAL_THRESHOLD)


def build_initial_catalogue(listings: DataFrame) -> DataFrame:
    """Return each listing's first row, in the schema used to append ``get_unapplied_updates``."""
    deduplicated = first_per_key(listings.dropna(subset=list(LISTING_KEY)), LISTING_KEY)
    return deduplicated.selectExpr(
        *LISTING_COLUMNS,
        "cast(null AS bigint) AS update_id",
        "cast(null AS timestamp_ntz) AS fetched_at",
        "false AS removed",
    )


def get_unapplied_updates(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each listing's latest update, unless the catalogue already has it or a newer one.

    Both sides of the join have one row per listing, so there are no hot keys.
    """
    latest_updates = last_per_key(
        filter_valid_updates(updates).select(*catalogue.columns),
        LISTING_KEY,
        recency_sort_key(),
    )
    applied = catalogue.filter(F.isnotnull("update_id")).select(
        *LISTING_KEY, recency_sort_key().alias("applied")
    )
    return (
        latest_updates.join(applied, list(LISTING_KEY), "left")
        .filter(F.isnull("applied") | (recency_sort_key() > F.col("applied")))
        .drop("applied")
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per listing from the initial catalogue and its appended updates.

    A deleted listing is kept as a tombstone marked ``removed``, so an older, late-arriving update
    cannot restore it. As long as updates are few, listings without updates are not shuffled.
    """
    updated = versions.filter(F.isnotnull("update_id"))
    updated_keys = updated.select(*LISTING_KEY)
    unchanged = join_lookup(
        versions.filter(F.isnull("update_id")), updated_keys, LISTING_KEY, "anti"
    )
    latest = unchanged.unionByName(
        last_per_key(updated, LISTING_KEY, recency_sort_key())
    )
    return latest.select(*versions.columns)


def filter_affected_listings(
    old: DataFrame, new: DataFrame, added: DataFrame
) -> list[DataFrame]:
    """Filter two versions of a stored catalogue to listings with rows ``added`` between them.

    Every other listing comes from the same stored rows in both, so it cannot differ.
    """
    affected_keys, metrics = materialize_with_metrics(
        lambda df: Lookup(df.select(*LISTING_KEY), LISTING_KEY),
        added,
        starting_rows=F.count_if(F.isnull("update_id")),
    )
    if metrics["starting_rows"] == 0:
        # Updates override initial rows, so the scan can skip the initial catalogue's files.
        new = new.filter(F.isnotnull("update_id"))
    return [
        affected_keys.attach_to(version, "semi", hot=no_hot_keys)
        for version in (old, new)
    ]


def get_current_listings(catalogue: DataFrame) -> DataFrame:
    """Return the active listings in a maintained catalogue, each with its ``last_update_id``."""
    return catalogue.filter("NOT removed").select(
        *LISTING_COLUMNS, F.col("update_id").alias("last_update_id")
    )


def _merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge open-ended periods with same-``state`` successors, ending each where the next starts."""
    time_window = Window.partitionBy(*keys).orderBy("valid_from")
    is_previous_open = F.lag("valid_to").over(time_window).isNull()
    is_same_state = F.lag("state").over(time_window).eqNullSafe(F.col("state"))
    period_end = F.coalesce("valid_to", F.lead("valid_from").over(time_window))
    return (
        periods.withColumns(
            {"opens": ~(is_previous_open & is_same_state), "ends": period_end}
        )
        .withColumn("run", F.count_if("opens").over(time_window))
        .groupBy(*keys, "run", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("ends", "valid_from").alias("valid_to"),
            F.sum("fetch_count").alias("fetch_count"),
        )
    )


def build_value_history(updates: DataFrame, column: str = "popularity") -> DataFrame:
    """Build an SCD Type 2 history of a column per listing; a deletion closes the current period.

    To avoid sorting all updates of a frequently fetched listing in one task, periods are first
    merged within each minute. Only a minute's first and last periods, which may cross its
    boundaries, are then merged across the whole listing.
    """
    fetches = (
        filter_valid_updates(updates)
        .groupBy(*LISTING_KEY, F.col("fetched_at").alias("valid_from"))
        .agg(
            F.struct(
                F.max_by("removed", "update_id").alias("removed"),
                F.max_by(F.when(~F.col("removed"), F.col(column)), "update_id").alias(
                    "value"
                ),
            ).alias("state")
        )
        .selectExpr(
            "*",
            "cast(null AS timestamp_ntz) AS valid_to",
            "1 AS fetch_count",
            # Avoid date functions: they use the session time zone, which may have DST gaps.
            "cast(valid_from - timestamp_ntz'1970-01-01' AS interval minute) AS minute",
        )
    )
    minute_periods = _merge_periods(fetches, [*LISTING_KEY, "minute"]).drop("minute")
    is_boundary = (F.col("run") == 1) | F.isnull("valid_to")
    periods = minute_periods.filter(~is_boundary).unionByName(
        _merge_periods(minute_periods.filter(is_boundary), LISTING_KEY)
    )
    return periods.filter("NOT state.removed").select(
        *LISTING_KEY,
        "valid_from",
        "valid_to",
        F.col("state.value").alias(column),
        "fetch_count",
    )


def get_publication_dates(updates: DataFrame) -> list[date]:
    """Return the feed's distinct publication dates, sorted. One row per day is safe to collect."""
    return sorted(
        day for (day,) in updates.selectExpr("date(published_at)").distinct().collect()
    )


def _build_daily_states(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each listing's popularity for each active date range, from ``since`` to ``until``."""
    key_cols = list(LISTING_KEY)
    day_window = Window.partitionBy(*key_cols).orderBy("since")
    dated_updates = filter_valid_updates(updates).withColumn(
        "since", F.col("published_at").cast("date")
    )
    updated_states = (
        dated_updates.groupBy(*key_cols, "since")
        .agg(
            F.max(F.struct(recency_sort_key(), "removed", "popularity")).alias("newest")
        )
        .withColumns(
            {
                "known": F.max("newest").over(day_window),
                "until": F.lead("since").over(day_window),
            }
        )
        .filter("NOT known.removed")
        .select("track_genre", "known.popularity", "since", "until")
    )
    initial_states = (
        listings.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min_by("popularity", "number").alias("popularity"))
        .join(
            dated_updates.groupBy(*key_cols).agg(F.min("since").alias("until")),
            key_cols,
            "left",
        )
        .selectExpr("track_genre", "popularity", "cast(null AS date) AS since", "until")
    )
    return initial_states.unionByName(updated_states)


def compute_daily_genre_stats(
    listings: DataFrame, updates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each genre's listing count and mean popularity at the end of each of ``days``.

    Uses a running sum of deltas instead of rebuilding the catalogue per day. Each listing state is
    added to its genre on the day it is published and subtracted on the day it is superseded.
    """
    sign, day = F.col("sign"), F.col("day")
    if days:
        cutoff = F.lit(max(days) + timedelta(days=1)).cast("timestamp_ntz")
        updates = updates.filter(F.col("published_at") < cutoff)
    deltas = (
        _build_daily_states(listings, updates)
        .selectExpr(
            "track_genre", "popularity", "stack(2, since, 1, until, -1) AS (day, sign)"
        )
        .filter((sign > 0) | day.isNotNull())
        .groupBy("track_genre", "day")
        .agg(
            F.sum(sign).alias("row_count"),
            F.sum(F.when(F.isnotnull("popularity"), sign)).alias("value_count"),
            F.sum(sign.cast("bigint") * F.col("popularity")).alias("value_sum"),
        )
    )
    day_window = Window.partitionBy("track_genre").orderBy(day.asc_nulls_first())
    running_totals = {
        name: F.sum(name).over(day_window) for name in PARTIAL_AGG_COLUMNS
    }
    report_days = F.filter(
        F.lit(sorted({report_day.isoformat() for report_day in days})).cast(
            "array<date>"
        ),
        lambda report_day: (day.isNull() | (report_day >= day))
        & (F.isnull("next_day") | (report_day < F.col("next_day"))),
    )
    return (
        deltas.withColumns({**running_totals, "next_day": F.lead(day).over(day_window)})
        .filter(F.col("row_count") > 0)
        .select(
            F.explode(report_days).alias("report_day"),
            "track_genre",
            F.col("row_count").alias("listing_count"),
            mean_from_partial_aggregates().alias("avg_popularity"),
        )
    )
