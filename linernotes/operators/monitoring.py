"""Update feed monitoring: delivery health metrics and trending listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.changes import (
    is_late,
    is_valid_update,
    filter_valid_updates,
    recency_sort_key,
)
from linernotes.schemas import LISTING_KEY

# A popularity of 0 means "not rated"; any other value outside this range is invalid.
_RATED_POPULARITY_RANGE = (1, 100)


def compute_daily_health(updates: DataFrame) -> DataFrame:
    """Compute message, redelivery, removal, invalid and late counts and delays per ``publish_day``.

    Duplicate deliveries count only towards ``redelivery_count``. Delays are in whole seconds.
    """
    messages = updates.groupBy(
        "update_id",
        "removed",
        F.col("published_at").cast("date").alias("publish_day"),
        is_valid_update().alias("is_placeable"),
        is_late().alias("is_late"),
        (F.col("published_at") - F.col("fetched_at")).cast("bigint").alias("delay"),
    ).agg(F.count("*").alias("deliveries"))
    return messages.groupBy("publish_day").agg(
        F.count("*").alias("message_count"),
        F.sum(F.col("deliveries") - 1).alias("redelivery_count"),
        F.count_if("removed").alias("removal_count"),
        F.count_if(~F.col("is_placeable")).alias("unusable_count"),
        F.count_if("is_late").alias("late_count"),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def find_top_popularity_gains(updates: DataFrame, k: int = 10) -> DataFrame:
    """Return each genre's top ``k`` listings by popularity gain from first to last rated fetch.

    Excludes listings with no gain or whose latest update is a removal. Ties are broken by
    ascending ``track_id``.
    """
    is_rated = ~F.col("removed") & F.col("popularity").between(*_RATED_POPULARITY_RANGE)
    rated_update = F.when(is_rated, F.struct("fetched_at", "update_id", "popularity"))
    gain_window = Window.partitionBy("track_genre").orderBy(
        F.desc("popularity_gain"), "track_id"
    )
    return (
        filter_valid_updates(updates)
        .groupBy(*LISTING_KEY)
        .agg(
            F.min(rated_update).alias("first"),
            F.max(rated_update).alias("last"),
            F.max_by("removed", recency_sort_key()).alias("withdrawn"),
        )
        .withColumn(
            "popularity_gain", F.col("last.popularity") - F.col("first.popularity")
        )
        .filter(~F.col("withdrawn") & (F.col("popularity_gain") > 0))
        .select(
            "track_genre",
            F.row_number().over(gain_window).alias("rise_rank"),
            "track_id",
            F.col("first.fetched_at").alias("first_fetched_at"),
            F.col("last.fetched_at").alias("last_fetched_at"),
            F.col("last.popularity").alias("popularity"),
            "popularity_gain",
        )
        .filter(F.col("rise_rank") <= k)
    )
