"""Compact daily summaries of the update feed that can be rolled up into longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.sketches import (
    distinct_sketch,
    merge_quantile_sketches,
    quantile_sketch,
    sketch_quantile,
)
from linernotes.operators.skew import join_lookup


def deduplicate_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``update_id`` and ``columns``, dropping deletes and redelivered duplicates."""
    return updates.filter("NOT removed").select("update_id", *columns).distinct()


def build_daily_summaries(
    updates: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build one row (under 100 kB) per ``fetch_day`` with a count and three mergeable sketches.

    Each summary also records the ``first`` and ``last`` message it covers, in publication order.
    If ``existing_df`` is given, messages within that range are treated as already counted, the
    rest are merged into their day's summary, and only changed days are returned.
    """
    sketch_cols = ("track_id", "album_name", "duration_ms")
    fetches = (
        deduplicate_updates(updates, ["published_at", "fetched_at", *sketch_cols])
        .filter(F.isnotnull("fetched_at"))
        .selectExpr(
            "date(fetched_at) fetch_day",
            "(published_at, update_id) message",
            *sketch_cols,
        )
    )
    if existing_df is None:
        return _summarise_by_day(fetches)
    joined_df = join_lookup(
        fetches, existing_df.select("fetch_day", "first", "last"), ["fetch_day"]
    )
    new_summaries = _summarise_by_day(
        joined_df.filter("first IS NULL OR message NOT BETWEEN first AND last")
    )
    return (
        existing_df.unionByName(
            new_summaries.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("fetch_day")
        .agg(
            F.sum("update_count").alias("update_count"),
            *[F.hll_union_agg(name).alias(name) for name in ("tracks", "albums")],
            merge_quantile_sketches("durations").alias("durations"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_or("is_new").alias("has_news"),
        )
        .filter("has_news")
        .drop("has_news")
    )


def _summarise_by_day(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("fetch_day").agg(
        F.count("*").alias("update_count"),
        distinct_sketch("track_id", count_null=False).alias("tracks"),
        distinct_sketch("album_name", count_null=False).alias("albums"),
        quantile_sketch(F.col("duration_ms").cast("double")).alias("durations"),
        F.min("message").alias("first"),
        F.max("message").alias("last"),
    )


def build_weekly_profile(summaries: DataFrame) -> DataFrame:
    """Roll up ``build_daily_summaries`` output into weeks starting on Monday."""
    return (
        summaries.groupBy(F.trunc("fetch_day", "week").alias("week_start"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.sum("update_count").alias("update_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("approx_tracks"),
            F.hll_sketch_estimate(F.hll_union_agg("albums")).alias("approx_albums"),
            merge_quantile_sketches("durations").alias("durations"),
        )
        .withColumn("median_duration_ms", sketch_quantile("durations", 0.5).cast("int"))
        .drop("durations")
    )
