"""Compare lineups (order-independent artist credits) with their members' solo baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import (
    mean_from_partial_aggregates,
    partial_aggregates,
)
from linernotes.functions.credits import (
    SEPARATOR,
    is_collaboration,
    lineup_key,
    split_credit,
)
from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import checkpoint


def map_credits_to_lineups(
    df: DataFrame, credit: str = "artists", separator: str = SEPARATOR
) -> DataFrame:
    """Map each distinct credit to its lineup and count that lineup's distinct artist orderings."""
    credits = checkpoint(
        df.filter(F.isnotnull(credit))
        .groupBy(credit)
        .agg(F.count("*").alias("listing_count"))
        .withColumn("lineup_key", lineup_key(credit, separator))
    )
    ordering_counts = (
        credits.filter(is_collaboration(credit, separator))
        .groupBy("lineup_key")
        .agg(F.count("*").alias("order_count"))
        .filter(F.col("order_count") > 1)
    )
    return join_lookup(credits, ordering_counts, ["lineup_key"]).select(
        credit,
        "lineup_key",
        F.size(split_credit(credit, separator)).alias("member_count"),
        "listing_count",
        F.coalesce("order_count", F.lit(1)).alias("order_count"),
    )


def compute_lineup_totals(
    df: DataFrame,
    credit: str = "artists",
    metric: str = "popularity",
    separator: str = SEPARATOR,
) -> DataFrame:
    """Compute the metric's ``partial_aggregates`` per ``lineup_key``, including solo lineups."""
    return (
        df.filter(F.isnotnull(credit))
        .groupBy(
            lineup_key(credit, separator).alias("lineup_key"),
            is_collaboration(credit, separator).alias("is_collaboration"),
        )
        .agg(*partial_aggregates(metric))
    )


def compute_solo_baselines(lineups: DataFrame) -> DataFrame:
    """Derive each artist's solo listing counts and mean from ``compute_lineup_totals`` output."""
    return lineups.filter("NOT is_collaboration").select(
        F.col("lineup_key").alias("artist"),
        F.col("row_count").alias("solo_count"),
        F.col("value_count").alias("rated_count"),
        mean_from_partial_aggregates().alias("avg_solo_popularity"),
    )


def find_member_extremes(lineups: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Find the members with the lowest and highest solo mean in each collaboration.

    Expects ``compute_lineup_totals`` output. Members without a solo mean are ignored, and ties are
    broken by ascending name. Lineups are exploded after aggregation, so each is expanded only once.
    """
    lineups = checkpoint(lineups)
    solo_mean = F.col("avg_solo_popularity")
    baselines = (
        compute_solo_baselines(lineups)
        .filter(solo_mean.isNotNull())
        .select("artist", solo_mean)
    )
    lineup_members = lineups.filter("is_collaboration").select(
        "lineup_key",
        F.col("row_count").alias("listing_count"),
        mean_from_partial_aggregates().alias("avg_collab_popularity"),
        F.explode(F.array_distinct(split_credit("lineup_key", separator))).alias(
            "artist"
        ),
    )

    def first_member_by(sort_key: Column) -> Column:
        return F.min(
            F.when(solo_mean.isNotNull(), F.struct(sort_key, "artist", solo_mean))
        )

    return (
        join_lookup(lineup_members, baselines, ["artist"])
        .groupBy("lineup_key", "listing_count", "avg_collab_popularity")
        .agg(
            F.count(solo_mean).alias("rated_members"),
            first_member_by(solo_mean.alias("order")).alias("weakest"),
            first_member_by((-solo_mean).alias("order")).alias("strongest"),
        )
        .selectExpr(
            "* EXCEPT (weakest, strongest)",
            "weakest.artist AS weakest_member",
            "weakest.avg_solo_popularity AS weakest_solo_popularity",
            "strongest.artist AS strongest_member",
            "strongest.avg_solo_popularity AS strongest_solo_popularity",
        )
    )


def rank_collaborations(
    lineups: DataFrame, k: int = 10, separator: str = SEPARATOR
) -> DataFrame:
    """Compare the top ``k`` collaborations by listing count with their least popular member.

    Expects ``compute_lineup_totals`` output. Lineups with no solo means are dropped before ranking.
    """
    return (
        find_member_extremes(lineups, separator)
        .filter(F.col("rated_members") > 0)
        .selectExpr(
            "lineup_key AS artists",
            "weakest_member AS least_popular_artist",
            "listing_count",
            "avg_collab_popularity",
            "weakest_solo_popularity AS avg_solo_popularity",
            "avg_collab_popularity - weakest_solo_popularity AS popularity_diff",
        )
        .orderBy(F.desc("listing_count"), "artists")
        .limit(k)
    )
