"""Find artist credits with low popularity variance and relate that consistency to genre count."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A credit needs MIN_LISTINGS to be evaluated, and a stddev below MAX_DEVIATION to be consistent.
MIN_LISTINGS = 3
MAX_DEVIATION = 2.0


def compute_credit_dispersion(
    listings: DataFrame,
    min_listings: int = MIN_LISTINGS,
    max_deviation: float = MAX_DEVIATION,
) -> DataFrame:
    """Return popularity mean and stddev, genres and a consistency flag per full credit string.

    A popularity of 0 means "not rated" and is excluded. Variance is computed from exact integer
    sums, so rounding error never marks a credit exactly at the threshold as consistent.
    """
    genre_sums = (
        listings.filter(F.isnotnull("artists") & (F.col("popularity") > 0))
        .groupBy("artists", "track_genre")
        .agg(
            F.count("*").alias("n"),
            F.sum("popularity").alias("total"),
            F.expr("sum(cast(bigint(popularity) * popularity AS decimal(19)))").alias(
                "squares"
            ),
        )
    )
    n, total = (F.sum(name).cast("decimal(19)") for name in ("n", "total"))
    var_numerator = n * F.sum("squares") - total * total
    var_denominator = n * (n - 1)
    max_variance = Fraction(str(max_deviation)) ** 2
    is_consistent = (
        var_numerator * max_variance.denominator
        < var_denominator * max_variance.numerator
    )
    return (
        genre_sums.groupBy("artists")
        .agg(
            (F.sum("total") / F.sum("n")).alias("avg_popularity"),
            F.sqrt(F.try_divide(var_numerator.cast("double"), var_denominator)).alias(
                "stddev_popularity"
            ),
            F.sum("n").alias("song_count"),
            F.sort_array(F.collect_list("track_genre")).alias("genres"),
            F.count("track_genre").cast("int").alias("num_genres"),
            is_consistent.alias("is_consistent"),
        )
        .filter(F.col("song_count") >= min_listings)
    )


def filter_consistent_credits(credit_stats: DataFrame) -> DataFrame:
    """Return consistent ``compute_credit_dispersion`` rows, by lowest stddev then highest mean."""
    return (
        credit_stats.filter("is_consistent")
        .drop("is_consistent")
        .orderBy("stddev_popularity", F.desc("avg_popularity"), "artists")
    )


def summarise_consistency_by_genre_count(credit_stats: DataFrame) -> DataFrame:
    """Summarise the share of consistent ``compute_credit_dispersion`` rows by genre count."""
    consistent_count = F.count_if("is_consistent")
    return credit_stats.groupBy("num_genres").agg(
        F.count("*").alias("credit_count"),
        consistent_count.alias("consistent_count"),
        (consistent_count / F.count("*")).alias("consistent_share"),
        F.avg("stddev_popularity").alias("avg_stddev"),
        F.avg("song_count").alias("avg_song_count"),
    )
