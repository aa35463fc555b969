"""Data profiling jobs: column profiles, distributions and approximate statistics."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators import distributions, moments, profiles, sketches
from linernotes.schemas import (
    BOOLEAN_COLUMNS,
    LISTING_COLUMNS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
)
from linernotes.sources.catalogue import read_tracks
from linernotes.sources.results import ResultFolder
from linernotes.sources.scratch import materialize_locally, resolve_output_folder

# Histogram bin widths, in each column's unit. Scores in [0, 1] use the default of 0.1.
BIN_WIDTHS = dict.fromkeys(NUMERIC_COLUMNS, 0.1) | {
    "popularity": 10,
    "duration_ms": 60_000,
    "key": 1,
    "loudness": 5,
    "mode": 1,
    "tempo": 10,
    "time_signature": 1,
}


def profile_all_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    string: Sequence[str] = STRING_COLUMNS,
    boolean: Sequence[str] = BOOLEAN_COLUMNS,
) -> DataFrame:
    """Profile every column according to its type, and write one JSON document per column.

    A starting point for exploring a new catalogue. Returns one row per column: moments, range and
    quartiles for numeric columns, distinct count and most frequent values for the rest. The three
    lists select the columns, and each profile is written to ``<output>/<column>.json``.
    """
    listings = read_tracks(spark, data_dir)
    profile = materialize_locally(
        profiles.profile_columns(listings, numeric, string, boolean)
    )
    folder = ResultFolder(spark, resolve_output_folder(spark, output, "profiles"))
    documents = profiles.profile_to_documents(profile)
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                folder.write_document,
                map("{}.json".format, documents),
                documents.values(),
            )
        )
    return profile


def profile_numeric_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save numeric column profiles: null count, mean, spread, range and quartiles.

    Returns one row per column. Quartiles are deterministic and are actual values from the column.
    Any NaN propagates to the mean so that it is not overlooked.
    """
    return profile_all_columns(spark, data_dir, output, string=(), boolean=()).drop(
        "kind"
    )


def profile_string_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save string column profiles: null count, distinct count and top five values.

    Shows which values dominate and whether an id is unique. Returns one row per column and frequent
    value, counting null as a value.
    """
    profile = profile_all_columns(spark, data_dir, output, numeric=(), boolean=())
    return profiles.explode_top_values(profile)


def profile_boolean_column(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save the explicit flag's profile: null count and value frequencies.

    Returns one row per observed value (false, true or null), in descending order of frequency.
    """
    profile = profile_all_columns(spark, data_dir, output, numeric=(), string=())
    frequencies = profiles.explode_top_values(profile).drop("distinct_count")
    return frequencies.withColumn("value", F.col("value").cast("boolean"))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are missing together, to distinguish source failures from random gaps.

    Returns one row per combination of null or NaN columns, with its listing count and the first
    matching listing.
    """
    patterns = profiles.find_missing_patterns(
        read_tracks(spark, data_dir), LISTING_COLUMNS, "number"
    )
    return patterns.withColumnRenamed("row_count", "listing_count")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fixed-width histogram of every numeric column, with mean popularity per bin.

    Reveals spikes and multiple modes that moments hide. Returns one row per column and non-empty
    bin. ``bin_index`` is the value divided by its ``BIN_WIDTHS`` entry, truncated toward zero, or
    null for values that cannot be binned.
    """
    bins = distributions.compute_histograms(
        read_tracks(spark, data_dir), BIN_WIDTHS, "popularity"
    )
    return bins.withColumnRenamed("row_count", "listing_count")


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, deterministic quartiles of every numeric column.

    Use these instead of a profile's approximations when publishing figures or comparing runs.
    Returns one row per column, interpolating between its finite values.
    """
    return distributions.compute_column_quartiles(
        read_tracks(spark, data_dir), NUMERIC_COLUMNS
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric columns and the explicit flag.

    Helps identify redundant features before modelling. Returns one row per pair, using listings
    where both values are finite; the correlation is null unless both have non-zero variance.
    """
    columns = NUMERIC_COLUMNS + BOOLEAN_COLUMNS
    return moments.compute_correlation_matrix(read_tracks(spark, data_dir), columns)


def approx_distinct_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tracks, artist credits, albums and titles per genre.

    Exact counts would shuffle every distinct string; this shuffles only sketches, with about 1%
    error. Returns one row per genre and column, counting null as a value.
    """
    columns = ("track_id", "artists", "album_name", "track_name")
    tracks = read_tracks(spark, data_dir)
    counts = sketches.approximate_distinct_counts(tracks, columns, ["track_genre"])
    return counts.withColumnRenamed("row_count", "listing_count")


def approx_quartiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric column per genre, within 1% rank error.

    Returns one row per genre and column, computed over finite values in a single scan. Suitable
    for per-genre box plots.
    """
    tracks = read_tracks(spark, data_dir)
    return sketches.approximate_quartiles(tracks, NUMERIC_COLUMNS, ["track_genre"])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent values of each string column without building a full frequency table.

    Useful for detecting hot keys. Returns one row per column and value, including every value that
    occurs in more than 0.2% of listings and none that occurs in fewer than 0.1%.
    """
    return sketches.find_frequent_values(read_tracks(spark, data_dir), STRING_COLUMNS)
