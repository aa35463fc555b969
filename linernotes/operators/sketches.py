"""Approximate quartiles, distinct counts and frequent values from mergeable sketches.

Each task summarises its rows in a few kilobytes per group, so the shuffle does not grow with the
number of rows or of distinct values.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.numeric import finite
from linernotes.operators.reshape import as_text, melt, with_column_names
from linernotes.operators.skew import sketch_merge_salt

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A KLL sketch of this size has a rank error below 0.4% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 800

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def quantile_sketch(value: Column) -> Column:
    """Aggregate a double column into a KLL quantile sketch, ignoring nulls and NaN."""
    return F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)


def merge_quantile_sketches(sketch_col: str) -> Column:
    """Aggregate a column of ``quantile_sketch`` results into one merged sketch."""
    return F.kll_merge_agg_double(sketch_col, _QUANTILE_SKETCH_SIZE)


def sketch_quantile(sketch_col: str, probability: float) -> Column:
    """Return the approximate quantile at ``probability``, or null if the sketch is empty."""
    quantile = F.kll_sketch_get_quantile_double(sketch_col, F.lit(probability))
    return F.when(F.kll_sketch_get_n_double(sketch_col) > 0, quantile)


def distinct_sketch(value_col: str, count_null: bool) -> Column:
    """Aggregate a column into a HyperLogLog distinct-count sketch.

    Values are hashed first because the sketch would otherwise ignore nulls and empty strings.
    """
    hashed = F.xxhash64(value_col)
    return F.hll_sketch_agg(
        hashed if count_null else F.when(F.isnotnull(value_col), hashed),
        _DISTINCT_SKETCH_BITS,
    )


def _build_partial_summaries(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Compute a partial ``summary`` per key, merge salt and ``column_index``.

    Columns are aggregated in wide format and unpivoted afterwards, which keeps the number of
    groups per task low enough for the sketches to fit in memory.
    """
    return (
        df.select("*", sketch_merge_salt())
        .groupBy(*keys, "lane")
        .agg(F.array(*map(agg_fn, columns)).alias("summaries"))
        .select(*keys, F.posexplode("summaries").alias("column_index", "summary"))
    )


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    value: Callable[[str], Column] = finite,
) -> DataFrame:
    """Estimate quartiles and ``iqr`` per key and column, with an exact ``value_count``.

    The quartiles have a rank error within 1%.
    """
    quartiles = (
        _build_partial_summaries(
            df, columns, keys, lambda name: quantile_sketch(value(name))
        )
        .groupBy(*keys, "column_index")
        .agg(merge_quantile_sketches("summary").alias("sketch"))
        .select(
            *keys,
            "column_index",
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            *[
                sketch_quantile("sketch", probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
        )
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    )
    return with_column_names(quartiles, columns)


def approximate_distinct_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Estimate the distinct count per key and column, with exact row and null counts.

    Null counts as one distinct value.
    """

    def summarise_column(name: str) -> Column:
        return F.struct(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            distinct_sketch(name, count_null=True).alias("sketch"),
        )

    row_count = F.sum("summary.row_count")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("summary.sketch"))
    counts = (
        _build_partial_summaries(df, columns, keys, summarise_column)
        .groupBy(*keys, "column_index")
        .agg(
            row_count.alias("row_count"),
            F.sum("summary.null_count").alias("null_count"),
            F.least(estimate, row_count).alias("approx_distinct"),
        )
    )
    return with_column_names(counts, columns)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Find each column's frequent non-null values, with count error within ``tolerance`` * rows.

    Values with a relative frequency above twice ``tolerance`` are always reported, and those below
    ``tolerance`` never are. The sketch's error is at most 3.5 * rows / tracked items, so it is
    sized for an error of half the tolerance, and the cutoff is midway between the two frequencies.
    """
    max_tracked = math.ceil(7 / tolerance)
    top_k = math.ceil(1 / tolerance) + 1
    frequent_values = (
        melt(df.select("*", sketch_merge_salt()), columns, ["lane"], as_text)
        .groupBy("column_index", "lane")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        .groupBy("column_index")
        .agg(
            F.sum("row_count").alias("total_rows"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})"
            ).alias("top"),
        )
        .select(
            "column_index", F.inline("top").alias("value", "approx_count"), "total_rows"
        )
        .filter(F.isnotnull("value"))
        .filter(F.col("approx_count") >= 1.5 * tolerance * F.col("total_rows"))
    )
    return with_column_names(frequent_values, columns)
