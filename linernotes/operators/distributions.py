"""Exact order statistics without a global sort or a single-partition column.

The first pass counts values in fixed log-scale buckets and uses cumulative counts to identify the
few candidate buckets. The second pass counts the distinct values in those buckets only. The scale
bounds both passes regardless of row count: 32-bit values map to fewer than 40,000 buckets, and
each bucket spans about 1% of its values' magnitude.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.numeric import bin_index, finite
from linernotes.operators.reshape import melt, with_column_names, reindex_by_columns
from linernotes.operators.sketches import QUARTILES
from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import checkpoint, materialize_locally

_BUCKETS_PER_DOUBLING = 64

# Offset that makes the base-2 logarithm of every positive double greater than zero.
_EXPONENT_SHIFT = 1100


def _bucket() -> Column:
    """Map ``value`` to a non-decreasing bucket ID, including infinities; null for null and NaN."""
    shifted_log = (
        F.least(F.log2(F.abs("value")), F.lit(_EXPONENT_SHIFT)) + _EXPONENT_SHIFT
    )
    bucket = F.signum("value") * F.floor(shifted_log * _BUCKETS_PER_DOUBLING)
    return F.when(~F.isnan("value"), bucket).cast("int")


def _with_bucket(values: DataFrame) -> DataFrame:
    """Drop rows with a null ``value`` and add a ``bucket`` column."""
    return values.filter(F.isnotnull("value")).withColumn("bucket", _bucket())


def _accumulate_buckets(
    buckets: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add ``<count>_before`` (sum of lower buckets) and ``<count>_total`` per count column."""
    group_window = Window.partitionBy(*keys)
    exprs = {}
    for name in count_columns:
        exprs[f"{name}_before"] = F.sum(name).over(
            group_window.orderBy("bucket")
        ) - F.col(name)
        exprs[f"{name}_total"] = F.sum(name).over(group_window)
    return buckets.withColumns(exprs)


def _accumulate_values(
    values: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Count each distinct value in ``buckets``; add running ``<count>_upto`` and group totals."""
    bucket_columns = [
        f"{name}_{suffix}" for name in counts for suffix in ("before", "total")
    ]
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    return (
        join_lookup(
            values,
            buckets.select(*keys, "bucket", *bucket_columns),
            [*keys, "bucket"],
            "inner",
        )
        .groupBy(*keys, "bucket", "value", *bucket_columns)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumns(
            {
                f"{name}_upto": F.col(f"{name}_before")
                + F.sum(name).over(bucket_window)
                for name in counts
            }
        )
    )


def compute_exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute ``value_count`` and each named quantile for every key with a non-null ``value``.

    With ``interpolate``, quantiles are linearly interpolated between adjacent values. Otherwise
    each is the smallest value whose empirical CDF is at least the requested probability.
    """
    total = F.col("n_total")

    def position_expr(probability: float) -> Column:
        if interpolate:
            return probability * (total - 1)
        return F.greatest(F.ceil(probability * total), F.lit(1)) - 1

    positions = {
        name: position_expr(probability) for name, probability in probabilities.items()
    }
    start = F.col("n_before")
    end = F.col("n_before") + F.col("n")
    is_candidate = reduce(
        or_, [(pos > start - 1) & (pos < end) for pos in positions.values()]
    )

    values = _with_bucket(values)
    buckets = values.groupBy(*keys, "bucket").agg(F.count("*").alias("n"))
    candidate_buckets = _accumulate_buckets(buckets, keys, ["n"]).filter(is_candidate)

    def quantile_expr(pos: Column) -> Column:
        lower = F.min(F.when(F.col("n_upto") > F.floor(pos), F.col("value")))
        upper = F.min(F.when(F.col("n_upto") > F.ceil(pos), F.col("value")))
        return lower + (upper - lower) * (pos - F.floor(pos))

    return (
        _accumulate_values(values, candidate_buckets, keys, {"n": F.count("*")})
        .groupBy(*keys, "n_total")
        .agg(*[quantile_expr(pos).alias(name) for name, pos in positions.items()])
        .withColumnRenamed("n_total", "value_count")
    )


def compute_column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact, interpolated quartiles and ``iqr`` over each column's finite values."""
    quartiles = compute_exact_quantiles(
        melt(df, columns, value=finite), ["column_index"], QUARTILES
    )
    reindexed = reindex_by_columns(quartiles, columns, ["value_count"])
    return reindexed.withColumn("iqr", F.col("q3") - F.col("q1"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null and value counts, mean, stddev, range and quartiles per ``column_index``.

    Empty input returns no rows. Each quartile is the smallest value whose empirical CDF is at
    least its probability. NaN sorts as the largest value and propagates to the mean and stddev,
    but is excluded from quartiles. Moments are pooled from the buckets to avoid an extra pass.
    """
    values = melt(df, columns).withColumn("bucket", _bucket())
    n = F.col("n")
    column_window = Window.partitionBy("column_index")
    valid_count = F.when(F.isnotnull("bucket"), n)
    ranks = {
        name: F.ceil(probability * F.sum(valid_count).over(column_window))
        - (F.sum(valid_count).over(column_window.orderBy("bucket")) - valid_count)
        for name, probability in QUARTILES.items()
    }
    offset = F.try_divide("sum", n) - F.try_divide(
        *[F.sum(c).over(column_window) for c in ("sum", n)]
    )
    sum_of_squares = F.sum(n * (F.col("variance") + F.col("offset") ** 2))
    summary = materialize_locally(
        values.groupBy("column_index", "bucket")
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("n"),
            F.var_pop("value").alias("variance"),
            *[
                agg_func("value").alias(agg_func.__name__)
                for agg_func in (F.sum, F.min, F.max)
            ],
        )
        .withColumns({**ranks, "offset": offset})
        .groupBy("column_index")
        .agg(
            F.sum(F.col("rows") - n).alias("null_count"),
            F.sum(n).alias("value_count"),
            F.try_divide(F.sum("sum"), F.sum(n)).alias("mean"),
            F.when(F.sum(n) > 1, F.sqrt(sum_of_squares / (F.sum(n) - 1))).alias(
                "stddev"
            ),
            F.min("min").alias("min_value"),
            F.max("max").alias("max_value"),
            # Find the bucket containing each quartile and the quartile's rank within it.
            *[
                F.max(F.when(F.col(name).between(1, n), F.col(column))).alias(
                    f"{name}_{suffix}"
                )
                for name in QUARTILES
                for suffix, column in (("bucket", "bucket"), ("rank", name))
            ],
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy("column_index", "bucket").orderBy("value")
    )
    quartiles = (
        values.join(F.broadcast(summary), "column_index")
        .filter(F.col("bucket").isin([F.col(f"{name}_bucket") for name in QUARTILES]))
        .groupBy("column_index", "bucket", "value")
        .count()
        .withColumn("upto", running_count)
        .join(F.broadcast(summary), "column_index")
        .groupBy("column_index")
        .agg(
            *[
                F.expr(
                    f"min(if(bucket = {q}_bucket AND upto >= {q}_rank, value, null)) AS {q}"
                )
                for q in QUARTILES
            ]
        )
    )
    helper_columns = [
        f"{name}_{suffix}" for name in QUARTILES for suffix in ("bucket", "rank")
    ]
    return summary.drop(*helper_columns).join(
        F.broadcast(quartiles), "column_index", "left"
    )


def find_outliers(
    df: DataFrame,
    columns: Sequence[str],
    group: str,
    row_id: str,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` IQRs below their group's Q1 or above its Q3."""
    keys = [group, "column_index"]
    values = melt(df.filter(F.isnotnull(group)), columns, [row_id, group], finite)
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("value")
    fences = compute_exact_quantiles(
        values, keys, {"q1": 0.25, "q3": 0.75}, interpolate=False
    ).select(
        *keys,
        (q1 - iqr_multiplier * (q3 - q1)).alias("lower_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"),
    )
    side = F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )
    outliers = (
        join_lookup(values, fences, keys, "inner")
        .withColumn("side", side)
        .filter(F.isnotnull("side"))
        .select(
            row_id, "column_index", group, "value", "lower_fence", "upper_fence", "side"
        )
    )
    return with_column_names(outliers, columns)


def with_group_rank(df: DataFrame, group: str, metric: str) -> DataFrame:
    """Rank rows within their group, keeping only those with a non-null group and finite metric.

    Adds ``group_size``, ``group_rank`` (1 for the highest; ties share a rank) and ``percentile``
    (the fraction of rows at or below the value). Ranks are computed once per distinct value and
    joined back to avoid sorting the input rows.
    """
    rows = df.filter(F.isnotnull(group))
    value_counts = rows.groupBy(group, metric).agg(F.count("*").alias("rows"))
    values = checkpoint(_with_bucket(value_counts.withColumn("value", finite(metric))))
    buckets = values.groupBy(group, "bucket").agg(F.sum("rows").alias("n"))
    bucket_window = Window.partitionBy(group, "bucket").orderBy("value")
    running_count = F.col("n_before") + F.sum("rows").over(bucket_window)
    size = F.col("n_total")
    ranks = values.join(
        _accumulate_buckets(buckets, [group], ["n"]), [group, "bucket"]
    ).select(
        group,
        metric,
        size.alias("group_size"),
        (size - running_count + 1).alias("group_rank"),
        (running_count / size).alias("percentile"),
    )
    return join_lookup(rows, ranks, [group, metric], "inner")


def compare_distributions(
    base: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare finite values per column: each side's count and mean, and exact ``ks_distance``.

    The Kolmogorov-Smirnov distance is the maximum absolute difference between the empirical CDFs.
    Differences at bucket boundaries give a lower bound, so only buckets that could reach or
    exceed that bound need per-value counts.
    """
    sides = {"base": base, "feed": feed}
    values = _with_bucket(
        reduce(
            DataFrame.unionByName,
            [
                melt(df, columns, [F.lit(name).alias("side")], finite)
                for name, df in sides.items()
            ],
        )
    )
    side_values = {
        name: F.when(F.col("side") == name, F.col("value")) for name in sides
    }
    counts = {name: F.count(value) for name, value in side_values.items()}
    histogram = values.groupBy("column_index", "bucket").agg(
        *[count.alias(name) for name, count in counts.items()],
        *[F.sum(value).alias(f"{name}_sum") for name, value in side_values.items()],
    )
    buckets = checkpoint(_accumulate_buckets(histogram, ["column_index"], list(sides)))

    def cdf_expr(name: str, count: Column) -> Column:
        return F.try_divide(count, f"{name}_total")

    start = {name: cdf_expr(name, F.col(f"{name}_before")) for name in sides}
    end = {
        name: cdf_expr(name, F.col(f"{name}_before") + F.col(name)) for name in sides
    }
    lower_bound = F.max(F.abs(end["base"] - end["feed"])).over(
        Window.partitionBy("column_index")
    )
    upper_bound = F.greatest(end["base"] - start["feed"], end["feed"] - start["base"])
    candidate_buckets = buckets.withColumn("needed", upper_bound >= lower_bound).filter(
        "needed"
    )

    cdf_diff = F.abs(
        cdf_expr("base", F.col("base_upto")) - cdf_expr("feed", F.col("feed_upto"))
    )
    distances = (
        _accumulate_values(values, candidate_buckets, ["column_index"], counts)
        .groupBy("column_index")
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
    summary = (
        buckets.groupBy("column_index")
        .agg(
            *[F.sum(name).alias(f"{name}_count") for name in sides],
            *[
                F.try_divide(F.sum(f"{name}_sum"), F.sum(name)).alias(f"{name}_mean")
                for name in sides
            ],
        )
        .join(F.broadcast(distances), "column_index", "left")
    )
    return reindex_by_columns(summary, columns, ["base_count", "feed_count"])


def compute_histograms(
    df: DataFrame, bin_widths: Mapping[str, float], metric: str
) -> DataFrame:
    """Compute fixed-width histograms of several columns in one scan, with the metric mean per bin.

    Values that cannot be binned, such as null and NaN, are grouped under a null ``bin_index``.
    """
    bin_width = F.get(
        F.lit([float(width) for width in bin_widths.values()]), "column_index"
    )
    bins = (
        melt(df, list(bin_widths), [metric])
        .groupBy(
            "column_index", bin_index(F.col("value"), bin_width).alias("bin_index")
        )
        .agg(F.count("*").alias("row_count"), F.avg(metric).alias(f"avg_{metric}"))
    )
    return with_column_names(bins, list(bin_widths))
