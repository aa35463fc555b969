"""Group-level means and rankings, and comparisons of individual rows against their group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import correlation, variance
from linernotes.functions.numeric import effect_label, finite
from linernotes.operators.reshape import (
    first_per_key,
    melt,
    with_column_names,
    with_row_number,
)
from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import checkpoint


def compute_group_means(
    df: DataFrame, group: str, metric: str, output_column: str
) -> DataFrame:
    """Compute the mean of ``metric`` per non-null group as ``output_column``."""
    return (
        df.filter(F.isnotnull(group))
        .groupBy(group)
        .agg(F.avg(metric).alias(output_column))
    )


def with_group_means(
    df: DataFrame, groups: Mapping[str, str], metric: str
) -> DataFrame:
    """Add each row's group means and its deviation from each mean.

    ``groups`` maps a label to a grouping column. The added columns are ``avg_<label>_<metric>``
    and ``<label>_diff``; both are null when the grouping column is null.
    """
    result = df
    for label, group in groups.items():
        mean_column = f"avg_{label}_{metric}"
        result = join_lookup(
            result, compute_group_means(df, group, metric, mean_column), [group]
        ).select(
            *result.columns,
            mean_column,
            (F.col(metric) - F.col(mean_column)).alias(f"{label}_diff"),
        )
    return result


def compute_group_mean_gaps(
    df: DataFrame, qualifies: Column, by: Column, group: str, metric: str
) -> DataFrame:
    """Compute the average deviation of qualifying rows from their group mean, per ``by`` value.

    Unlike a raw mean, ``avg_gap`` controls for which groups the rows belong to. Rows with a null
    group or metric are excluded.
    """
    deviation = F.col(metric) - F.col("group_mean")
    filtered = df.filter(qualifies & F.isnotnull(metric))
    return (
        join_lookup(
            filtered,
            compute_group_means(df, group, metric, "group_mean"),
            [group],
            "inner",
        )
        .groupBy(by)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(metric).alias(f"avg_{metric}"),
            F.avg(deviation).alias("avg_gap"),
            F.sqrt(variance(deviation) / F.count("*")).alias("standard_error"),
        )
    )


def rank_groups(df: DataFrame, group: str, metric: str) -> DataFrame:
    """Return each group's ``row_count``, mean and ``group_rank``, ranked by descending mean."""
    mean_column = f"avg_{metric}"
    means = df.groupBy(group).agg(
        F.count("*").alias("row_count"), F.avg(metric).alias(mean_column)
    )
    return with_row_number(
        means, [F.desc_nulls_last(mean_column), F.asc_nulls_last(group)], "group_rank"
    )


def get_top_rows_with_group_mean(
    df: DataFrame,
    qualifies: Column,
    order: Sequence[Column],
    group: str,
    metric: str,
    k: int,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` qualifying rows by ``order``, each with its unfiltered ``group_mean``.

    Only the groups of those rows are averaged, so both broadcasts contain at most ``k`` rows.
    ``per_group`` may supply a precomputed ``group_mean`` for every group to avoid a second scan.
    """
    top_rows = checkpoint(df.filter(qualifies).orderBy(*order).limit(k))
    values = (
        df
        if per_group is None
        else per_group.select(group, F.col("group_mean").alias(metric))
    )
    group_rows = values.join(F.broadcast(top_rows.select(group)), group, "semi")
    means = compute_group_means(group_rows, group, metric, "group_mean")
    return top_rows.join(F.broadcast(means), group, "left").orderBy(*order).limit(k)


def get_top_items_per_group(
    df: DataFrame, group: str, item: str, order: Column, k: int, rank: str
) -> DataFrame:
    """Return each group's top ``k`` distinct items by ascending ``order``, numbered in ``rank``.

    Spark pushes the limit below the window shuffle, so a task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(order))
    distinct_items = first_per_key(df, [group, item], order)
    return distinct_items.withColumn(rank, row_number).filter(F.col(rank) <= k)


def compute_feature_effects(
    df: DataFrame, group: str, features: Sequence[str], metric: str
) -> DataFrame:
    """Compute each feature's correlation with the metric and effect label per non-null group."""
    effects = (
        melt(df.filter(F.isnotnull(group)), features, [group, metric], finite)
        .groupBy(group, "column_index")
        .agg(
            F.regr_count(metric, "value").alias("pair_count"),
            correlation(F.col("value"), F.col(metric)).alias("correlation"),
        )
        .withColumn("effect", effect_label(F.col("correlation")))
    )
    return with_column_names(effects, features, "feature")
