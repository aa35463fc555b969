"""Metric comparisons between the two cohorts of a boolean flag, e.g. explicit and non-explicit.

Cohorts use conditional aggregation instead of a pivot, so each comparison takes one shuffle. Output
columns are named after the flag: ``explicit_count``, ``non_explicit_avg`` and so on.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import CORRELATION_DECIMALS, correlation, variance
from linernotes.functions.numeric import (
    STRONG_CORRELATION,
    WEAK_CORRELATION,
    effect_label,
)
from linernotes.operators.reshape import reuse_aggregate
from linernotes.sources.scratch import checkpoint


def _flag_conditions(flag: str) -> dict[str, Column]:
    return {f"non_{flag}": ~F.col(flag), flag: F.col(flag)}


def compare_by_flag(
    df: DataFrame, group: Column | str, flag: str, metric: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each cohort's count and mean, any ``extra_aggs`` and ``<metric>_diff`` per group.

    An empty cohort has a null count. Rows with a null flag belong to neither cohort, but their
    group still appears in the result.
    """
    agg_exprs = []
    for cohort, condition in _flag_conditions(flag).items():
        agg_exprs.append(
            F.nullif(F.count_if(condition), F.lit(0)).alias(f"{cohort}_count")
        )
        agg_exprs.append(F.avg(F.when(condition, F.col(metric))).alias(f"{cohort}_avg"))
    mean_diff = F.col(f"{flag}_avg") - F.col(f"non_{flag}_avg")
    return (
        df.groupBy(group)
        .agg(*agg_exprs, *extra_aggs)
        .withColumn(f"{metric}_diff", mean_diff)
    )


def compute_flag_correlation(
    df: DataFrame, group: str, flag: str, metric: str, *extra_aggs: Column
) -> DataFrame:
    """Extend ``compare_by_flag`` with the correlation between the flag and the metric.

    The correlation is null for the null group, since its rows are unrelated.
    """
    corr_column = f"{flag}_{metric}_corr"
    group_corr = F.when(F.isnotnull(group), correlation(F.col(flag), F.col(metric)))
    return compare_by_flag(
        df, group, flag, metric, group_corr.alias(corr_column), *extra_aggs
    )


def compute_flag_effect(
    df: DataFrame,
    group: str,
    flag: str,
    metric: str,
    weak_threshold: float = WEAK_CORRELATION,
    strong_threshold: float = STRONG_CORRELATION,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add an effect label to ``compute_flag_correlation``, reusing ``per_group`` if provided."""
    corr_column = f"{flag}_{metric}_corr"
    stats = reuse_aggregate(
        per_group, compute_flag_correlation(df, group, flag, metric)
    )
    return stats.withColumn(
        f"{flag}_effect",
        effect_label(F.col(corr_column), weak_threshold, strong_threshold),
    )


def compute_flag_significance(
    df: DataFrame, group: str, flag: str, metric: str
) -> DataFrame:
    """Run Welch's t-test on the difference in cohort means per group, ignoring null metrics.

    ``agrees_with_overall`` is true when the difference has the same sign as the overall one.
    """
    agg_exprs = []
    for cohort, condition in _flag_conditions(flag).items():
        value = F.when(condition, F.col(metric).cast("double"))
        agg_exprs.append(F.count(value).alias(f"{cohort}_count"))
        agg_exprs.append(F.sum(value).alias(f"{cohort}_sum"))
        agg_exprs.append(
            F.try_divide(variance(value), F.count(value)).alias(f"{cohort}_error")
        )
    group_stats = checkpoint(df.groupBy(group).agg(*agg_exprs))

    def mean_diff_expr(get_total: Callable[[str], Column]) -> Column:
        mean_false, mean_true = (
            F.try_divide(get_total(f"{c}_sum"), get_total(f"{c}_count"))
            for c in _flag_conditions(flag)
        )
        return mean_true - mean_false

    standard_error = F.sqrt(F.col(f"{flag}_error") + F.col(f"non_{flag}_error"))
    overall_diff = group_stats.agg(mean_diff_expr(F.sum)).scalar()
    return group_stats.select(
        group,
        f"{flag}_count",
        f"non_{flag}_count",
        mean_diff_expr(F.col).alias(f"{metric}_diff"),
        standard_error.alias("standard_error"),
        F.try_divide(mean_diff_expr(F.col), standard_error).alias("t_statistic"),
        (F.signum(mean_diff_expr(F.col)) == F.signum(overall_diff)).alias(
            "agrees_with_overall"
        ),
    )


def compute_signed_deltas(
    df: DataFrame, group: str, flag: str, metric: str
) -> DataFrame:
    """Compute deltas to the group sums for each row with a non-null flag and integer metric.

    A row with ``sign`` -1 exactly retracts the contribution of the same row with ``sign`` +1.
    """
    sign = F.col("sign").cast("bigint")
    value = F.col(metric)
    deltas = []
    for cohort, condition in _flag_conditions(flag).items():
        weight = F.when(condition, sign).otherwise(0)
        deltas += [
            weight.alias(f"{cohort}_count"),
            (weight * value).alias(f"{cohort}_sum"),
        ]
    squares = (sign * value * value).cast("decimal(38)").alias("squares")
    return df.dropna(subset=[flag, metric]).select(group, *deltas, squares)


def compute_effect_from_sums(
    sums: DataFrame, group: str, flag: str, metric: str
) -> DataFrame:
    """Aggregate ``compute_signed_deltas`` output into cohort means and flag-metric correlation."""
    unflagged, flagged = _flag_conditions(flag)
    n_false = F.col(f"{unflagged}_count")
    n_true = F.col(f"{flagged}_count")
    n = (n_false + n_true).cast("decimal(19)")
    total = (F.col(f"{unflagged}_sum") + F.col(f"{flagged}_sum")).cast("decimal(19)")
    numerator = n * F.col(f"{flagged}_sum") - total * n_true
    denominator = (
        F.sqrt(n * F.col("squares") - total * total) * F.sqrt(n_false) * F.sqrt(n_true)
    )
    derived_columns = {
        f"{c}_avg": F.try_divide(f"{c}_sum", f"{c}_count") for c in (unflagged, flagged)
    }
    derived_columns[f"{flag}_{metric}_corr"] = F.round(
        F.try_divide(numerator, denominator), CORRELATION_DECIMALS
    )
    return (
        sums.groupBy(group)
        .agg(*[F.sum(name).alias(name) for name in sums.columns if name != group])
        .filter(n > 0)
        .withColumns(derived_columns)
    )
