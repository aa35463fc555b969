"""Aggregates that return null rather than errors or rounding noise for constant or tiny groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRELATION_DECIMALS = 9

# Output column names of ``partial_aggregates``.
PARTIAL_AGG_COLUMNS = ("row_count", "value_count", "value_sum")


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values.

    Variance is unreliable for this check: floating-point error from merging partial results can
    make it slightly positive for a constant column.
    """
    return F.min(value) < F.max(value)


def variance(value: Column | str) -> Column:
    """Return the sample variance: exactly 0 if constant, null for fewer than two values."""
    return F.when(has_multiple_values(value), F.var_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null unless both columns vary.

    The built-in ``corr`` raises on a constant group in ANSI mode. The result is rounded so that
    a label derived from it does not depend on the order of summation.
    """
    x, y = F.when(F.isnotnull(y), x).cast("double"), F.when(F.isnotnull(x), y).cast(
        "double"
    )
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.round(pearson_r, CORRELATION_DECIMALS),
    )


def partial_aggregates(metric: str) -> list[Column]:
    """Return mergeable partial aggregates for computing a count and a mean.

    The output columns are ``row_count``, ``value_count`` (non-null values) and ``value_sum``.
    """
    return [
        F.count("*").alias("row_count"),
        F.count(metric).alias("value_count"),
        F.sum(metric).alias("value_sum"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Sum ``partial_aggregates`` across groups, preserving the column names."""
    return [F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS]


def mean_from_partial_aggregates() -> Column:
    """Compute the mean from ``partial_aggregates`` columns, or null if there are no values."""
    return F.try_divide("value_sum", "value_count")
