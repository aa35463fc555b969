"""Means and centred cross-product sums for every pair of columns, computed in one scan.

SQL aggregates for a hundred pairs would exceed codegen limits. Instead, each partition is reduced
to one row per pair using matrix products, and Spark merges the partial results. Sums are centred
on a local mean (Chan, Golub and LeVeque, 1979), so a constant column has exactly zero variance.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import CORRELATION_DECIMALS
from linernotes.functions.numeric import all_finite
from linernotes.operators.reshape import as_double

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_MOMENT_FIELDS = {
    "a": "bigint",
    "b": "bigint",
    "n": "bigint",
    "mean_a": "double",
    "mean_b": "double",
    "squares_a": "double",
    "squares_b": "double",
    "products": "double",
}


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(rows, mask)`` blocks grouped by finite-value mask, with other values set to 0."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        finite_mask = np.isfinite(rows)
        order = np.lexsort(np.packbits(finite_mask, axis=1).T)
        rows = np.where(finite_mask, rows, 0.0)[order]
        finite_mask = finite_mask[order]
        block_starts = (
            np.flatnonzero((finite_mask[1:] != finite_mask[:-1]).any(axis=1)) + 1
        )
        yield from zip(
            np.split(rows, block_starts), finite_mask[np.r_[0, block_starts]]
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial moments for each column pair in a partition.

    Entry ``[a, b]`` of each matrix describes column ``a`` over rows where both columns are finite.
    """
    n = mean = squares = products = 0
    for rows, finite_mask in _iter_blocks(batches):
        pair_mask = np.outer(finite_mask, finite_mask)
        block_mean = rows[0] + (rows - rows[0]).mean(axis=0)
        scatter = (rows - block_mean).T @ (rows - block_mean)
        weight = pair_mask * len(rows) / (n + len(rows))
        delta = block_mean[:, None] - mean
        squares = (
            squares + pair_mask * np.diag(scatter)[:, None] + n * weight * delta**2
        )
        products = products + pair_mask * scatter + n * weight * delta * delta.T
        mean = mean + weight * delta
        n = n + pair_mask * len(rows)
    if np.ndim(n):
        a, b = np.triu_indices(len(n))
        moments = [mean[a, b], mean[b, a], squares[a, b], squares[b, a], products[a, b]]
        yield pa.record_batch(
            [a, b, n[a, b], *moments], names=list(_PARTIAL_MOMENT_FIELDS)
        )


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each pair of column indices ``a <= b`` over rows where both are finite.

    Returns ``n``, each column's mean and sum of squared deviations, and the sum of ``products``
    of the deviations. Empty input returns no rows.
    """
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _PARTIAL_MOMENT_FIELDS.items()
    )
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    partial_moments = (
        df.select(*map(as_double, columns))
        .mapInArrow(_compute_partition_moments, schema)
        .withColumns(
            {f"origin_{s}": F.max_by(f"mean_{s}", "n").over(pair_window) for s in "ab"}
        )
    )
    offset = {s: F.col(f"mean_{s}") - F.col(f"origin_{s}") for s in "ab"}
    mean_offset = {s: F.try_divide(F.sum(n * offset[s]), F.sum(n)) for s in "ab"}

    def pooled_moment_expr(moment_column: str, x: str, y: str) -> Column:
        correction = (
            F.sum(n * offset[x] * offset[y])
            - F.sum(n) * mean_offset[x] * mean_offset[y]
        )
        return (F.sum(moment_column) + correction).alias(moment_column)

    return partial_moments.groupBy("a", "b").agg(
        F.sum(n).alias("n"),
        *[(F.first(f"origin_{s}") + mean_offset[s]).alias(f"mean_{s}") for s in "ab"],
        pooled_moment_expr("squares_a", "a", "a"),
        pooled_moment_expr("squares_b", "b", "b"),
        pooled_moment_expr("products", "a", "b"),
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are finite."""
    names = sorted(columns)
    pairs = df.sparkSession.range(0, len(names) - 1, 1, 1).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id) + 1, {len(names) - 1})) AS b"
    )
    pearson_corr = F.try_divide("products", F.sqrt("squares_a") * F.sqrt("squares_b"))
    return pairs.join(
        F.broadcast(compute_pairwise_moments(df, names)), ["a", "b"], "left"
    ).select(
        F.get(F.lit(names), "a").alias("column_a"),
        F.get(F.lit(names), "b").alias("column_b"),
        F.zeroifnull("n").alias("pair_count"),
        F.round(pearson_corr, CORRELATION_DECIMALS).alias("correlation"),
    )


@dataclass(frozen=True)
class ScatterMatrix:
    """Row count, means and centred cross-product sums for a set of columns."""

    row_count: int
    means: np.ndarray
    products: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each centred column; 0 for constant columns."""
        return np.sqrt(np.diag(self.products))

    @property
    def correlations(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant columns."""
        norms = np.where(self.lengths > 0, self.lengths, 1.0)
        return self.products / np.outer(norms, norms)


def compute_scatter_matrix(df: DataFrame, columns: Sequence[str]) -> ScatterMatrix:
    """Compute the ``ScatterMatrix`` over rows where all ``columns`` are finite."""
    row_count = 0
    means = np.zeros(len(columns))
    products = np.zeros((len(columns), len(columns)))
    for pair in compute_pairwise_moments(
        df.filter(all_finite(columns)), columns
    ).collect():
        row_count, means[pair.a] = pair.n, pair.mean_a
        products[pair.a, pair.b] = products[pair.b, pair.a] = pair.products
    return ScatterMatrix(row_count, means, products)
