"""Helpers for identifying rows with unreliable ids and avoiding column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key of two non-null hashes. Rows share a key only if both their id and text match.
ROW_KEY = ["id_hash", "text_hash"]


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns for a document."""
    return [
        F.xxhash64(id_column).alias("id_hash"),
        F.xxhash64(text_column).alias("text_hash"),
    ]


def nest_columns(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and select ``extra_columns`` alongside it.

    This prevents input column names from colliding with an operator's internal columns.
    Use ``select("row.*")`` to restore the original columns.
    """
    return df.select(F.struct("*").alias("row"), *extra_columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
