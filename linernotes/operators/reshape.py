"""Reshaping operators: unpivoting, deduplication by key and global row numbering."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.numeric import quote_identifier
from linernotes.sources.scratch import checkpoint


def as_double(name: str) -> Column:
    """Cast the named column to double."""
    return F.expr(f"double({quote_identifier(name)})")


def as_text(name: str) -> Column:
    """Cast the named column to string."""
    return F.expr(f"string({quote_identifier(name)})")


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[Column | str] = (),
    value: Callable[[str], Column] = as_double,
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``column_index`` and ``value``.

    This lets one aggregation cover all columns in a single scan. Grouping by index is much
    cheaper than grouping by name; use ``with_column_names`` to restore the names afterwards.
    """
    values = F.posexplode(F.array(*map(value, columns))).alias("column_index", "value")
    return df.select(*id_cols, values)


def with_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace the ``column_index`` from ``melt`` with the column name, preserving column order."""
    name = F.get(F.lit(list(columns)), "column_index")
    return df.withColumn("column_index", name).withColumnRenamed(
        "column_index", output_col
    )


def reindex_by_columns(
    df: DataFrame,
    columns: Sequence[str],
    count_cols: Iterable[str],
    output_col: str = "column_name",
) -> DataFrame:
    """Add a row for each of ``columns`` missing from ``df``, then apply ``with_column_names``.

    Expects at most one row per column. Added rows have 0 in ``count_cols`` and null elsewhere.
    """
    index_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS column_index"
    )
    reindexed_df = index_df.join(F.broadcast(df), "column_index", "left").fillna(
        0, list(count_cols)
    )
    return with_column_names(reindexed_df, columns, output_col)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "number"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_by`` value.

    Uses an aggregation instead of a window, so each task shuffles one row per key even under skew.
    """
    return _row_per_key(df, keys, F.min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``order_by`` value."""
    return _row_per_key(df, keys, F.max_by, order_by)


def _row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn, order_by: Column | str
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def reuse_aggregate(shared_df: DataFrame | None, agg_df: DataFrame) -> DataFrame:
    """Select the columns of ``agg_df`` from ``shared_df``, if given, to avoid another scan.

    ``shared_df`` must have the same grouping. If it is None, ``agg_df`` is returned.
    """
    return agg_df if shared_df is None else shared_df.select(*agg_df.columns)


def with_row_number(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a global 1-based row number in the given order without shuffling to one partition.

    Rows are range-partitioned, sorted and numbered within each partition. Cumulative partition
    sizes then convert the local numbers to global ones.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("_last")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    end_offsets = partition_stats.append_column(
        "_end", pc.cumulative_sum(partition_stats["size"])
    ).drop_columns("size")
    row_number = F.col("_end") - (F.col("_last") - F.col("_id"))
    joined_df = sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(end_offsets)), "_range"
    )
    return joined_df.select(*df.columns, row_number.alias(name))
