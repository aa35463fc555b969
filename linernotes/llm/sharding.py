"""Split rows into contiguous shards of nearly equal size using a cumulative byte count.

Uses only DataFrame functions and shuffles the rows once, by range. The cumulative count is a
per-partition prefix sum plus the total of all preceding partitions, so no task processes all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.rows import nest_columns
from linernotes.sources.scratch import stage


def stored_size(text: Column | str) -> Column:
    """Return the byte length of ``text`` plus its terminator. Null or empty text takes one byte."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Rows are sorted by ``order_by`` and their cumulative size is split into equal ranges. Each row
    goes to the shard containing its midpoint, so a shard's size differs from the mean by less than
    the largest row's size. A row larger than a shard is not split and may leave adjacent shards
    empty.

    Null keys sort first. Tied and duplicate rows each get their own slot, smallest size first, and
    may end up in different shards. A ``size`` that is null or less than 1 is treated as 1. Existing
    ``shard`` and ``slot`` columns are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    # Break ties by input partition id so that heavily duplicated rows spread across ranges.
    sort_columns = ["key", "size", "origin"]
    sorted_df = stage(
        nest_columns(
            df,
            F.struct(*order_by).alias("key"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(
            "row",
            "size",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("position"),
        )
    )
    # Safe to broadcast: there are fewer ranges than partitions plus shards.
    sharded_df = sorted_df.join(
        F.broadcast(_compute_shard_ranges(sorted_df, num_shards)), "part"
    ).filter("position BETWEEN first_position AND last_position")
    slot = F.col("first_slot") + F.col("position") - F.col("first_position")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_shard_ranges(sorted_df: DataFrame, num_shards: int) -> DataFrame:
    """Compute the position range and first slot for each (partition, shard) pair."""
    # One row per partition.
    partition_offsets = (
        sorted_df.groupBy("part")
        .agg(F.sum("size").alias("size"))
        .select(
            "part",
            _exclusive_prefix_sum("size", Window.orderBy("part")).alias("part_offset"),
            F.sum("size").over(Window.partitionBy()).alias("total"),
        )
    )
    local_offset = _exclusive_prefix_sum(
        "size", Window.partitionBy("part").orderBy("position")
    )
    twice_midpoint = "CAST(2 * (part_offset + own_offset) + size AS decimal(20, 0))"
    return (
        sorted_df.select("part", "position", "size", local_offset.alias("own_offset"))
        .join(F.broadcast(partition_offsets), "part")
        .groupBy(
            "part",
            F.expr(f"int({twice_midpoint} * {num_shards:d} DIV (2 * total))").alias(
                "shard"
            ),
        )
        .agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "first_slot",
            _exclusive_prefix_sum("rows", Window.partitionBy("shard").orderBy("part")),
        )
    )


def _exclusive_prefix_sum(column: str, window) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
