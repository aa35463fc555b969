"""Co-occurrence pairs from short arrays, such as a credit's artists or a track's genres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum array elements per block; each is paired with all elements that follow it in the array.
_MEMBERS_PER_BLOCK = 64


def explode_pairs(
    df: DataFrame,
    array_column: str,
    pair_columns: tuple[str, str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Explode an array of distinct elements into one row per pair, smaller element first.

    No self-join is needed. Rows with the same set and matching remaining columns are pre-aggregated
    by summing ``sum_columns``, so even a very frequent set is exploded only once. The same shuffle
    distributes unusually large arrays across tasks in blocks.
    """
    size = F.size(array_column)
    blocks = (
        df.filter(size > 1)
        .withColumn(array_column, F.sort_array(array_column))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), size, F.lit(_MEMBERS_PER_BLOCK)))
        )
    )
    block = F.slice(array_column, "_start", _MEMBERS_PER_BLOCK)
    remaining_elements = F.slice(
        array_column, F.col("_start") + F.col("_offset") + 1, size
    )
    return (
        blocks.groupBy(*[name for name in blocks.columns if name not in sum_columns])
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .select("*", F.posexplode(block).alias("_offset", pair_columns[0]))
        .withColumn(pair_columns[1], F.explode(remaining_elements))
        .drop(array_column, "_start", "_offset")
    )
