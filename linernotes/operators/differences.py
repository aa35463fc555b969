"""Row-level diff between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType


def compare_rows(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Diff two tables with a null-safe full join on ``key_cols``, which must be unique in each.

    Returns the key, the other columns as ``old`` and ``new`` structs, the ``change_kind`` (added,
    dropped, changed or same) and the sorted ``changed_columns`` of a matched row. Floating-point
    values differ if they are more than ``tolerance`` apart. Null and NaN equal only themselves.
    """
    value_cols = [name for name in old.columns if name not in key_cols]

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*key_cols).alias("key"), F.struct(*value_cols).alias(name)
        )

    def has_changed(name: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        is_same = old_value.eqNullSafe(new_value)
        if tolerance and isinstance(old.schema[name].dataType, FractionalType):
            is_same |= (
                F.abs(old_value.cast("double") - new_value) <= tolerance
            ).eqNullSafe(True)
        return F.isnotnull("old") & F.isnotnull("new") & ~is_same

    changed_cols = F.array_compact(
        F.array(*[F.when(has_changed(name), name) for name in sorted(value_cols)])
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return (
        pack_columns(old, "old")
        .join(pack_columns(new, "new"), "key", "full")
        .withColumn("changed_columns", changed_cols)
        .select(
            "key.*", change_kind.alias("change_kind"), "changed_columns", "old", "new"
        )
    )
