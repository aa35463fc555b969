"""Schema validation for raw records and range checks for parsed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.functions.cells import split_record, cast_field
from linernotes.operators.reshape import melt, with_column_names, reindex_by_columns
from linernotes.schemas import LISTING_SCHEMA, NUMERIC_COLUMNS


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Split ``raw_text`` into ``cells`` and add the typed columns defined by ``schema``."""
    typed_cols = [
        cast_field(F.get("cells", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return records.withColumn("cells", split_record(F.col("raw_text"))).select(
        "*", *typed_cols
    )


def count_cell_outcomes(
    records: DataFrame, schema: StructType = LISTING_SCHEMA
) -> DataFrame:
    """Count the loaded, empty, missing and unparseable cells in each column."""
    cell = F.get("cells", "column_index")
    is_null = F.col("is_null")
    conditions = {
        "loaded_count": ~is_null,
        "empty_count": cell == "",
        "missing_count": cell.isNull(),
        "bad_count": is_null & (cell != ""),
    }
    null_flags = F.array(*map(F.isnull, schema.names))
    counts = (
        _parse_records(records.select("raw_text"), schema)
        .select("cells", F.posexplode(null_flags).alias("column_index", "is_null"))
        .groupBy("column_index")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return reindex_by_columns(counts, schema.names, conditions)


def validate_records(
    records: DataFrame, schema: StructType = LISTING_SCHEMA
) -> DataFrame:
    """Add typed columns, ``cell_count``, ``first_bad_column`` and ``reason`` to each raw record.

    ``reason`` explains why the record is malformed, and is null for valid records.
    """
    invalid_cols = [
        F.when(F.isnull(name) & (F.get("cells", index) != ""), name)
        for index, name in enumerate(schema.names)
    ]
    first_invalid_col = F.get(F.array_compact(F.array(*invalid_cols)), 0)
    reason = (
        F.when(F.col("cell_count") < len(schema), "too_few_cells")
        .when(F.col("cell_count") > len(schema), "too_many_cells")
        .when(F.isnotnull("first_bad_column"), "bad_value")
    )
    return (
        _parse_records(records, schema)
        .withColumns(
            {"cell_count": F.size("cells"), "first_bad_column": first_invalid_col}
        )
        .withColumn("reason", reason)
        .drop("cells")
    )


def get_range_limits(rules: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``rules`` for ``columns``, at most one row each, with unset bounds as null.

    ``rules`` has one row per ``column_name`` with inclusive ``min_value`` and ``max_value``; a
    null or NaN bound means unbounded.
    """
    bounds = [
        F.nanvl(bound, F.lit(None)).alias(bound) for bound in ("min_value", "max_value")
    ]
    return rules.filter(F.col("column_name").isin(*columns)).select(
        "column_name", *bounds
    )


def check_ranges(
    df: DataFrame,
    rules: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    row_id: str = "number",
) -> DataFrame:
    """For each rule, count the values that are null, NaN, below, above and within its range.

    ``first_bad_number`` is the lowest ``row_id`` with a NaN or out-of-range value.
    """
    column_index = F.array_position(F.lit(list(columns)), F.col("column_name")) - 1
    limits = get_range_limits(rules, columns).withColumn(
        "column_index", column_index.cast("int")
    )
    value, status = F.col("value"), F.col("verdict")
    statuses = ("null", "nan", "below", "above", "valid")
    counts = (
        melt(df, columns, [row_id])
        .join(F.broadcast(limits), "column_index")
        .withColumn(
            "verdict",
            F.when(value.isNull(), "null")
            .when(F.isnan(value), "nan")
            .when(value < F.col("min_value"), "below")
            .when(value > F.col("max_value"), "above")
            .otherwise("valid"),
        )
        .groupBy("column_index")
        .agg(
            *[F.count_if(status == name).alias(f"{name}_count") for name in statuses],
            F.min(F.when(~status.isin("null", "valid"), F.col(row_id))).alias(
                "first_bad_number"
            ),
        )
    )
    rule_counts = limits.select("column_index").join(
        F.broadcast(counts), "column_index", "left"
    )
    return with_column_names(
        rule_counts.fillna(0, [f"{name}_count" for name in statuses]), columns
    )
