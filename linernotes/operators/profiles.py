"""Column profiling. The number of scans does not depend on the number of columns."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, NumericType, StringType

from linernotes.functions.numeric import finite
from linernotes.operators.distributions import describe_columns
from linernotes.operators.reshape import (
    as_text,
    melt,
    with_column_names,
    reindex_by_columns,
)
from linernotes.sources.scratch import checkpoint

TOP_VALUES = 5

_NUMERIC_FIELDS = (
    "null_count",
    "value_count",
    "mean",
    "stddev",
    "min_value",
    "max_value",
    "q1",
    "median",
    "q3",
    "iqr",
)
_CATEGORY_FIELDS = ("null_count", "distinct_count", "top_values", "top_counts")


def _moment_agg_exprs(value: Column | str) -> list[Column]:
    return [
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def compute_numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null and value counts, mean, sample stddev, range, exact quartiles and ``iqr``.

    Returns one row per column. NaN sorts as the largest value and propagates to the mean and
    standard deviation, but is excluded from the quartiles.
    """
    count_cols = ["null_count", "value_count"]
    profile_df = reindex_by_columns(describe_columns(df, columns), columns, count_cols)
    return profile_df.withColumn("iqr", F.col("q3") - F.col("q1"))


def compute_finite_profile(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count null and non-finite values and summarise the rest, per key and ``column_index``.

    This is a single aggregation with fixed-size state per group, so it also supports streaming.
    """
    finite_value = finite("value")
    return (
        melt(df, columns, keys)
        .groupBy(*keys, "column_index")
        .agg(
            F.count_if(F.isnull("value")).alias("null_count"),
            (F.count("value") - F.count(finite_value)).alias("non_finite_count"),
            *_moment_agg_exprs(finite_value),
        )
    )


def compute_group_profile(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Profile each column within each group, with the ``standard_score`` of the group's mean.

    The overall mean and stddev are pooled from the group statistics to avoid a second scan.
    """
    group_stats = checkpoint(
        with_column_names(compute_finite_profile(df, columns, [group_col]), columns)
    )
    count = F.col("value_count")
    overall_means = group_stats.groupBy("column_name").agg(
        F.try_divide(F.sum(count * F.col("mean")), F.sum(count)).alias("centre")
    )
    mean_offsets = group_stats.join(
        F.broadcast(overall_means), "column_name"
    ).withColumn("offset", F.col("mean") - F.col("centre"))
    sum_of_squares = (count - 1) * F.zeroifnull("stddev") ** 2 + count * F.col(
        "offset"
    ) ** 2
    stddev = F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(count) - 1))
    overall_stddevs = mean_offsets.groupBy("column_name").agg(
        F.when(F.min("min_value") < F.max("max_value"), stddev).alias("spread")
    )
    return mean_offsets.join(F.broadcast(overall_stddevs), "column_name").select(
        group_col,
        "column_name",
        "value_count",
        (F.col("null_count") + F.col("non_finite_count")).alias("missing_count"),
        "mean",
        "stddev",
        "min_value",
        "max_value",
        F.try_divide("offset", "spread").alias("standard_score"),
    )


def compute_categorical_profile(
    df: DataFrame, columns: Sequence[str], top_k: int = TOP_VALUES
) -> DataFrame:
    """Compute the null count, exact distinct count, ``top_values`` and ``top_counts`` per column.

    Null counts as a value. Ties are broken by ascending string value, nulls last. The summary and
    the ranking reuse one shuffle of value counts, and each task emits only its local ``top_k``
    values per column.
    """
    value_counts = (
        melt(df, columns, value=as_text).groupBy("column_index", "value").count()
    )
    summary_df = value_counts.groupBy("column_index").agg(
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("*").alias("distinct_count"),
    )
    frequency_window = Window.partitionBy("column_index").orderBy(
        F.desc("count"), F.asc_nulls_last("value")
    )
    top_values = (
        value_counts.withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= top_k)
        .groupBy("column_index")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias(
                "top"
            )
        )
        .selectExpr(
            "column_index", "top.value AS top_values", "top.count AS top_counts"
        )
    )
    profile_df = reindex_by_columns(
        summary_df.join(top_values, "column_index"),
        columns,
        ["null_count", "distinct_count"],
    )
    return profile_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("top_values", "top_counts")}
    )


def explode_top_values(profile_df: DataFrame) -> DataFrame:
    """Explode ``compute_categorical_profile`` output into one row per column and top value."""
    exploded_df = profile_df.select(
        "*", F.posexplode("top_values").alias("position", "value")
    )
    return exploded_df.select(
        "column_name",
        (F.col("position") + 1).alias("value_rank"),
        "value",
        F.get("top_counts", "position").alias("frequency"),
        "null_count",
        "distinct_count",
    )


def find_missing_patterns(
    df: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return each distinct set of ``missing_columns`` with its ``row_count`` and lowest row ID.

    Null and NaN count as missing. Complete rows have an empty set.
    """

    def is_missing(name: str) -> Column:
        if isinstance(df.schema[name].dataType, FractionalType):
            return F.isnull(name) | F.isnan(name)
        return F.isnull(name)

    missing_flags = [is_missing(name).alias(f"lacks_{name}") for name in columns]
    missing_cols = F.array_compact(
        F.array(*[F.when(F.col(f"lacks_{name}"), name) for name in columns])
    )
    return (
        df.groupBy(*missing_flags)
        .agg(F.count("*").alias("row_count"), F.min(row_id).alias(f"first_{row_id}"))
        .select(missing_cols.alias("missing_columns"), "row_count", f"first_{row_id}")
    )


def profile_columns(
    df: DataFrame,
    numeric: Sequence[str] | None = None,
    string: Sequence[str] | None = None,
    boolean: Sequence[str] | None = None,
) -> DataFrame:
    """Profile each column according to its ``kind``, returning one row per column.

    Fields that apply only to other kinds are null. An omitted column list defaults to all columns
    of that type.
    """

    def resolve_columns(columns: Sequence[str] | None, data_type: type) -> list[str]:
        if columns is None:
            return [
                field.name
                for field in df.schema
                if isinstance(field.dataType, data_type)
            ]
        return list(columns)

    numeric = resolve_columns(numeric, NumericType)
    boolean = resolve_columns(boolean, BooleanType)
    categorical = resolve_columns(string, StringType) + boolean
    profiles = []
    if numeric:
        profiles.append(compute_numeric_profile(df, numeric))
    if categorical:
        profiles.append(compute_categorical_profile(df, categorical))
    if not profiles:
        raise ValueError("there are no columns to profile")
    profile_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), profiles
    )
    name = F.col("column_name")
    kind = F.when(name.isin(numeric), "numeric").when(name.isin(boolean), "boolean")
    return profile_df.select(
        name, kind.otherwise("string").alias("kind"), *profile_df.columns[1:]
    )


def profile_to_documents(profile_df: DataFrame) -> dict[str, dict]:
    """Convert ``profile_columns`` output to JSON-compatible documents keyed by column name.

    Each document contains only the fields for its column's kind. NaN and infinity are serialised
    as strings because JSON cannot represent them.
    """
    json_expr = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    documents = {}
    for (row_json,) in profile_df.select(json_expr).collect():
        row = json.loads(row_json)
        fields = _NUMERIC_FIELDS if row["kind"] == "numeric" else _CATEGORY_FIELDS
        documents[row["column_name"]] = {
            field: row[field] for field in ("column_name", "kind", *fields)
        }
    return documents
