"""Test column profiles and sketches against exact statistics, and check the profile JSON output."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from linernotes.operators import profiles as operators
from linernotes.plans import profiles, updates
from linernotes.schemas import LISTING_COLUMNS, NUMERIC_COLUMNS, STRING_COLUMNS
from tests.helpers import connect_duckdb, read_json_documents, collect_tuples


@pytest.fixture(params=["large", "awkward", "sparse"])
def catalogue(request, data_root) -> str:
    """Return each dataset path, including the largest since sketches are exact on small inputs."""
    is_large = request.param == "large"
    return (
        str(data_root / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def load_track_columns(data_dir) -> dict[str, list]:
    return connect_duckdb(data_dir).sql("FROM tracks").to_arrow_table().to_pydict()


def group_by_genre(columns, column_names) -> dict[tuple, list]:
    groups = defaultdict(list)
    for name in column_names:
        for genre, value in zip(columns["track_genre"], columns[name]):
            groups[genre, name].append(value)
    return groups


def assert_approx_quantile(actual, values, quantile, tolerance):
    if len(values) == 0:
        assert actual is None
        return
    sorted_values = np.sort(values)
    margin = tolerance * len(values) + 1
    min_rank = sorted_values.searchsorted(actual) + 1
    max_rank = sorted_values.searchsorted(actual, "right")
    assert (
        min_rank <= max_rank
        and min_rank - margin <= quantile * len(values) <= max_rank + margin
    )


def assert_quartiles(row, values):
    for actual, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert_approx_quantile(actual, values, quantile, 0.01)
    assert row.iqr == (row.q3 - row.q1 if len(values) else None)


def assert_approx_count(estimate, exact_count):
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_numeric_profile(row, column):
    values = np.array([value for value in column if value is not None], float)
    assert (row.null_count, row.value_count) == (len(column) - len(values), len(values))
    actual = [row.mean, row.stddev, row.min_value, row.max_value]
    if len(values):
        with np.errstate(invalid="ignore"):
            expected = [values.mean(), values.std(ddof=1), *np.sort(values)[[0, -1]]]
        assert actual == pytest.approx(expected, rel=1e-9, nan_ok=True)
    else:
        assert actual == [None] * 4
    assert_quartiles(row, values[~np.isnan(values)])


def test_all_columns_are_profiled_by_type(spark, catalogue):
    columns = load_track_columns(catalogue)
    rows = profiles.profile_all_columns(spark, catalogue).collect()
    assert sorted(row.column_name for row in rows) == sorted(LISTING_COLUMNS)
    for row in rows:
        column = columns[row.column_name]
        if row.column_name in NUMERIC_COLUMNS:
            assert (row.kind, row.distinct_count, row.top_values) == (
                "numeric",
                None,
                None,
            )
            assert_numeric_profile(row, column)
            continue
        counts = Counter(json.dumps(v) if isinstance(v, bool) else v for v in column)
        top_k = sorted(
            counts.items(), key=lambda item: (-item[1], item[0] is None, item[0])
        )[:5]
        assert row.kind == ("boolean" if row.column_name == "explicit" else "string")
        assert (row.null_count, row.distinct_count) == (counts[None], len(counts))
        assert list(zip(row.top_values, row.top_counts)) == top_k
        assert (row.value_count, row.mean, row.iqr) == (None, None, None)


def test_numeric_profile_includes_only_numeric_columns(spark, awkward):
    columns = load_track_columns(awkward)
    rows = profiles.profile_numeric_columns(spark, awkward).collect()
    assert sorted(row.column_name for row in rows) == sorted(NUMERIC_COLUMNS)
    for row in rows:
        assert_numeric_profile(row, columns[row.column_name])


def test_profile_documents_contain_only_fields_for_column_type(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "not" / "there" / "yet"
    profiles.profile_all_columns(
        spark, awkward, output_dir, ["time_signature"], ["track_genre"]
    )
    documents = read_json_documents(output_dir)
    assert sorted(documents) == ["explicit", "time_signature", "track_genre"]
    assert documents["time_signature"]["mean"] is None
    assert "top_values" not in documents["time_signature"]
    assert "mean" not in documents["track_genre"]
    assert documents["explicit"]["top_values"] == ["false", "true", None]


def test_profile_infers_columns_from_schema(spark):
    df = spark.sql(
        "FROM VALUES (1.5BD, 'x', true, DATE'2025-01-01'), (2.5BD, 'x', null, null) "
        "AS t(`unit price`, value, count, day)"
    )
    profile_df = operators.profile_columns(df)
    assert collect_tuples(profile_df, "column_name", "kind", "null_count", "mean") == [
        ("count", "boolean", 1, None),
        ("unit price", "numeric", 0, 2.0),
        ("value", "string", 0, None),
    ]


def test_quartiles_by_genre_are_within_one_percent_rank_error(spark, catalogue):
    groups = group_by_genre(load_track_columns(catalogue), NUMERIC_COLUMNS)
    for row in profiles.approx_quartiles_by_genre(spark, catalogue).collect():
        column = groups.pop((row.track_genre, row.column_name))
        values = [
            value for value in column if value is not None and math.isfinite(value)
        ]
        assert row.value_count == len(values)
        assert_quartiles(row, values)
    assert not groups


def test_distinct_counts_by_genre_are_within_five_percent(spark, catalogue):
    groups = group_by_genre(
        load_track_columns(catalogue),
        ["track_id", "artists", "album_name", "track_name"],
    )
    for row in profiles.approx_distinct_by_genre(spark, catalogue).collect():
        values = groups.pop((row.track_genre, row.column_name))
        assert (row.listing_count, row.null_count) == (len(values), values.count(None))
        assert 1 <= row.approx_distinct <= len(values)
        assert_approx_count(row.approx_distinct, len(set(values)))
    assert not groups


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, catalogue
):
    columns = load_track_columns(catalogue)
    total = len(columns["number"])
    counts = Counter(
        (n, v) for n in STRING_COLUMNS for v in columns[n] if v is not None
    )
    for name, value, estimate, row_count in collect_tuples(
        profiles.approx_frequent_values(spark, catalogue)
    ):
        exact_count = counts.pop((name, value))
        assert (
            row_count == total
            and exact_count >= 0.001 * total
            and abs(estimate - exact_count) <= 0.001 * total
        )
    assert max(counts.values(), default=0) <= 0.002 * total


def test_weekly_profile_rolls_up_daily_sketches(spark, catalogue):
    updates_by_week = defaultdict(list)
    for _, day, *values in (
        connect_duckdb(catalogue)
        .sql(
            "SELECT DISTINCT update_id, fetched_at::DATE, track_id, album_name, duration_ms "
            "FROM track_updates WHERE NOT removed AND fetched_at IS NOT NULL"
        )
        .fetchall()
    ):
        updates_by_week[day - timedelta(day.weekday())].append((day, *values))
    for row in updates.approx_weekly_profile(spark, catalogue).collect():
        days, tracks, albums, durations = zip(*updates_by_week.pop(row.week_start))
        assert (row.update_count, row.day_count) == (len(days), len(set(days)))
        assert_approx_count(row.approx_tracks, len(set(tracks) - {None}))
        assert_approx_count(row.approx_albums, len(set(albums) - {None}))
        assert_approx_quantile(
            row.median_duration_ms, [d for d in durations if d is not None], 0.5, 0.02
        )
    assert not updates_by_week


def test_quartiles_are_exact_regardless_of_partition_count(spark):
    non_finite_expr = "CASE id WHEN 0 THEN double('nan') WHEN 1 THEN double('-inf') ELSE double('inf') END"
    for num_partitions in (1, 13):
        df = spark.range(0, 20_000, 1, num_partitions).selectExpr(
            "id - 4999 AS a", f"{non_finite_expr} AS b"
        )
        profile_df = operators.compute_numeric_profile(df, df.columns)
        assert collect_tuples(profile_df, "column_name", "q1", "median", "q3") == [
            ("a", 0, 5000, 10_000),
            ("b", *[float("inf")] * 3),
        ]
