"""Tests for reruns and incremental updates of the stored catalogue and the daily table."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from linernotes.operators import monitoring
from linernotes.operators.changes import (
    newest_versions,
    build_initial_catalogue,
    build_value_history,
)
from linernotes.operators.differences import compare_rows
from linernotes.plans import updates as jobs
from linernotes.schemas import LISTING_COLUMNS, LISTING_KEY
from linernotes.sources import outputs
from linernotes.sources.outputs import Table
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    feed_timestamp,
    expected_rows,
    make_listings_df,
    make_records,
    settings,
    collect_tuples,
    make_updates_df,
    write_catalogue,
)


def test_feed_merge_is_order_independent_and_idempotent(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3, size=200)
    feed = tables["track_updates"]
    output = tmp_path / "catalogue"
    for n, batch in enumerate([feed[120:], feed[:120], feed[60:180]]):
        folder = write_catalogue(
            tmp_path / f"part{n}", tracks=tables["tracks"], track_updates=batch
        )
        merged = jobs.merge_track_updates(spark, folder, output)
    full_data_dir = write_catalogue(tmp_path / "whole", **tables)
    assert_same_rows(
        merged.toArrow(), expected_rows(jobs.merge_track_updates, full_data_dir)
    )


def test_small_feed_writes_only_updated_listings(spark, tmp_path):
    tracks = [{"track_id": str(n), "track_genre": "pop"} for n in range(100)]
    feed = [
        {
            "track_id": "7",
            "track_genre": "pop",
            "fetched_at": feed_timestamp(),
            "popularity": 5,
        }
    ]
    folder = write_catalogue(tmp_path / "data", tracks=tracks, track_updates=feed)
    for _ in range(2):
        assert jobs.merge_track_updates(spark, folder, tmp_path / "out").count() == 100
    assert list(Table(spark, tmp_path / "out").facts["part_rows"].values()) == [
        100,
        1,
        0,
    ]


def test_only_listings_in_new_files_are_compared(spark, tmp_path, monkeypatch):
    def compare_and_count(old, new, key):
        row_counts.extend([old.count(), new.count()])
        return compare_rows(old, new, key)

    row_counts = []
    monkeypatch.setattr(jobs, "compare_rows", compare_and_count)
    tracks = [
        {"track_id": str(n % 100), "track_genre": "pop", "popularity": n}
        for n in range(110)
    ]
    feed = make_records(
        "update_id track_id track_genre fetched_at popularity removed",
        *[(1, "1", "pop", feed_timestamp(), None, False)] * 2,
        (2, "2", "pop", feed_timestamp(), 2, False),
        (3, "3", "pop", feed_timestamp(), None, True),
        (4, "4", "rock", feed_timestamp(), 4, False),
        (5, "5", None, feed_timestamp(), 0, False),
        (6, "unknown", "pop", feed_timestamp(), None, True),
    )
    folder = write_catalogue(
        tmp_path, tracks=[*tracks, {"track_id": "5"}], track_updates=feed
    )
    assert collect_tuples(jobs.compare_catalogue_versions(spark, folder)) == [
        ("1", "pop", "changed", ["popularity"], 1, None),
        ("3", "pop", "dropped", [], 3, None),
        ("4", "rock", "added", [], None, 4),
    ]
    assert row_counts == [3, 3]


def test_incremental_diff_matches_full_snapshot_diff(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MERGE_AT_LEAST", 3)
    tables = generate_edge_case_tables(seed=3, size=200)
    tracks = tables["tracks"][:20]
    feed = tables["track_updates"]
    output = tmp_path / "out"

    def build_snapshot(end: int):
        folder = write_catalogue(
            tmp_path / f"to{end}", tracks=tracks, track_updates=feed[:end]
        )
        merged = expected_rows(jobs.merge_track_updates, folder).select(LISTING_COLUMNS)
        return folder, spark.createDataFrame(merged)

    part_counts, (_, old_df) = [], build_snapshot(0)
    for end in (60, 120, 200, 200):
        folder, new_df = build_snapshot(end)
        full_diff_df = compare_rows(old_df, new_df, LISTING_KEY).filter(
            "change_kind != 'same'"
        )
        columns = (*full_diff_df.columns[:4], "old.popularity", "new.popularity")
        diff_df = jobs.compare_catalogue_versions(spark, folder, output)
        assert collect_tuples(diff_df) == collect_tuples(
            full_diff_df.select(*columns).toDF(*diff_df.columns)
        )
        part_counts.append(len(Table(spark, output).parts))
        old_df = new_df
    assert part_counts == [2, 3, 1, 2]


@pytest.mark.parametrize(
    ("store", "kinds"),
    [(Table.append, ["added"]), (Table.replace, ["added", "dropped"])],
)
def test_diff_includes_changes_written_outside_the_feed(
    spark, tmp_path, monkeypatch, store, kinds
):
    def reload(table, _):
        before = table.read()
        store(
            table,
            build_initial_catalogue(
                make_listings_df(spark, [{"track_id": "a", "track_genre": "pop"}])
            ),
        )
        return before, newest_versions(table.read())

    monkeypatch.setattr(jobs, "_apply_feed", reload)
    folder = write_catalogue(tmp_path, tracks=[{"track_id": "b", "track_genre": "pop"}])
    diff_df = jobs.compare_catalogue_versions(spark, folder)
    assert collect_tuples(diff_df, "track_id", "change_kind") == list(zip("ab", kinds))


def test_daily_summaries_persist_across_feeds_and_include_late_messages(
    spark, tmp_path
):
    def run_weekly_profile(name: str, *messages) -> list[tuple]:
        feed = make_records(
            "update_id track_id fetched_at published_at",
            *[
                (
                    n,
                    str(n),
                    feed_timestamp(days=fetch_day),
                    feed_timestamp(days=publish_day),
                )
                for n, fetch_day, publish_day in messages
            ],
        )
        folder = write_catalogue(tmp_path / name, track_updates=feed)
        profile = jobs.approx_weekly_profile(spark, folder, tmp_path / "out")
        return [
            row[1:]
            for row in collect_tuples(
                profile.drop("approx_albums", "median_duration_ms")
            )
        ]

    assert run_weekly_profile("first", (1, 0, 0), (2, 1, 1)) == [(2, 2, 2)]
    first_day_part = Table(spark, tmp_path / "out").parts[0]
    for name in ("second", "second again"):
        assert run_weekly_profile(name, (2, 1, 1), (3, 7, 7), (4, 1, 8)) == [
            (2, 3, 3),
            (1, 1, 1),
        ]
    assert first_day_part in Table(spark, tmp_path / "out").parts


def test_refreshing_one_day_leaves_other_days_unchanged(
    spark, awkward, sparse, tmp_path
):
    day = date(2025, 3, 4)
    is_refreshed_day = F.col("report_day") == day
    before = jobs.refresh_genre_stats(spark, awkward, tmp_path)
    after = jobs.refresh_genre_stats(spark, sparse, tmp_path, days=[day.isoformat()])
    sparse_stats = jobs.refresh_genre_stats(spark, sparse)
    assert collect_tuples(after.filter(~is_refreshed_day)) == collect_tuples(
        before.filter(~is_refreshed_day)
    )
    assert (
        collect_tuples(after.filter(is_refreshed_day))
        == collect_tuples(sparse_stats.filter(is_refreshed_day))
        != []
    )
    assert len(set(before.inputFiles()) ^ set(after.inputFiles())) == 2


def test_validity_periods_span_minute_boundaries_and_end_on_removal(spark):
    observations = [
        (0, 5),
        (50, 5),
        (70, 5),
        (80, 6),
        (90, 5),
        (100, None),
        (130, None),
        (200, "gone"),
    ]
    feed = [
        {
            "track_id": "t",
            "track_genre": "pop",
            "fetched_at": feed_timestamp(seconds=second),
        }
        | ({"removed": True} if value == "gone" else {"popularity": value})
        for second, value in [*observations, (260, None)]
    ]
    assert collect_tuples(
        build_value_history(make_updates_df(spark, feed)).drop(
            "track_id", "track_genre"
        )
    ) == [
        (feed_timestamp(seconds=0), feed_timestamp(seconds=80), 5, 3),
        (feed_timestamp(seconds=80), feed_timestamp(seconds=90), 6, 1),
        (feed_timestamp(seconds=90), feed_timestamp(seconds=100), 5, 1),
        (feed_timestamp(seconds=100), feed_timestamp(seconds=200), None, 2),
        (feed_timestamp(seconds=260), None, None, 1),
    ]


def test_validity_periods_are_unaffected_by_session_time_zone_dst_gap(spark):
    timestamps = [feed_timestamp(days=6, hours=hours) for hours in (2.5, 3, 3.5)]
    feed = make_records(
        "track_id track_genre fetched_at popularity",
        *[
            ("t", "pop", timestamp, value)
            for timestamp, value in zip(timestamps, (5, 6, 5))
        ],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        periods = collect_tuples(
            build_value_history(make_updates_df(spark, feed)), "valid_from", "valid_to"
        )
    assert periods == list(zip(timestamps, [*timestamps[1:], None]))


def test_feed_health_deduplicates_messages(spark):
    feed = make_records(
        "update_id track_id track_genre fetched_at published_at removed",
        *[(1, "t", "pop", feed_timestamp(hours=0), feed_timestamp(hours=1), False)] * 3,
        (2, "t", "pop", feed_timestamp(hours=0), feed_timestamp(hours=2), True),
        (3, "t", "pop", None, feed_timestamp(hours=3), False),
    )
    assert collect_tuples(
        monitoring.compute_daily_health(make_updates_df(spark, feed))
    ) == [(feed_timestamp().date(), 3, 2, 1, 1, 1, 5400.0, 7200)]


def test_popularity_gains_skip_unrated_observations_and_removed_listings(spark):
    popularity_by_track = {
        "up": [0, 10, 30, 127],
        "back": [10, None, 15],
        "gone": [1, 99, None],
        "flat": [9, 9],
    }
    feed = make_records(
        "track_id track_genre fetched_at popularity removed",
        *[
            (track, "pop", feed_timestamp(days=day), value, value is None)
            for track, values in popularity_by_track.items()
            for day, value in enumerate(values)
        ],
    )
    ranking = monitoring.find_top_popularity_gains(make_updates_df(spark, feed))
    assert collect_tuples(ranking, "rise_rank", "track_id", "popularity_gain") == [
        (1, "up", 20),
        (2, "back", 5),
    ]
