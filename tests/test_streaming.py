"""Tests for streaming jobs: failure recovery, restarts and incremental file ingestion."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from linernotes.sources.outputs import Table
from linernotes.streaming import catalogue, feed
from linernotes.streaming.replacements import build_changelog
from linernotes.streaming.replay import BATCH_BYTES_SETTING, replay_updates
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    feed_timestamp,
    expected_rows,
    make_records,
    settings,
    measure_shuffle_bytes,
    collect_tuples,
    make_updates_df,
)

SOURCE_TABLE_BY_JOB = {
    feed.stream_latest_listings: "track_updates",
    feed.stream_daily_genre_popularity: "track_updates",
    feed.stream_breakthrough_alerts: "track_updates",
    feed.stream_explicit_effect: "track_updates",
    catalogue.stream_numeric_profile: "tracks",
    catalogue.stream_top_collaborations: "tracks",
}


def append_table_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Write the rows as a new Parquet file in the table's directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def inject_batch_failure(monkeypatch, batch_id: int, after_commit: bool) -> None:
    """Make the first table write of a batch fail, before or after it is committed."""
    original_write = Table._write

    def failing_write(table, df, retained_parts, expected_rows, metadata):
        if metadata["batch_id"] != batch_id or after_commit:
            original_write(table, df, retained_parts, expected_rows, metadata)
        if metadata["batch_id"] == batch_id:
            raise InterruptedError

    monkeypatch.setattr(Table, "_write", failing_write)


@pytest.mark.parametrize(
    "job", [catalogue.stream_numeric_profile, catalogue.stream_csv_ingest]
)
def test_replay_uses_multiple_batches_and_is_idempotent(
    spark, awkward, sparse, tmp_path, job
):
    job(spark, awkward, tmp_path)
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) > 1
    assert_same_rows(
        job(spark, awkward, tmp_path).toArrow(), expected_rows(job, awkward)
    )
    with pytest.raises(ValueError, match="new output folder"):
        job(spark, sparse, tmp_path)


def test_csv_files_are_ingested_exactly_once_on_batch_retry(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = tmp_path / "output"
    input_dir.mkdir()

    def ingest_file(name: str, text: str):
        (input_dir / name).write_text(text)
        ingested_df = catalogue.land_csv_files(spark, str(input_dir), str(output))
        return collect_tuples(ingested_df, "file_name", "number")

    assert ingest_file("first +100%.csv", "header\n1\n") == [("first +100%.csv", 1)]
    # Simulate a crash between writing a batch and committing it to the checkpoint.
    for commit_file in (output / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert ingest_file("second.csv", "header\n2\n") == [
        ("first +100%.csv", 1),
        ("second.csv", 2),
    ]


def test_batches_are_bounded_and_alerts_are_append_only(spark, tmp_path):
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    append_table_file(data_dir, "tracks", [{"album_name": "Weak", "popularity": 1}])
    for n in range(6):
        update = {
            "update_id": n,
            "track_id": "t",
            "album_name": "Weak",
            "popularity": 99,
        }
        append_table_file(data_dir, "track_updates", [update])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert feed.stream_breakthrough_alerts(spark, data_dir, output).count() == 6
    assert list(Table(spark, output / "table").facts["part_rows"].values()) == [1] * 6


def test_batch_writes_only_changed_lineups(spark, tmp_path):
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    for credits in ([f"A;B{n}" for n in range(50)], ["A"]):
        append_table_file(
            data_dir,
            "tracks",
            [{"artists": credit, "popularity": 1} for credit in credits],
        )
        ranking = catalogue.stream_top_collaborations(spark, data_dir, output)
    assert list(Table(spark, output / "totals").facts["part_rows"].values()) == [50, 1]
    assert ranking.count() == 10


def test_explicit_effect_stream_uses_no_python_udfs(spark, awkward, tmp_path, capsys):
    stream = replay_updates(spark, awkward, ["explicit", "popularity"], str(tmp_path))
    query = (
        feed.explicit_effect_writer(stream, str(tmp_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Pandas" not in plan and "Python" not in plan


def test_changelog_applies_only_newer_updates_and_is_idempotent(spark, tmp_path):
    def process_batch(batch_id: int, *rows) -> list[tuple]:
        batch = make_records(
            "update_id track_id track_genre fetched_at popularity", *rows
        )
        state_table = Table(spark, tmp_path)
        columns = ["track_id", "popularity"]
        return collect_tuples(
            build_changelog(
                make_updates_df(spark, batch), columns, state_table, batch_id
            )
        )

    first = (5, "t", "pop", feed_timestamp(hours=1), 10)
    unrated = (6, "", "pop", feed_timestamp(), None)
    invalid = [
        (7, None, "pop", feed_timestamp(), 1),
        (8, "t", None, feed_timestamp(), 1),
        (9, "t", "pop", None, 1),
    ]
    assert process_batch(0, first, first, unrated, *invalid) == [
        ("", None, 1),
        ("t", 10, 1),
    ]
    assert (
        process_batch(1, first, (10, "t", "pop", feed_timestamp(), 20))
        == process_batch(2)
        == []
    )
    newer = [
        (11, "t", "pop", feed_timestamp(hours=1), 30),
        (1, "", "pop", feed_timestamp(microseconds=1), 40),
    ]
    for _ in range(2):
        assert process_batch(3, *newer) == [
            ("", 40, 1),
            ("", None, -1),
            ("t", 10, -1),
            ("t", 30, 1),
        ]


def test_small_batches_do_not_shuffle_the_state_table(spark, tmp_path):
    def measure_batch_shuffle(batch_id: int, size: int) -> int:
        common_fields = {
            "track_genre": "pop",
            "fetched_at": feed_timestamp(days=batch_id),
        }
        batch = make_updates_df(
            spark, [{"track_id": str(n)} | common_fields for n in range(size)]
        )
        state_table = Table(spark, tmp_path)
        return measure_shuffle_bytes(
            spark, lambda: build_changelog(batch, ["removed"], state_table, batch_id)
        )

    backfill_bytes, _, incremental_bytes = map(
        measure_batch_shuffle, range(3), (20_000, 5, 5)
    )
    assert incremental_bytes < backfill_bytes / 20
    assert Table(spark, tmp_path).read().where("batch_id = 2").dropna().count() == 5


def test_resuming_aggregates_without_listing_state_raises(spark, awkward, tmp_path):
    Table(spark, tmp_path / "table").replace(spark.range(1), batch_id=0)
    with pytest.raises(StreamingQueryException, match="new output folder"):
        feed.stream_explicit_effect(spark, awkward, tmp_path)
