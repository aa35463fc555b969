"""Tests for output storage: atomic writes, JSON serialisation, and the scratch directory."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from linernotes.plans import ingest, reporting
from linernotes.sources import scratch
from linernotes.sources.outputs import MERGE_AT_LEAST, RowCountError, Table
from linernotes.sources.results import ResultFolder
from tests.helpers import (
    read_json_documents,
    read_json_lines,
    settings,
    collect_tuples,
    write_catalogue,
)


def test_table_supports_self_overwrite_and_append(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id")).append(spark.range(1))
    assert collect_tuples(Table(spark, tmp_path).read()) == [(0,), (10,), (11,)]


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("mine")
    table = Table(spark, tmp_path).replace(spark.range(2))
    paths_before = sorted(tmp_path.iterdir())
    with pytest.raises(RowCountError):
        table.replace(spark.range(5), expected_rows=4)
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(0, 5, 1, 1).filter("assert_true(id < 4, 'midway') IS NULL")
        )
    assert collect_tuples(Table(spark, tmp_path).read()) == [(0,), (1,)]
    assert sorted(tmp_path.iterdir()) == paths_before


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1))
    spark.range(9).write.parquet(str(tmp_path / "v000002-0badc0de"))
    assert Table(spark, tmp_path).read().count() == 1
    Table(spark, tmp_path).replace(spark.range(3))
    assert Table(spark, tmp_path).read().count() == 3


def test_finds_latest_commit_among_thousands_of_versions(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1))
    for version in range(997_000, 1_000_000):
        (tmp_path / f"v{version}-0badc0de").mkdir()
    Table(spark, tmp_path).replace(spark.range(2))
    table = Table(spark, tmp_path)
    assert table.facts["version"].startswith("v1000000-") and table.read().count() == 2


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nothing").read()


def test_replaces_only_specified_partitions(spark, tmp_path):
    def make_daily_df(text, *days):
        return spark.createDataFrame(
            [(day, text) for day in days], "day int, text string"
        )

    table = Table(spark, tmp_path).replace_partitions(
        make_daily_df("old", 1, 2, 3, 12), "day"
    )
    table.replace_partitions(make_daily_df("new", 1, 2), "day", [2, 3])
    assert collect_tuples(table.read()) == [(1, "old"), (2, "new"), (12, "old")]


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(1000))
    base_files = set(table.read().inputFiles())
    for n in range(12):
        table.upsert(spark.range(995 + n, 996 + n, 1, 1), lambda df: df.distinct())
    assert base_files < set(table.read().inputFiles()) and len(table.parts) <= 6
    assert table.read().distinct().count() == 1007
    for _ in range(MERGE_AT_LEAST):
        table.upsert(spark.range(1000), lambda df: df.distinct())
    assert (
        base_files.isdisjoint(table.read().inputFiles())
        and table.read().distinct().count() == 1007
    )


def test_failed_or_interrupted_writes_are_not_visible_to_readers(spark, tmp_path):
    folder = ResultFolder(spark, tmp_path)
    folder.write_records("ids.json", spark.range(2), recipe="first")
    with pytest.raises(Exception, match="midway"):
        failing_df = spark.range(0, 5, 1, 1).filter(
            "assert_true(id < 4, 'midway') IS NULL"
        )
        folder.write_records("ids.json", failing_df, recipe="second")
    assert not list((tmp_path / "_publishing" / "unfinished").iterdir())
    spark.range(9).write.json(str(tmp_path / "_publishing" / "unfinished" / "killed"))
    assert collect_tuples(spark.read.json(str(tmp_path), recursiveFileLookup=True)) == [
        (0,),
        (1,),
    ]
    assert [
        folder.rows_made_from("ids.json", fingerprint)
        for fingerprint in ("first", "second")
    ] == [2, None]


def test_overwriting_result_invalidates_previous_fingerprint(spark, tmp_path):
    folder = ResultFolder(spark, tmp_path)
    for fingerprint in ("first", "second"):
        folder.write_document("note.json", {"from": fingerprint}, fingerprint)
    assert [folder.rows_made_from("note.json", fp) for fp in ("first", "second")] == [
        None,
        1,
    ]
    superseded = read_json_documents(tmp_path / "_publishing" / "superseded")
    assert list(superseded.values()) == [{"from": "first"}]
    with pytest.raises(ValueError, match="cannot be named"):
        folder.write_document("../outside.json", {})


def test_only_staged_tables_can_be_released(spark, tmp_path):
    staged_df = scratch.stage(spark.range(5))
    table = Table(spark, tmp_path).replace(spark.range(5))
    files = [Path(file.removeprefix("file:")) for file in staged_df.inputFiles()]
    scratch.release_staged(staged_df, staged_df, table.read())
    assert (
        files and not any(file.exists() for file in files) and table.read().count() == 5
    )


def test_export_preserves_nulls_and_unicode_and_overwrites_previous_output(
    spark, tmp_path
):
    output_dir = tmp_path / "export"
    ingest.export_tracks_json(
        spark, write_catalogue(tmp_path / "a", tracks=[{}, {}]), output_dir
    )
    tracks = [{"artists": "Zoë;Ёж;🎸", "album_name": ""}]
    ingest.export_tracks_json(
        spark, write_catalogue(tmp_path / "b", tracks=tracks), output_dir
    )

    assert spark.read.json(str(output_dir / "tracks.json")).count() == 1
    assert spark.read.json(str(output_dir), recursiveFileLookup=True).count() == 1
    (part_file,) = (output_dir / "tracks.json").glob("part-*")
    text = part_file.read_text(encoding="utf-8")
    assert '"artists":"Zoë;Ёж;🎸","album_name":"","track_name":null' in text
    assert len(json.loads(text)) == 21


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (reporting.top_collaborations, lambda r: -r["count"]),
        (reporting.tempo_sweet_spot, lambda r: (r["track_genre"], r["tempo_range"])),
        (reporting.explicit_effect_by_genre, lambda r: r["track_genre"] or ""),
        (reporting.longest_danceable_tracks, lambda r: -r["duration_min"]),
        (reporting.valence_by_popularity_bin, lambda r: r["popularity_bin"] or 0),
        (
            reporting.consistent_artists,
            lambda r: (r["stddev_popularity"], -r["avg_popularity"]),
        ),
    ],
)
def test_reports_are_sorted_across_part_files(spark, sample, tmp_path, job, order):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df = job(spark, sample, tmp_path)
    records = read_json_lines(tmp_path / f"{job.__name__}.json")
    assert len(records) == report_df.count() > 1 and records == sorted(
        records, key=order
    )


def test_genre_families_are_written_as_one_document(spark, sample, tmp_path):
    rows = reporting.instrumental_vs_vocal_genres(spark, sample, tmp_path).collect()
    (document,) = read_json_documents(tmp_path).values()
    assert list(document) == ["instrumental_genres", "vocal_heavy_genres", "conclusion"]
    assert [document[row.family]["genres"] for row in rows] == [
        row.genres for row in rows
    ]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df, metrics = scratch.materialize_with_metrics(
        scratch.stage, spark.range(5), rows=F.count("*")
    )
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert metrics == {"rows": 5} and all(
        checkpoint_dir in file for file in staged_df.inputFiles()
    )


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(make_mock_session("yarn", None))
    configured_session = make_mock_session("yarn", "hdfs:///shared")
    scratch.get_scratch_folder(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
