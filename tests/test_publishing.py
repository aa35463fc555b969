"""Tests for publishing all profiles and reports: restarts, option changes and cleaning impact."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from linernotes.operators.differences import compare_rows
from linernotes.plans import ingest, publishing, reporting
from linernotes.reports import (
    GENRE_REPORTS,
    REPORT_KEYS,
    REPORTS,
    compute_genre_aggregates,
)
from linernotes.schemas import LISTING_SCHEMA
from linernotes.sources.catalogue import read_tracks
from linernotes.sources.files import FileSystem
from tests.helpers import (
    assert_same_rows,
    with_row_counter,
    read_json_documents,
    expected_rows,
    get_file_mtimes,
    read_json_lines,
    make_records,
    collect_tuples,
    write_catalogue,
)

DOCUMENT_REPORT = "instrumental_vs_vocal_genres"


def as_catalogue(folder: Path, tracks) -> str:
    write_catalogue(folder)
    pq.write_table(tracks.select(LISTING_SCHEMA.names), folder / "tracks.parquet")
    return str(folder)


def read_published_records(output: Path) -> dict[str, list]:
    """Return the records of each published output, with floats rounded to 9 significant digits."""

    def normalize_record(line: bytes) -> str:
        return repr(json.loads(line, parse_float=lambda text: f"{float(text):.9g}"))

    return {
        path.name: sorted(
            normalize_record(line)
            for file in (path.glob("part-*") if path.is_dir() else [path])
            for line in file.read_bytes().splitlines()
        )
        for subdir in ("profiles", "results")
        for path in (output / subdir).glob("[!.]*")
    }


def test_run_all_reports_resumes_after_failure_and_is_idempotent(
    spark, sample, tmp_path, monkeypatch
):
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        if target.endswith(("/tempo_sweet_spot.json", "/tempo.json")):
            raise InterruptedError
        original_rename(fs, source, target)

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", failing_rename)
        publishing.run_all_reports(spark, sample, output)
    mtimes_before_restart = get_file_mtimes(output)
    summary = collect_tuples(publishing.run_all_reports(spark, sample, output))
    mtimes_after_restart = get_file_mtimes(output)
    assert mtimes_before_restart.items() < mtimes_after_restart.items()
    assert collect_tuples(publishing.run_all_reports(spark, sample, output)) == summary
    assert get_file_mtimes(output) == mtimes_after_restart

    publishing.run_all_reports(spark, sample, tmp_path / "undisturbed")
    assert read_published_records(output) == read_published_records(
        tmp_path / "undisturbed"
    )

    loaded = expected_rows(ingest.load_tracks_csv, sample)
    catalogue = as_catalogue(tmp_path / "loaded", loaded)
    counts = {"profile_all_columns": 20}
    for name in REPORTS:
        expected = expected_rows(getattr(reporting, name), catalogue)
        counts[name] = expected.num_rows
        if name != DOCUMENT_REPORT:
            path = str(output / "results" / f"{name}.json")
            published_df = spark.read.json(path, from_arrow_schema(expected.schema))
            assert_same_rows(published_df.toArrow(), expected)
    assert summary == sorted(
        (name, loaded.num_rows, count) for name, count in counts.items()
    )
    assert len(read_json_documents(output / "profiles")) == 20


def test_full_run_reuses_up_to_date_preview_outputs(spark, sample, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    rows = collect_tuples(publishing.publish_reports(spark, sample, tmp_path))
    preview, full = (
        {path: rest for run, path, *rest in rows if run == n} for n in (1, 2)
    )
    ranking_path = "results/top_collaborations.json"
    assert (len(preview), len(full)) == (11, 28)
    assert (preview.pop(ranking_path), full.pop(ranking_path)) == (
        ["created", 25],
        ["replaced", 10],
    )
    published = read_published_records(tmp_path)
    for path, (status, record_count) in full.items():
        assert status == ("kept" if path in preview else "created")
        assert record_count == len(published[Path(path).name])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_option_change_rebuilds_one_report_and_input_change_rebuilds_all(
    spark, tmp_path
):
    output = tmp_path / "out"

    def publish_and_get_written_paths(**options) -> set[str]:
        mtimes_before = get_file_mtimes(output)
        log = publishing.publish_table(
            spark,
            f"{tmp_path}/tracks.parquet",
            output,
            numeric=[],
            string=[],
            **options,
        )
        modified = [
            file.relative_to(output)
            for file, _ in get_file_mtimes(output).items() - mtimes_before.items()
        ]
        paths = {
            path
            for path, status in collect_tuples(log, "path", "status")
            if status != "kept"
        }
        assert paths == {
            "/".join(file.parts[:2])
            for file in modified
            if file.parts[1][-5:] == ".json"
        }
        return paths

    write_catalogue(tmp_path, tracks=[{"popularity": 15}])
    assert len(publish_and_get_written_paths()) == 9
    defaults = {"breakthrough_tracks": {"above": 80}, "tempo_sweet_spot": {"k": 5}}
    assert publish_and_get_written_paths(thresholds=defaults) == set()
    assert publish_and_get_written_paths(
        thresholds={"valence_by_popularity_bin": {"width": 5}}
    ) == {"results/valence_by_popularity_bin.json"}
    write_catalogue(tmp_path, tracks=[{"popularity": 15}, {}])
    assert len(publish_and_get_written_paths()) == 9
    with pytest.raises(ValueError, match="no reports named"):
        publish_and_get_written_paths(thresholds={"typo": {}})


def test_compare_rows_handles_nulls_nan_and_tolerance(spark):
    nan = float("nan")
    schema = "key string, x double, y int"
    old = [
        (None, nan, None),
        ("a", 0.0, 1),
        ("b", 1.0, 1),
        ("c", nan, 1),
        ("d", None, None),
    ]
    new = [
        (None, nan, None),
        ("a", -0.0, 1),
        ("b", 1.05, 2),
        ("c", 1.0, None),
        ("D", None, None),
    ]
    dfs = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    assert collect_tuples(
        compare_rows(*dfs, ["key"], tolerance=0.1).drop("old", "new")
    ) == [
        ("D", "added", []),
        ("a", "same", []),
        ("b", "changed", ["y"]),
        ("c", "changed", ["x", "y"]),
        ("d", "dropped", []),
        (None, "same", []),
    ]


def test_cleaning_impact_matches_diff_of_raw_and_cleaned_reports(
    spark, sample, tmp_path
):
    def differs(a, b) -> bool:
        are_close = (
            isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 0.000001
        )
        return repr(a) != repr(b) and not are_close

    cleaned_dir = as_catalogue(
        tmp_path / "clean", expected_rows(ingest.clean_catalogue, sample)
    )
    impact_rows = publishing.cleaning_impact_on_reports(
        spark, sample, tmp_path / "out"
    ).collect()
    assert sorted(row.report_name for row in impact_rows) == sorted(REPORTS)
    for name, *metrics in impact_rows:
        raw, clean = (
            {
                tuple(row[key] for key in REPORT_KEYS[name]): row
                for row in expected_rows(getattr(reporting, name), folder).to_pylist()
            }
            for folder in (sample, cleaned_dir)
        )
        matched = raw.keys() & clean.keys()
        changes = [
            {c for c in raw[key] if differs(raw[key][c], clean[key][c])}
            for key in matched
        ]
        diff_counts = [
            len(raw) - len(matched),
            len(clean) - len(matched),
            sum(map(bool, changes)),
        ]
        changed_columns = sorted(set().union(*changes))
        assert metrics == [
            len(raw),
            len(clean),
            *diff_counts,
            changes.count(set()),
            changed_columns,
        ]
        diff_rows = read_json_lines(tmp_path / "out" / f"{name}.json")
        assert len(diff_rows) == sum(diff_counts) and all(
            row["raw"] != row["clean"] for row in diff_rows
        )


def test_genre_reports_and_cleaning_share_one_scan(spark, sample, monkeypatch):
    tracks, rows_read = with_row_counter(read_tracks(spark, sample))
    monkeypatch.setattr(publishing, "read_tracks", lambda *_: tracks)
    publishing.cleaning_impact_on_reports(spark, sample).collect()
    assert rows_read.value <= 10 * read_tracks(spark, sample).count()


@pytest.mark.parametrize("name", GENRE_REPORTS)
def test_report_from_shared_genre_aggregates_matches_reference_sql(
    spark, awkward, tmp_path, name
):
    tracks_with_nulls = make_records(
        "track_genre popularity acousticness danceability",
        *[("folk", 10, 0.9, 0.9)] * 2,
        ("folk", None, 0.0, 0.9),
        ("unrated", None, 0.9, 0.9),
        (None, 50, 0.9, 0.9),
    )
    empty_dir = write_catalogue(tmp_path / "empty")
    for folder in (
        awkward,
        write_catalogue(tmp_path / "gaps", tracks=tracks_with_nulls),
        empty_dir,
    ):
        tracks = read_tracks(spark, folder)
        report = REPORTS[name](tracks, per_genre=compute_genre_aggregates(tracks))
        assert_same_rows(
            report.toArrow(), expected_rows(getattr(reporting, name), folder)
        )


def test_differences_are_counted_during_write(spark, tmp_path, capsys):
    tracks = make_records(
        "track_genre explicit popularity", *[(None, True, 5)] * 2, ("pop", None, None)
    )
    impact_df = publishing.cleaning_impact_on_reports(
        spark, write_catalogue(tmp_path, tracks=tracks)
    )
    impact_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    impact = {name: metrics for name, *metrics in impact_df.collect()}
    assert impact["explicit_effect_by_genre"] == [2, 2, 0, 0, 1, 1, ["explicit_count"]]
    assert impact["top_collaborations"] == [0, 0, 0, 0, 0, 0, []]
