"""Tests for the command-line interface."""

import pytest

from linernotes.cli import main
from linernotes.jobs import JOBS
from linernotes.sources.outputs import RowCountError, Table
from tests.helpers import read_json_documents, read_json_lines, collect_tuples


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    assert all(summary.endswith(".") for _, summary in lines)


def test_describe_prints_signature_and_details_for_every_job(capsys):
    for name in JOBS:
        main(["describe", name])
        signature, _, *details = capsys.readouterr().out.split("\n\n")
        assert f"{name}(spark, data_dir" in signature and details


def test_save_option_writes_job_result(spark, sample, tmp_path):
    main(["run", "genre_popularity_ranking", sample, "--save", str(tmp_path)])
    expected = JOBS["genre_popularity_ranking"](spark, sample)
    assert collect_tuples(Table(spark, tmp_path).read()) == collect_tuples(expected)


def test_output_option_is_rejected_for_job_without_file_output(tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "genre_overlap", str(tmp_path), "--output", str(tmp_path)])


def test_options_are_passed_to_job(spark, sample, tmp_path):
    main(
        ["run", "top_collaborations", sample, "--output", str(tmp_path), "--set", "k=3"]
    )
    assert len(read_json_lines(tmp_path / "top_collaborations.json")) == 3


@pytest.mark.parametrize("option", ["unknown=1", "k", "k=three"])
def test_invalid_option_is_rejected(tmp_path, option):
    with pytest.raises(SystemExit):
        main(["run", "similar_tracks", str(tmp_path), "--set", option])


def test_input_files_can_be_imported_validated_and_landed(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "short.csv").write_text('header\n1,"two\nlines"\n')
    main(["import", str(input_dir), str(tmp_path / "data")])
    rejected_df = JOBS["quarantine_bad_records"](spark, str(tmp_path / "data"))
    assert collect_tuples(rejected_df, "file_name", "cell_count") == [("short.csv", 2)]

    main(["land", str(input_dir), str(tmp_path / "landed")])
    landed_df = spark.read.parquet(str(tmp_path / "landed" / "table"))
    assert collect_tuples(landed_df, "number", "track_id") == [(1, "two\nlines")]


def test_report_reflects_updated_csv_file(spark, tmp_path):
    csv_path = tmp_path / "listings.csv"
    output_dir = tmp_path / "out"

    def run_collaborations_report(*options):
        main(["report", str(csv_path), str(output_dir), *options])
        report = read_json_lines(output_dir / "results" / "top_collaborations.json")
        return [(record["artists"], record["popularity_diff"]) for record in report]

    csv_path.write_text("header\n1,t1,B;A,Album,Song,40\n")
    assert run_collaborations_report() == []
    csv_path.write_text("header\n1,t1,B;A,Album,Song,40\n2,t2,A,Album,Song,10\n")
    assert run_collaborations_report("--expected-rows", "2") == [("A;B", 30.0)]
    assert run_collaborations_report("--set", "k=0") == []
    with pytest.raises(RowCountError):
        run_collaborations_report("--expected-rows", "3")


def test_publish_applies_and_validates_options(spark, sparse, tmp_path):
    command = ["publish", f"{sparse}/tracks.parquet", str(tmp_path)]
    main([*command, "--set", "numeric=[]", "--set", "string=[]"])
    assert list(read_json_documents(tmp_path / "profiles")) == ["explicit"]
    with pytest.raises(SystemExit):
        main([*command, "--set", "unknown=1"])
