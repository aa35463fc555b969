"""Tests for CSV ingestion: parsing, bad-record quarantine, and the CSV-to-report pipeline."""

import csv
import io

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from linernotes.functions.cells import split_record
from linernotes.plans import ingest
from linernotes.schemas import LISTING_SCHEMA
from linernotes.sources import deliveries
from linernotes.sources.catalogue import read_export_records
from linernotes.sources.outputs import RowCountError, Table
from linernotes.streaming.catalogue import stream_csv_ingest
from tests.helpers import (
    assert_same_rows,
    expected_rows,
    collect_tuples,
    write_catalogue,
)

cells = st.text(st.sampled_from(list('",\n\r\\ a#é🎸\x00￿')), max_size=6)


def to_csv_record(row) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


@given(st.lists(st.tuples(cells, cells, cells), min_size=30, max_size=60))
@example([('"' * 20_000, "x," * 20_000, '\x00"')])
@hypothesis_settings(max_examples=15, deadline=None, derandomize=True, database=None)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, rows):
    numbered_rows = [(str(n), *row) for n, row in enumerate(rows)]
    records = [to_csv_record(row) for row in numbered_rows]
    df = spark.createDataFrame([(record,) for record in records], "text string")
    assert [
        tuple(row[0]) for row in df.select(split_record(df.text)).collect()
    ] == numbered_rows

    csv_path = tmp_path_factory.mktemp("cells") / "cells.csv"
    csv_path.write_bytes("\n".join(["header", *records, ""]).encode())
    schema = StructType.fromDDL("n int, a string, b string, c string")
    expected = [(n, *[cell or None for cell in row]) for n, row in enumerate(rows)]
    assert collect_tuples(deliveries.read_csv(spark, str(csv_path), schema)) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_maps_columns_by_position(spark, tmp_path, line_end):
    # Synthetic records, deliberately malformed.
    lines = [
        "other,names,entirely",
        "1,TRUE,0.5",
        "",
        "x,yes,1.5f",
        "3",
        "4,false,1e1,surplus",
    ]
    (tmp_path / "delivery.csv").write_bytes(line_end.join(lines).encode())
    schema = StructType.fromDDL("n int, flag boolean, score float")
    assert collect_tuples(deliveries.read_csv(spark, str(tmp_path), schema)) == [
        (1, True, 0.5),
        (3, None, None),
        (4, False, 10.0),
        (None, None, None),
    ]


def test_splitting_large_csv_into_chunks_preserves_rows(spark, awkward, tmp_path):
    records_df = read_export_records(spark, awkward)
    csv_files = deliveries.write_csv_files(
        records_df, str(tmp_path), records_per_piece=100
    )
    loaded_df = deliveries.read_csv(spark, csv_files.current)
    assert len(loaded_df.inputFiles()) == 4 * 6
    assert_same_rows(
        loaded_df.toArrow(), expected_rows(ingest.load_tracks_csv, awkward)
    )


def test_load_is_not_committed_on_row_count_mismatch(spark, tmp_path):
    # Synthetic input: the unclosed quote makes the next record part of the same field.
    lines = ["header", '1,"never closed', "2,lost"]
    records = [
        {"file_name": "a", "record_no": n, "raw_text": t} for n, t in enumerate(lines)
    ]
    data_dir = write_catalogue(tmp_path / "in", export_records=records)
    with pytest.raises(RowCountError):
        ingest.load_tracks_csv(spark, data_dir, tmp_path / "out")
    assert not Table(spark, tmp_path / "out" / "listings").exists


def test_every_record_is_either_accepted_or_quarantined(spark, awkward, tmp_path):
    rejected_df = ingest.quarantine_bad_records(spark, awkward, tmp_path)
    accepted_df = Table(spark, tmp_path / "accepted").read()
    loaded_df = ingest.load_tracks_csv(spark, awkward)
    assert (
        accepted_df.schema == LISTING_SCHEMA
        and accepted_df.exceptAll(loaded_df).isEmpty()
    )
    assert 0 < accepted_df.count() == loaded_df.count() - rejected_df.count()


@pytest.mark.parametrize("job", [ingest.load_tracks_csv, stream_csv_ingest])
def test_wide_records_drop_only_extra_fields(spark, tmp_path, job):
    def load_with_extra_fields(*extra_counts: int) -> list[tuple]:
        prefix = '1,"a,""b",Ana,Hits,Song,40,1000,true' + ",1" * 12 + ',"po,p"'
        lines = [
            "header",
            *(prefix + ",x" * count for count in extra_counts),
            "2," + "y" * 300_000,
        ]
        records = [
            {"file_name": "a", "record_no": n, "raw_text": t}
            for n, t in enumerate(lines)
        ]
        data_dir = write_catalogue(
            tmp_path / str(extra_counts[0]), export_records=records
        )
        return collect_tuples(job(spark, data_dir))

    assert load_with_extra_fields(
        20_981, 2 * deliveries.MAX_CELLS
    ) == load_with_extra_fields(0, 0)
