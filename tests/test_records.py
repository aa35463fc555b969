"""Tests for splitting CSV files into raw records with multiple tasks per file."""

import random

import pytest
from pyspark.errors import PySparkException

from linernotes.schemas import EXPORT_RECORD_SCHEMA
from linernotes.sources import records
from tests.helpers import settings, collect_tuples

# Synthetic fields. The last one spans several input splits and looks like many records.
CSV_FIELDS = [
    "plain",
    "",
    "é🎸",
    '"a,b"',
    '""""',
    '"x\r\n\ny"',
    '"\n"',
    '"' + '1,""2""\n' * 300 + '"',
]


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield


def test_records_are_preserved_across_split_boundaries(spark, tmp_path):
    rng, expected = random.Random(0), []
    for name, line_end in (("a +1%.csv", "\n"), ("b.csv", "\r\n")):
        raw_records = [
            ",".join(rng.choices(CSV_FIELDS[:-1], k=rng.randrange(5)))
            for _ in range(300)
        ]
        raw_records[150] = CSV_FIELDS[-1]
        (tmp_path / name).write_bytes(
            "".join(text + line_end for text in raw_records).encode()
        )
        expected += [
            (name, record_no, text) for record_no, text in enumerate(raw_records)
        ]

    records_df = records.read_records(spark, str(tmp_path))
    assert records_df.schema.simpleString() == EXPORT_RECORD_SCHEMA.simpleString()
    rows = collect_tuples(records_df)
    assert sorted(row[1:] for row in rows) == expected
    assert len({row[0] for row in rows}) == len(expected)


def test_unclosed_quote_raises_instead_of_consuming_rest_of_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "MAX_QUOTED_LINES", 50)
    # The unclosed quote is synthetic test data.
    (tmp_path / "broken.csv").write_text('header\n1,12" mix\n' + "2,sound\n" * 500)
    with pytest.raises(PySparkException, match="broken.csv has an unclosed quote"):
        records.read_records(spark, str(tmp_path)).collect()
