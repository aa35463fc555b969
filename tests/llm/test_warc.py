import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PythonException

from linernotes.llm import jobs, warc
from linernotes.llm.warc_format import decode_records
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import run_reference_sql, prose, with_colliding_columns

# Synthetic pages. The shared HTML contains text that looks like a WARC record header.
SHARED_HTML = f"<p>é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n{prose(1, 40)}</p>"
PAGES = [
    *((n, f"http://example.com/{n}", SHARED_HTML) for n in range(30, 10, -1)),
    (1, None, None),
    (2, "http://example.com/a b\r\nWARC-Type: revisit", ""),
    (3, "http://example.com/é", "x" * 99),
    (4, "http://example.com/é", "x" * 99),
    (5, "http://example.com/", "é" * 50),
    (6, "http://example.com/", "é" * 50),
    (7, "http://example.com/long", "long " * 3_500_000),
]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_sample_matches_reference_sql(spark, sample):
    expected = run_reference_sql(jobs.archive_pages, sample, "pages")
    assert_same_rows(jobs.archive_pages(spark, sample).toArrow(), expected)


def test_deduplicated_payloads_round_trip(spark, tmp_path, no_broadcast):
    pages_df = with_colliding_columns(
        pages(spark, PAGES), "payload", "date", "record_id"
    )
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(pages_df)),
        archive_dir,
        records_per_file=9,
    )
    stored_df = warc.read_archives(spark, archive_dir)
    assert stored_df.filter("payload IS NULL").count() == 20
    assert stored_df.select("record_id").distinct().count() == len(PAGES)
    original_page_ids = {6: 5} | dict.fromkeys(range(12, 31), 11)
    resolved_df = warc.resolve_revisits(stored_df)
    assert collect_tuples(
        resolved_df, "page_id", "payload", "original_page_id"
    ) == sorted(
        (n, (html or "").encode(), original_page_ids.get(n)) for n, _, html in PAGES
    )


def test_each_record_is_a_gzip_member_with_valid_header(spark, tmp_path):
    records = warc.deduplicate(warc.build_response_records(pages(spark, PAGES[:2])))
    warc.write_archives(
        records.coalesce(1).sortWithinPartitions("page_id"), str(tmp_path / "out")
    )
    (archive_path,) = (tmp_path / "out").glob("part-*.warc.gz")
    remaining_bytes = archive_path.read_bytes()
    headers = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        raw_header, _, body = decompressor.decompress(remaining_bytes).partition(
            b"\r\n\r\n"
        )
        header = dict(re.findall(r"\n(.+?): ([^\r]*)", raw_header.decode()))
        block = body[:-4]
        assert (
            decompressor.eof
            and raw_header.startswith(b"WARC/1.1\r\n")
            and body.endswith(b"\r\n\r\n")
        )
        assert int(header["Content-Length"]) == len(block)
        assert (
            header["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        remaining_bytes = decompressor.unused_data
        headers.append(header)
    response, revisit = headers
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.com/29"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]


def test_deduplicates_archives_across_crawls(spark, tmp_path):
    for name, rows in (("a", PAGES[:5]), ("b", PAGES[5:10])):
        records = warc.deduplicate(warc.build_response_records(pages(spark, rows)))
        warc.write_archives(records, str(tmp_path / "crawls" / name))
    warc.deduplicate_archives(
        spark, str(tmp_path / "crawls" / "*"), str(tmp_path / "merged")
    )
    merged_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "merged"))
    )
    assert collect_tuples(merged_df, "page_id", "original_page_id", "payload") == [
        (n, 21 if n > 21 else None, SHARED_HTML.encode()) for n in range(21, 31)
    ]


def test_handles_null_ids_duplicate_rows_and_orphaned_revisits(spark):
    rows = [
        (None, "a", SHARED_HTML),
        (2, "b", SHARED_HTML),
        (2, "b", SHARED_HTML),
        (3, "c", SHARED_HTML),
    ]
    records = warc.deduplicate(warc.build_response_records(pages(spark, rows)))
    expected_types = [
        (2, "response"),
        (2, "response"),
        (3, "revisit"),
        (None, "revisit"),
    ]
    assert (
        collect_tuples(warc.resolve_revisits(records), "page_id", "record_type")
        == expected_types
    )
    orphaned_df = warc.resolve_revisits(records.filter("record_type = 'revisit'"))
    assert (
        collect_tuples(orphaned_df, "payload", "original_page_id") == [(None, None)] * 2
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.archive_pages(spark, str(tmp_path)).count() == 0


def test_decodes_third_party_archives_and_raises_on_truncation(spark, tmp_path):
    archive = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.com/\r\n"
        b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    )
    (record,) = decode_records(archive)
    assert (record["target_uri"], record["payload"]) == ("http://example.com/", b"body")
    # Deliberately truncate the archive.
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(archive[:-7]))
    with pytest.raises(PythonException, match="broken.warc.gz is damaged"):
        warc.read_archives(spark, str(tmp_path)).count()
