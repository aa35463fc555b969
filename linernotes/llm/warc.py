"""Read, write and deduplicate WARC archives, storing duplicate payloads as revisit records.

Records follow ``RECORD_SCHEMA``. A revisit has no payload and references its original through the
three ``refers_to`` columns. Payloads are never truncated, and empty input produces an archive with
no records.
"""

import gzip
import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linernotes.llm.batches import (
    rows_to_batches,
    batches_to_rows,
    configure_arrow_batch_size,
)
from linernotes.llm.rows import nest_columns
from linernotes.llm.warc_format import FIELDS, decode_records, encode_record
from linernotes.operators.skew import join_lookup
from linernotes.sources.files import FileSystem
from linernotes.sources.scratch import stage

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(FIELDS, pa.string())
    | {"page_id": pa.int64(), "http_headers": pa.binary(), "payload": pa.binary()}
)

# Below this size, the revisit header overhead exceeds the payload bytes saved.
MIN_REVISIT_BYTES = 100

RECORDS_PER_FILE = 50_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_COMPRESSION_LEVEL = 4
_MAX_CONCURRENT_RENAMES = 32
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_response_records(pages: DataFrame, date: Column | None = None) -> DataFrame:
    """Build one response per row from ``page_id``, ``url`` and ``html``, dropping other columns.

    ``date`` is the capture time as an ISO 8601 string. Null html becomes an empty payload, and a
    null url becomes ``about:blank``. Record ids are hashes, so duplicate rows produce identical
    records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    responses = pages.select(
        F.lit("response").alias("record_type"),
        (
            F.lit(UNKNOWN_DATE) if date is None else F.nvl(date, F.lit(UNKNOWN_DATE))
        ).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.col("page_id").cast("long"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
        *(
            F.lit(None).cast("string").alias(f"refers_to_{key}")
            for key in ("id", "uri", "date")
        ),
        F.format_string(_HTTP_HEADERS, F.length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    record_id = _record_id("page_id", "target_uri", "date", "payload_digest")
    return responses.withColumn("record_id", record_id).select(*RECORD_SCHEMA.names)


def deduplicate(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Convert responses with a duplicate payload of at least ``min_bytes`` to revisit records.

    Only headers are shuffled to find the originals. The original for each payload is the first
    response ordered by ``page_id`` (nulls last), date and record id. Exact duplicates of the
    original also remain responses. Each revisit gets a new record id.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    originals = (
        records.where(is_eligible)
        .groupBy("payload_digest")
        .agg(
            F.min(_dedup_sort_key("target_uri")).alias("original"),
            F.count("*").alias("captures"),
        )
        .where("captures > 1")
        .drop("captures")
    )
    is_duplicate = is_eligible & (F.col("original.record_id") != F.col("record_id"))
    updates = {
        "record_type": F.lit("revisit"),
        "record_id": _record_id("record_id", "original.record_id"),
        "refers_to_id": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(None),
    }
    return (
        join_lookup(records.select(*RECORD_SCHEMA.names), originals, ["payload_digest"])
        .withColumns(
            {c: F.when(is_duplicate, v).otherwise(F.col(c)) for c, v in updates.items()}
        )
        .select(*RECORD_SCHEMA.names)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its original to restore ``columns`` and add ``original_page_id``.

    Revisits without a ``refers_to_id`` are matched by payload digest. Unmatched revisits keep their
    null values. ``records`` is read three times, so it should be staged.
    """
    reference = F.coalesce("refers_to_id", "payload_digest")
    join_key = F.when(F.col("record_type") == "revisit", reference).alias("link")
    candidates = records.where("record_type = 'response'").select(
        F.explode(F.array("record_id", "payload_digest")).alias("link"),
        _dedup_sort_key(*columns).alias("original"),
    )
    originals = (
        join_lookup(
            candidates, records.select(join_key).dropna().distinct(), ["link"], "semi"
        )
        .groupBy("link")
        .agg(F.min("original").alias("original"))
    )
    record = F.col("row").withField("original_page_id", F.col("original.page_id"))
    for column in columns:
        record = record.withField(
            column, F.coalesce(f"original.{column}", f"row.{column}")
        )
    joined = join_lookup(nest_columns(records, join_key), originals, ["link"])
    return joined.select(record.alias("row")).select("row.*")


def write_archives(
    records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``*.warc.gz`` files to a new directory, with one gzip member per record.

    Uses Spark's text writer, so any supported file system works and failed tasks leave no partial
    output. That writer always appends a line separator, so each gzip member's trailing zero byte is
    stripped and written as the separator instead. No file spans more than one partition.
    """
    configure_arrow_batch_size(records.sparkSession)
    members = records.select(*RECORD_SCHEMA.names).mapInArrow(
        _compress_records, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    fs = FileSystem(records.sparkSession, path)
    stems = [f"{path}/{name[:-4]}" for name in fs.names(path) if name.endswith(".txt")]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda stem: fs.rename(f"{stem}.txt", f"{stem}.warc.gz"), stems))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read responses and revisits from the ``*.warc`` and ``*.warc.gz`` files in a directory.

    Each task holds the raw bytes of one file at a time. A corrupt file raises an error that
    includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Rewrite ``source`` archives to ``target``, deduplicating payloads of at least ``min_bytes``.

    Existing revisits are resolved first so that no revisit ends up referencing another revisit.
    """
    resolved = resolve_revisits(stage(read_archives(spark, source)))
    has_payload = F.isnotnull("payload")
    null_references = {f"refers_to_{key}": F.lit(None) for key in ("id", "uri", "date")}
    updates = null_references | {"record_type": F.lit("response")}
    responses = resolved.withColumns(
        {c: F.when(has_payload, v).otherwise(F.col(c)) for c, v in updates.items()}
    )
    write_archives(deduplicate(responses, min_bytes), target)


def _dedup_sort_key(*extra_columns: str) -> Column:
    page_id_is_null = F.isnull("page_id").alias("unnumbered")
    return F.struct(page_id_is_null, "page_id", "date", "record_id", *extra_columns)


def _record_id(*columns: str) -> Column:
    """Build a version 8 UUID from a hash of ``columns``, deterministic across task retries."""
    digest = F.sha2(F.concat_ws("\n", *columns), 256)
    pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compress(record: dict) -> dict:
        data = gzip.compress(encode_record(record), _COMPRESSION_LEVEL, mtime=0)
        # A gzip member ends with its uncompressed size (little-endian). From 16 MiB the last byte
        # can be nonzero, so append an empty member to guarantee a trailing zero byte.
        if data[-1]:
            data += gzip.compress(b"", mtime=0)
        return {"member": data[:-1]}

    return rows_to_batches(
        map(compress, batches_to_rows(batches)), pa.schema({"member": pa.binary()})
    )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in batches_to_rows(batches, at_once=1):
        try:
            yield from rows_to_batches(decode_records(file["content"]), RECORD_SCHEMA)
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"{file['path']} is damaged: {error}") from error
