"""Serialize and parse response and revisit records in the WARC 1.1 format (ISO 28500)."""

import gzip
import hashlib
import io
import re
import string
from collections.abc import Iterator
from urllib.parse import quote

# Maps record columns to WARC header fields. WARC-Page-ID is this library's extension.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"


def encode_record(record: dict) -> bytes:
    """Serialize a record with a regenerated header, percent-encoding unsafe header characters."""
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    header = {
        field: quote(str(record[column]), safe=string.punctuation)
        for column, field in FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        header |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Truncated": "length"}
    header |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{field}: {value}\r\n" for field, value in header.items())
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def decode_records(archive: bytes) -> Iterator[dict]:
    """Yield responses and revisits from a plain or gzipped archive, skipping other record types."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        header = _read_header(stream)
        length = int(header.get("content-length", -1))
        if len(block := stream.read(length)) != length:
            raise ValueError("a record is cut short or has no length")
        if header.get("warc-type") in ("response", "revisit"):
            yield _parse_record(header, block)


def _read_header(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = []
    while (line := stream.readline()).strip():
        if line[:1] in b" \t" and lines:
            line = lines.pop().rstrip() + b" " + line.lstrip()
        lines.append(line)
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_record(header: dict[str, str], block: bytes) -> dict:
    record = {column: header.get(field.lower()) for column, field in FIELDS.items()}
    blank_line = block.startswith(b"HTTP/") and re.search(rb"\r?\n\r?\n|\Z", block)
    body_start = blank_line.end() if blank_line else 0
    return record | {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "http_headers": block[:body_start],
        "payload": block[body_start:] if record["record_type"] == "response" else None,
    }
