"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Maps each record column to its WARC header.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "page_id": "X-Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def format_record(record: dict) -> bytes:
    """Serialize a response or revisit record, recomputing its length and block digest."""
    headers = {
        header: _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), str(record[column])
        )
        for column, header in _HEADERS.items()
        if record[column] is not None
    }
    headers["WARC-Payload-Digest"] = f"sha1:{record['payload_digest']}"
    if record["record_type"] == REVISIT:
        headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["Content-Type"] = "application/http; msgtype=response"
    return _serialize_record(
        headers, (record["http_head"] or b"") + (record["payload"] or b"")
    )


def format_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the warcinfo record that starts an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: touchline\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, skipping other types.

    A response's digest is computed from the payload that was read. Raises ``ValueError`` if the
    stream is truncated or is not a WARC archive.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _parse_headers(stream)
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("the archive ends inside a record")
        if headers.get("warc-type") in (RESPONSE, REVISIT):
            yield _record(headers, block)


def _digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    headers = {**headers, "WARC-Block-Digest": f"sha1:{_digest(block)}"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return head + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    lines: list[bytes] = []
    while (line := stream.readline()).strip():
        if line[:1] in b" \t" and lines:
            lines[-1] += b" " + line.strip()
        else:
            lines.append(line.strip())
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.lstrip(" \t") for name, _, value in fields}


def _record(headers: dict[str, str], block: bytes) -> dict:
    record = {
        column: headers.get(header.lower()) for column, header in _HEADERS.items()
    }
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    is_http = headers.get("content-type", "").startswith("application/http")
    head, separator, payload = (
        block.partition(_HEADER_TERMINATOR) if is_http else (b"", b"", block)
    )
    record["http_head"] = head + separator
    if record["record_type"] == RESPONSE:
        record.update(
            payload=payload, payload_bytes=len(payload), payload_digest=_digest(payload)
        )
    elif declared_digest := headers.get("warc-payload-digest"):
        record["payload_digest"] = declared_digest.rpartition(":")[2].upper()
    return record
