"""Tests for WARC serialization, revisit records and round trips. All pages are synthetic."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import in_order, collect_sorted_rows
from touchline.llm import queries, warc
from touchline.llm.warc_format import parse_records

FETCHED_AT = datetime(2026, 6, 1, tzinfo=UTC)
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "https://example.com/a", WARC_LIKE_PAYLOAD),
    (7, "https://example.com/b c\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (None, "https://example.com/ü", WARC_LIKE_PAYLOAD),
    (4, "", None),
    (5, "https://example.com/empty", ""),
    (6, "https://example.com/long", "<p>long</p>" * 600_000),
    (8, "https://example.com/twice", "twice"),
    (8, "https://example.com/twice", "twice"),
]


def pages_table(rows):
    fields = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    for conflicting_column in ("payload", "record_id", "date"):
        table = table.append_column(conflicting_column, table["url"])
    return table


def report(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in set(rows)]
    expected = []
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *dedup_fields))
    return in_order(expected)


@pytest.fixture
def responses(spark):
    return warc.build_response_records(
        spark.createDataFrame(pages_table(PAGES)), FETCHED_AT
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_query_reports_archived_responses_and_revisits(spark, tmp_path, rows):
    pq.write_table(pages_table(rows), tmp_path / "pages.parquet")
    assert collect_sorted_rows(
        queries.archive_revisits(spark, str(tmp_path))
    ) == report(rows)


def test_deduplicated_archive_round_trip_preserves_payloads(responses, tmp_path):
    original_archives_df = warc.write_archives(responses, str(tmp_path / "plain"))
    records_df = warc.deduplicate(warc.read_archives(original_archives_df))
    deduplicated_archives_df = warc.write_archives(
        records_df, str(tmp_path / "slim copy"), file_bytes=1
    )
    assert collect_sorted_rows(deduplicated_archives_df, "n_records") == [(1,)] * len(
        set(PAGES)
    )
    restored = collect_sorted_rows(
        warc.resolve_revisits(warc.read_archives(deduplicated_archives_df)),
        "page_id",
        "payload",
    )
    assert restored == in_order(
        (page_id, (html or "").encode()) for page_id, _, html in set(PAGES)
    )


def test_each_record_is_a_gzip_member_with_recomputed_headers(responses, tmp_path):
    deduplicated_df = warc.deduplicate(responses.filter("page_id IN (1, 7)"))
    warc.write_archives(
        deduplicated_df.coalesce(1).sortWithinPartitions("page_id"), str(tmp_path)
    )
    [archive_path] = tmp_path.iterdir()
    data, records = archive_path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        header_bytes, _, block = (
            decompressor.decompress(data)
            .removesuffix(b"\r\n\r\n")
            .partition(b"\r\n\r\n")
        )
        headers = dict(
            line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
        )
        digest = b32encode(hashlib.sha1(block).digest()).decode()
        assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{digest}",
        )
        records.append(headers)
        data = decompressor.unused_data

    assert [record["WARC-Type"] for record in records] == [
        "warcinfo",
        "revisit",
        "response",
    ]
    _, revisit, response = records
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    with pytest.raises(ValueError, match="ends inside a record"):
        list(parse_records(io.BytesIO(gzip.decompress(archive_path.read_bytes())[:-9])))
    with pytest.raises(FileExistsError):
        warc.write_archives(deduplicated_df, str(tmp_path))


def test_dedup_skips_small_payloads_and_orphan_revisits_stay_unresolved(responses):
    revisits_df = warc.deduplicate(responses, min_payload_bytes=1).filter(
        "record_type = 'revisit'"
    )
    actual = collect_sorted_rows(
        warc.resolve_revisits(revisits_df), "page_id", "refers_to", "payload"
    )
    assert actual == [(1, None, None), (3, None, None), (None, None, None)]
