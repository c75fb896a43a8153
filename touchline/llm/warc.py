"""Deduplicated WARC archives: each payload is stored once and duplicates become revisit records.

Record DataFrames follow ``RECORD_SCHEMA``. Revisits are identified from headers alone, which are
shuffled by payload digest and joined to the original record for that digest. Payloads are never
shuffled by digest, so a page that was fetched a billion times does not skew a single task.

Tasks open archives through PyArrow, so they must be on a file system that PyArrow can access.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import ascii_uppercase, digits

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.warc_format import (
    RESPONSE,
    REVISIT,
    format_warcinfo,
    format_record,
    parse_records,
)
from touchline.sources.folders import Folder
from touchline.sources.scratch import materialize

RECORD_SCHEMA = """
    record_type string, record_id string, page_id bigint, url string, date string,
    payload_digest string, payload_bytes bigint, original_id string, original_url string,
    original_date string, http_head binary, payload binary"""

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 3
_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20


def build_response_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and a null id stays
    null. Record ids are derived from the content, so duplicate rows produce identical records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.sha1(payload).alias("sha1"),
        payload.alias("payload"),
    )
    null_string = F.lit(None).cast("string")
    return captures.withColumns(
        {
            "record_type": F.lit(RESPONSE),
            "record_id": _record_id(
                F.to_json(F.struct("page_id", "url", "date", "sha1"))
            ),
            "payload_digest": _base32(F.col("sha1")),
            "payload_bytes": F.length("payload").cast("bigint"),
            "original_id": null_string,
            "original_url": null_string,
            "original_date": null_string,
            "http_head": F.format_string(
                _HTTP_HEADER_TEMPLATE, F.length("payload")
            ).cast("binary"),
        }
    ).select(StructType.fromDDL(RECORD_SCHEMA).names)


def deduplicate(responses: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep one response per payload and convert the rest to revisits that reference it.

    The response with the largest ``page_id`` is kept; nulls sort lowest and the record id breaks
    ties. Payloads below ``min_payload_bytes`` stay responses. Duplicate records are returned once.
    """
    capture = F.struct("page_id", "record_id", "url", "date")
    eligible_df = responses.where(F.col("payload_bytes") >= min_payload_bytes)
    # Materialize both sides of the join so that Spark can split a skewed digest across tasks.
    headers = materialize(
        eligible_df.select("payload_digest", capture.alias("capture"))
    )
    original = F.max("capture").alias("original")
    originals = materialize(headers.groupBy("payload_digest").agg(original))
    revisits = (
        headers.join(originals, "payload_digest")
        .select("capture.record_id", "original")
        .where(F.col("record_id") != F.col("original.record_id"))
        .dropDuplicates(["record_id"])
    )

    row_number = F.row_number().over(
        Window.partitionBy("record_id").orderBy("payload_digest")
    )
    unique_responses = responses.withColumn("repeat", row_number).where(
        F.col("repeat") == 1
    )
    is_response = F.col("original").isNull()
    rewritten_df = unique_responses.join(revisits, "record_id", "left").withColumns(
        {
            "record_type": F.when(is_response, RESPONSE).otherwise(REVISIT),
            "original_id": F.col("original.record_id"),
            "original_url": F.col("original.url"),
            "original_date": F.col("original.date"),
            "payload": F.when(is_response, F.col("payload")),
        }
    )
    return rewritten_df.select(StructType.fromDDL(RECORD_SCHEMA).names)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes`` and ``payload`` from the response it references.

    ``refers_to`` is that response's ``page_id``. All three stay null for a revisit whose original
    is missing or has a different digest. ``records`` is read twice, so it should be materialized.
    """
    is_response = F.col("record_type") == RESPONSE
    originals = records.where(is_response).select(
        F.col("record_id").alias("source_id"),
        "payload_digest",
        F.struct("page_id", "payload_bytes", "payload").alias("source"),
    )
    # Responses join to themselves, which also avoids skew from a null join key.
    source_id = F.when(is_response, F.col("record_id")).otherwise(F.col("original_id"))
    resolved_df = records.withColumn("source_id", source_id).join(
        materialize(originals.dropDuplicates(["source_id", "payload_digest"])),
        ["source_id", "payload_digest"],
        "left",
    )
    return resolved_df.withColumns(
        {
            "payload_bytes": F.col("source.payload_bytes"),
            "payload": F.col("source.payload"),
            "refers_to": F.when(~is_response, F.col("source.page_id")),
        }
    ).select(*StructType.fromDDL(RECORD_SCHEMA).names, "refers_to")


def write_archives(
    records: DataFrame, folder: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``.warc.gz`` files, with one gzip member per record, into an empty or new folder.

    Returns the manifest: each file's ``path``, ``n_records`` and ``n_bytes``. Files are moved to
    their final path only when complete, and a retried task overwrites its earlier attempt's files.
    """
    target = Folder(records.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(offset, _BATCH_ROWS).to_pylist()
        )
        for file_index, first_row in enumerate(rows):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
            )
            warcinfo = format_warcinfo(name, first_row["date"])
            members = chain(
                [warcinfo, format_record(first_row)], map(format_record, rows)
            )
            n_members, n_bytes = _write_file(uri, name, members, file_bytes)
            yield pa.record_batch(
                {
                    "path": [f"{uri}/{name}"],
                    "n_records": [n_members - 1],
                    "n_bytes": [n_bytes],
                }
            )

    return materialize(
        records.mapInArrow(
            write_partition, "path string, n_records bigint, n_bytes bigint"
        )
    )


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Stream records from the plain or gzipped archives whose URIs are in ``path``.

    If ``payloads`` is false, payloads are still read, measured and hashed, but returned as null.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for uri in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with io.BufferedReader(fs.open_input_stream(path), _BATCH_BYTES) as stream:
                for record in parse_records(stream):
                    buffer.append(record if payloads else {**record, "payload": None})
                    buffered_bytes += record.get("payload_bytes", 0)
                    if len(buffer) == _BATCH_ROWS or buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    paths = manifest.select("path").dropna()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(read_partition, schema)


def _write_file(
    uri: str, name: str, members: Iterator[bytes], max_bytes: int
) -> tuple[int, int]:
    """Write gzip members until ``max_bytes`` is reached; return the member count and file size."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    n_members = n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for member in members:
            n_members += 1
            n_bytes += file.write(gzip.compress(member, _COMPRESSION_LEVEL, mtime=0))
            if n_bytes >= max_bytes and n_members > 1:
                break
    fs.move(temp_path, f"{folder}/{name}")
    return n_members, n_bytes


def _record_id(name: Column) -> Column:
    """Build a name-based UUID (version 3) formatted for WARC headers."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    parts = [
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    base32hex = F.concat(*[F.lpad(part, 8, "0") for part in parts])
    return F.translate(
        base32hex, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )
