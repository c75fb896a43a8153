"""Predefined corpus queries, each applying one operator to a whole table in ``data_dir``.

The queries return digests and counts, which are small enough to store and compare between runs.
Call the operators directly for the underlying texts, spans, ids and files.
"""

import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    exact_dedup,
    jaccard,
    licenses,
    packing,
    pii,
    quality,
    secrets,
    substring_dedup,
    subwords,
    warc,
)
from touchline.llm.expressions import filter_spans_by_kind, span_list
from touchline.llm.pii_examples import load_starter_examples
from touchline.sources.scratch import materialize, create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus, ``documents.parquet``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, using regex patterns and the starter tagger."""
    tagger = pii.train_tagger(load_starter_examples(spark))
    spans_df = pii.scan_personal_data(read_documents(spark, data_dir), tagger)
    return _build_span_report(spans_df, pii.PATTERN_KINDS)


def subword_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and verify by decoding."""
    docs = read_documents(spark, data_dir)
    model_path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = subwords.encode(docs, model_path, dropout=0.1, seed=0, verify=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, using regex patterns and entropy."""
    spans_df = secrets.scan_secrets(read_documents(spark, data_dir))
    return _build_span_report(spans_df, list(secrets.PATTERNS))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and how closely they match."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    deduplicated_df = substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir), 50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measurements, failure bitmask, and base and standard policy results."""
    ledger = quality.build_ledger(read_documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        *leading_cols,
        (~quality.passes_policy(quality.BASE)).alias("base_failed"),
        quality.passes_policy(quality.STANDARD).alias("kept"),
        F.lit(quality.STANDARD.version).alias("policy_version"),
        *[name for name in ledger.columns if name not in leading_cols],
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to WARC with deduplicated payloads, and report on the records read back."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    records_df = warc.deduplicate(
        warc.build_response_records(pages_df, datetime.now(UTC)), min_payload_bytes=0
    )
    manifest = warc.write_archives(records_df, create_scratch_folder(spark))
    archived_df = materialize(warc.read_archives(manifest, payloads=False))
    return warc.resolve_revisits(archived_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, sequence_length=2048
    )
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 85% on 4-word shingles."""
    docs = read_documents(spark, data_dir)
    return jaccard.find_near_duplicates(docs, shingle_words=4, percent=85).drop(
        "text_hash"
    )


def _build_span_report(spans_df: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the model-independent pattern spans, followed by all spans."""
    spans = F.col("spans")
    count_cols = [
        F.size(filter_spans_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in pattern_kinds
    ]
    digest = F.sha2(span_list(filter_spans_by_kind(spans, pattern_kinds)), 256).alias(
        "base_sha256"
    )
    return spans_df.select(
        "doc_id", *count_cols, digest, span_list(spans).alias("spans")
    )
