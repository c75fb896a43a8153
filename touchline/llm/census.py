"""Compute the corpus-wide document frequency of every token in every document.

Shuffling one row per token would move many times the size of the corpus. Instead, documents are
hash-partitioned into *chunks* of a few megabytes, keyed by the ``lot`` column. Each chunk
pre-aggregates its token counts and sends one packed request to each *bucket* of the token space.
A bucket sums the counts and responds in each request's token order, so responses need neither
tokens nor document ids. A token that occurs in every document costs its bucket one entry per chunk.

Within a bucket, tokens are identified by 32 bits. Colliding tokens share their totals, so a count
can be too high but never too low, and is the same for all documents that contain the token.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import mix64, pack, find_run_starts, sorted_distinct, unpack
from touchline.llm.corpus import doc_id, get_first_row_per_key, text_hash, text_or_empty

CHUNK_BYTES = 6 << 20

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ROW_BYTES = 64
# Above this limit, each task processes several chunks sequentially.
_MAX_TASKS = 1 << 17
_UINT32_MAX = np.iinfo(np.uint32).max
_DOCUMENT_SCHEMA = "doc_id bigint, text_hash bigint, text binary"
_RESPONSE_SCHEMA = "lot bigint, bucket int, counts binary, holders binary"


class Lot(NamedTuple):
    """The deduplicated documents of one chunk, in deterministic order.

    ``ranks`` orders them by id, with nulls last. Text i is ``data[offsets[i]:offsets[i + 1]]``.
    """

    number: int
    doc_ids: pa.Array
    text_hashes: np.ndarray
    ranks: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Lot":
        """Build a chunk from its rows, sorting them so that input order does not matter."""
        is_null_id = table["doc_id"].is_null().to_numpy()
        ranks = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        hashes = table["text_hash"].to_numpy()
        order = np.lexsort((hashes, is_null_id, ranks))
        ids = table["doc_id"].take(order)
        texts = table["text"].take(order)
        return cls(
            table["lot"][0].as_py(), ids, hashes[order], ranks[order], *unpack(texts)
        )


class Tokens(NamedTuple):
    """Uniformly distributed 64-bit ``values``, with document indices and optional ``details``."""

    values: np.ndarray
    documents: np.ndarray
    details: object = None


class DocumentFrequencies(NamedTuple):
    """Per token in a chunk: its document frequency and the label of one document containing it."""

    counts: np.ndarray
    holders: np.ndarray


class CorpusChunks:
    """A corpus hash-partitioned into chunks. All steps of a query reuse one shuffle of the texts.

    Rows with the same id and text are one document. They are deduplicated within each batch before
    the shuffle and fully after it, so duplicates cannot skew chunk sizes.
    """

    def __init__(self, docs: DataFrame, lot_bytes: int = CHUNK_BYTES):
        df = docs.select(
            doc_id(), text_hash(), text_or_empty().cast("binary").alias("text")
        )
        [total_bytes] = df.agg(F.sum(F.length("text") + _ROW_BYTES)).first()
        self.total_bytes = total_bytes or 0
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(ceil(self.total_bytes / lot_bytes), n_partitions)
        df = df.mapInArrow(_deduplicate_within_batches, _DOCUMENT_SCHEMA)
        df = df.withColumn("lot", F.pmod(F.xxhash64(*_DOCUMENT_KEY), self.count))
        deduplicated = get_first_row_per_key(
            self._dealt(df, "lot"), ["lot", *_DOCUMENT_KEY], F.length("text")
        )
        self._lots = deduplicated.groupBy("lot")

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[Lot, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the chunks with ``other_df`` on ``lot`` and apply ``func`` to each group."""
        cogrouped = self._lots.cogroup(self._dealt(other_df, "lot").groupBy("lot"))
        return cogrouped.applyInArrow(
            lambda left, right: func(Lot.of(left), right), schema
        )

    def with_census(
        self,
        tokenize: Callable[[Lot], Tokens],
        func: Callable[[Lot, Tokens, DocumentFrequencies], pa.Table],
        schema: str,
        name_holders: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each chunk, its tokens and their corpus-wide document frequencies.

        ``tokenize`` runs twice, which is cheaper than storing its result. The document labels in
        ``holders`` are all zero unless ``name_holders`` is set.
        """
        n_buckets = self.count

        def build_requests(table: pa.Table) -> pa.Table:
            chunk = Lot.of(table)
            return _build_frequency_requests(
                chunk, tokenize(chunk), n_buckets, name_holders
            )

        def process_requests(requests: pa.Table) -> pa.Table:
            return _process_frequency_requests(requests, name_holders)

        def process_responses(chunk: Lot, responses: pa.Table) -> pa.Table:
            tokens = tokenize(chunk)
            inverse = np.unique(tokens.values, return_inverse=True)[1]
            responses = responses.sort_by("bucket")
            fields = [
                unpack(responses[name], np.uint32)[0][inverse]
                for name in DocumentFrequencies._fields
            ]
            return func(chunk, tokens, DocumentFrequencies(*fields))

        requests = self._lots.applyInArrow(
            build_requests, f"{_RESPONSE_SCHEMA}, tokens binary"
        )
        responses = (
            self._dealt(requests, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_requests, _RESPONSE_SCHEMA)
        )
        return self.meet(responses, process_responses, schema)

    def _dealt(self, df: DataFrame, id_col: str) -> DataFrame:
        """Repartition chunks or buckets round-robin by id. Hashing so few keys would cause skew."""
        typed_df = df.withColumn(id_col, F.col(id_col).cast("int"))
        return typed_df.repartitionById(min(self.count, _MAX_TASKS), id_col)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``doc_id`` and ``text_hash``."""
    for batch in batches:
        ids = batch["doc_id"]
        keys = [
            np.asarray(key)
            for key in (batch["text_hash"], ids.is_null(), ids.fill_null(0))
        ]
        order = np.lexsort(keys)
        first_indices = order[find_run_starts(*(key[order] for key in keys))]
        yield batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _build_frequency_requests(
    chunk: Lot, tokens: Tokens, n_buckets: int, name_holders: bool
) -> pa.Table:
    """Split a chunk's sorted distinct tokens and their counts into one request per bucket."""
    distinct, inverse = np.unique(tokens.values, return_inverse=True)
    token_doc_pairs = sorted_distinct(inverse << 32 | tokens.documents)
    token_starts = find_run_starts(token_doc_pairs >> 32)
    counts = np.diff(token_starts, append=len(token_doc_pairs)).astype(np.uint32)
    # Send only the low bits of the document's index in the chunk; the request has the chunk id.
    doc_indices = (token_doc_pairs[token_starts] * name_holders).astype(np.uint16)

    buckets = ((distinct >> 32) * n_buckets >> 32).astype(np.int32)
    bucket_starts = find_run_starts(buckets)
    offsets = np.append(bucket_starts, len(distinct))
    return pa.table(
        {
            "lot": np.full(len(bucket_starts), chunk.number),
            "bucket": buckets[bucket_starts],
            "counts": pack(counts, offsets),
            "holders": pack(doc_indices, offsets),
            "tokens": pack(distinct.astype(np.uint32), offsets),
        }
    )


def _process_frequency_requests(requests: pa.Table, name_holders: bool) -> pa.Table:
    """Sum the token counts of one bucket and return one response per request."""
    tokens, offsets = unpack(requests["tokens"], np.uint32)
    distinct, inverse = np.unique(tokens, return_inverse=True)
    totals = np.bincount(inverse, unpack(requests["counts"], np.uint32)[0]).clip(
        max=_UINT32_MAX
    )
    min_doc_labels = np.full(len(distinct), _UINT32_MAX, np.uint32)
    chunk_ids = np.repeat(requests["lot"].to_numpy().view(np.uint64), np.diff(offsets))
    doc_labels = mix64(chunk_ids << 16 | unpack(requests["holders"], np.uint16)[0])
    np.minimum.at(min_doc_labels, inverse, doc_labels.astype(np.uint32) * name_holders)
    return pa.table(
        {
            "lot": requests["lot"],
            "bucket": requests["bucket"],
            "counts": pack(totals.astype(np.uint32)[inverse], offsets),
            "holders": pack(min_doc_labels[inverse], offsets),
        }
    )
