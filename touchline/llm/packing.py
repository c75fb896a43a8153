"""Sequence packing: concatenate documents and split them into fixed-length training sequences.

The token stream is never collected in one place. The first pass tokenises each input partition and
writes it out with partition-relative offsets. A prefix sum over the partition totals gives each
partition's global offset, and the second pass splits each document into chunks at sequence
boundaries. No tokens are shuffled, and only the last sequence can be short.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import slice_batches_by_bytes, pack
from touchline.llm.corpus import doc_id, text_or_empty
from touchline.llm.tokenizing import (
    TOKEN_DTYPE,
    BatchTokenizer,
    read_tokenizer_definition,
)
from touchline.sources.scratch import materialize

# Limits the broadcast table of partition offsets to about a million pairs of integers.
_MAX_PARTITIONS = 1 << 20
_BATCH_BYTES = 4 << 20
_TOKEN_BYTES = TOKEN_DTYPE.itemsize


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into sequences without gaps.

    Returns one boundary record per chunk: ``doc_id``, the chunk's ``start`` within the document's
    token ids, its ``length`` and ``ids``, the document's total ``doc_tokens``, and the chunk's
    ``sequence_id`` and ``offset`` within that sequence.

    Documents are packed in read order, including duplicate rows and rows with a null id. Null or
    empty text produces only ``end_id``.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    # Materialise the first pass so that document positions are stable across later task retries.
    tokens_df = materialize(
        _tokenize(docs, read_tokenizer_definition(tokenizer_path), end_id)
    )
    partition_totals_df = tokens_df.groupBy("part").agg(
        F.sum("doc_tokens").alias("total")
    )
    running_total = F.sum("total").over(Window.orderBy("part"))
    partition_offsets_df = partition_totals_df.select(
        "part", (running_total - F.col("total")).alias("base")
    )
    positioned_df = tokens_df.join(
        F.broadcast(partition_offsets_df), "part"
    ).withColumn("first", F.expr("base + position"))

    doc_start = F.col("first")
    sequence_ids = F.expr(
        f"sequence(first DIV {sequence_length}, (first + doc_tokens - 1) DIV {sequence_length})"
    )

    def build_chunk(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        start = F.greatest(sequence_start, doc_start) - doc_start
        length = (
            F.least(sequence_start + sequence_length - doc_start, F.col("doc_tokens"))
            - start
        )
        ids = F.substring(
            "ids",
            (start * _TOKEN_BYTES + 1).cast("int"),
            (length * _TOKEN_BYTES).cast("int"),
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            F.col("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (doc_start + start - sequence_start).alias("offset"),
        )

    return positioned_df.select(
        "doc_id", F.inline(F.transform(sequence_ids, build_chunk))
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is padded to the full length, unless its own length is a power of two.
    ``boundaries`` lists each chunk's offset, length, document id and start, for attention masks.
    """
    chunk_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        ids,
        F.lit(sequence_length * _TOKEN_BYTES),
        F.lit(pad_id.to_bytes(_TOKEN_BYTES, "little")),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(docs: DataFrame, tokenizer_definition: str, end_id: int) -> DataFrame:
    """Return each document's token ``ids``, partition (``part``) and ``position`` within it."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = BatchTokenizer(tokenizer_definition)
        position = 0
        for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "position": position + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pack(ids, offsets),
                }
            )
            position += len(ids)

    schema = "doc_id bigint, position bigint, doc_tokens bigint, ids binary"
    valid_text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    input_df = docs.select(doc_id(), valid_text).coalesce(_MAX_PARTITIONS)
    return input_df.mapInArrow(tokenize_batches, schema).withColumn(
        "part", F.spark_partition_id()
    )
