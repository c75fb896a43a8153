"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns the same integer ID to equal blocks.
Each text becomes a sequence of IDs, whose adjacent pairs are encoded in the same way until a single
ID remains. That ID and its level form the text's *content ID*. It is derived only from content
comparisons, so unlike a hash it has no accidental or adversarial collisions.

Each level halves the data, and the blocks themselves are shuffled only once.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.corpus import (
    WHITESPACE,
    keep_documents,
    text_hash,
    select_texts,
    work_tables,
)
from touchline.operators.combine import union_all
from touchline.sources.scratch import materialize, release_materialized

_BLOCK_ID_BYTES = 8
_BLOCK_IDS_PER_TASK = 1 << 36


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the document with the most code points in its original text. Ties are broken
    by the smallest ID, nulls last. Null, empty and blank texts form one group. Rows with the same
    ID and text count as one document.

    Returns one row per document: ``doc_id``, ``keep_id`` (the kept document's ID), ``group_size``,
    ``kept``, ``text_sha256`` of the text without whitespace, and ``text_hash``.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    content = F.col("text")
    for char in WHITESPACE:
        content = F.replace(content, F.lit(char))
    # Fields are ordered by precedence, so the minimum struct in a group is the document to keep.
    document = F.struct(
        (-F.length("text")).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        text_hash(),
        F.sha2("content", 256).alias("text_sha256"),
    )
    contents = select_texts(docs).withColumn("content", content.cast("binary"))

    with work_tables(docs.sparkSession) as persist:
        content_ids = persist(
            _assign_content_ids(
                contents.select(document.alias("document"), "content"), block_bytes
            )
        )
        aggregates = [
            F.min("document").alias("keeper"),
            F.count("*").alias("group_size"),
        ]
        # Materializing both sides of the join lets Spark split a skewed group across tasks.
        groups = persist(content_ids.groupBy("level", "name").agg(*aggregates))
    return content_ids.join(groups, ["level", "name"]).select(
        "document.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
        "document.text_sha256",
        "document.text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full input row for each document that ``find_exact_duplicates`` keeps."""
    return keep_documents(docs, find_exact_duplicates(docs).filter("kept"))


def _assign_content_ids(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each ``document`` to a single ID (``name``) and the ``level`` that produced it."""
    hex_ids = F.transform(
        "names", lambda block_id: F.lpad(F.hex(block_id), 2 * _BLOCK_ID_BYTES, "0")
    )
    packed_ids = F.unhex(F.array_join(hex_ids, "")).alias("content")
    finished = []
    for level in count():
        block_ids = _assign_block_ids(
            contents, 2 * _BLOCK_ID_BYTES if level else block_bytes
        )
        id_columns = [F.lit(level).alias("level"), F.col("names")[0].alias("name")]
        finished.append(
            block_ids.filter(F.size("names") == 1).select("document", *id_columns)
        )
        contents = block_ids.filter(F.size("names") > 1).select("document", packed_ids)
        if contents.isEmpty():
            return union_all(finished)


def _assign_block_ids(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``document`` with its block IDs (``names``), one ID per distinct block.

    Each batch first assigns local IDs and emits one copy of each block. A block shared by most
    documents therefore reaches the global sort once per batch, not once per document.
    """
    blocks = contents.select(
        "document",
        F.posexplode_outer(_split_into_blocks(block_bytes)).alias("place", "block"),
    )
    schema = blocks.withColumn("name", F.lit(None).cast("bigint")).schema
    local_ids = materialize(blocks.mapInArrow(_assign_local_block_ids, schema))

    global_id = (
        F.first("name")
        .over(Window.partitionBy("block").orderBy("name"))
        .alias("agreed")
    )
    id_mapping = local_ids.filter(F.col("block").isNotNull()).select("name", global_id)
    remapped_ids = id_mapping.filter(F.col("name") != F.col("agreed"))
    position_and_id = F.struct("place", F.coalesce("agreed", "name").alias("name"))
    block_ids = materialize(
        local_ids.join(remapped_ids, "name", "left")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(position_and_id))["name"].alias("names"))
    )
    release_materialized(local_ids)
    return block_ids


def _split_into_blocks(block_bytes: int) -> Column:
    """Split ``content`` into blocks. The last may be short; empty content gives one empty block."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(block_bytes)
    )
    return F.transform(
        starts, lambda start: F.substring(F.col("content"), start, F.lit(block_bytes))
    )


def _assign_local_block_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign IDs by dense rank within each batch, and null out all but each block's first copy."""
    id_offset = TaskContext.get().partitionId() * _BLOCK_IDS_PER_TASK
    for batch in batches:
        ranks = pc.rank(batch["block"], tiebreaker="dense").to_numpy().astype(np.int64)
        is_first = np.zeros(len(batch), bool)
        is_first[np.unique(ranks, return_index=True)[1]] = True
        blocks = pc.if_else(is_first, batch["block"], None)
        columns = [
            batch["document"],
            batch["place"],
            blocks,
            pa.array(id_offset + ranks),
        ]
        yield pa.record_batch(columns, [*batch.schema.names, "name"])
        id_offset += len(batch)
