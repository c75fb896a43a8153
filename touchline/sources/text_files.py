"""Distributed reads and writes of text files with explicit file names."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import temporary_settings
from touchline.sources.folders import Folder

_BUFFER_BYTES = 64 * 1024
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_text_files(chunks: DataFrame, folder: str, footer: str = "") -> int:
    """Write UTF-8 files under ``folder`` and return the number of files written.

    ``chunks`` has the columns ``path`` (relative), ``piece_no`` and ``text``. Each file contains
    its chunks in ``piece_no`` order, followed by ``footer`` unless they are all empty.

    Spark's built-in writers cannot set file names, so tasks write through Arrow's file systems.
    Each file is streamed from a sorted partition without being held in memory, and is renamed to
    its final path only once complete, which makes task retries idempotent.
    """
    spark = chunks.sparkSession
    # Arrow uses the s3 scheme in place of Hadoop's s3a.
    root = Folder(spark, folder).uri().replace("s3a://", "s3://", 1)

    # These functions use nothing from the package, so executors need not have it installed.
    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield each file's path and text per batch, as a zero-copy slice of the batch's buffer."""
        for batch in batches:
            paths, texts = pc.run_end_encode(batch["path"]), batch["text"].cast(
                pa.large_binary()
            )
            _, offsets, data = texts.buffers()
            offsets = memoryview(offsets).cast("q")[texts.offset :]
            bounds = pairwise(offsets[row] for row in [0, *paths.run_ends.to_pylist()])
            for path, (start, end) in zip(paths.values.to_pylist(), bounds):
                yield path, data[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root)
        file_count = 0
        for path, blocks in groupby(iter_blocks(batches), key=itemgetter(0)):
            final_path = f"{base_path}/{path}"
            temp_path = f"{dirname(final_path)}/.{uuid4().hex}"
            fs.create_dir(dirname(final_path))
            with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
                if sum(stream.write(block) for _, block in blocks):
                    stream.write(footer.encode())
            fs.move(temp_path, final_path)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    sorted_chunks = chunks.repartition("path").sortWithinPartitions("path", "piece_no")
    counts = sorted_chunks.select("path", "text").mapInArrow(
        write_partition, "files bigint"
    )
    return counts.agg(F.sum("files")).first()[0] or 0


def read_text_files(
    spark: SparkSession, folder: str, pattern: str, **options: object
) -> DataFrame:
    """Read the files under ``folder`` whose names match a glob pattern.

    Each row has a relative ``path`` as an array of components, a ``text`` and a ``position`` that
    orders the rows within a file, by ``split`` first. ``options`` go to Spark's text reader.
    """
    root = Folder(spark, folder)
    lines = _load_files(spark, root, pattern, format="text", **options)
    split_offset = F.col("_metadata.file_block_start")
    position = F.struct(split_offset.alias("split"), F.monotonically_increasing_id())
    return lines.select(
        _get_relative_path_parts(root, F.col("_metadata.file_path")).alias("path"),
        position.alias("position"),
        F.col("value").alias("text"),
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the relative ``path`` of each non-empty file under ``folder`` matching a name glob."""
    root = Folder(spark, folder)
    files = _load_files(spark, root, pattern, format="binaryFile")
    return files.select(
        F.array_join(_get_relative_path_parts(root, F.col("path")), "/").alias("path")
    )


def _load_files(
    spark: SparkSession, root: Folder, pattern: str, **options: object
) -> DataFrame:
    # By default Spark starts a task per subfolder, which costs far more than the listing itself.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    with temporary_settings(spark, {_LISTING_TASKS_SETTING: listing_tasks}):
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
        return reader.load(root.path, **options)


def _get_relative_path_parts(root: Folder, uri: Column) -> Column:
    parts = F.split(F.regexp_replace(uri, "^[^/]+(//[^/]*)?/", ""), "/")
    return F.slice(parts, root.depth() + 1, F.size(parts))
