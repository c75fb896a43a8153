"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UINT64_MASK = (1 << 64) - 1


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Scramble unsigned 64-bit values, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB & _UINT64_MASK
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where consecutive stretches of the given lengths start, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... counted afresh in each of the consecutive stretches of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indices at which any column differs from the row before, the first row included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed.nonzero()[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, ascending. For hashes, sorting is several times faster than np.unique."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs, in order, that half-open spans cover. Spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gap]), np.append(ends[:-1][gap], ends[-1:])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """One binary value for each stretch ``values[offsets[i]:offsets[i + 1]]``, without copying."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``pack``: all values of a binary column, and the offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a column exceeds ``max_bytes`` by less than one row in each."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for first, last in pairwise(
            [*find_run_starts(starts // max_bytes), len(batch)]
        ):
            yield batch.slice(first, last - first)
