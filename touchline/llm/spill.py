"""Disk-backed arrays for data that does not fit in executor memory.

Like Spark's own spill files, the backing files are stored in the executor's local directories and
are private to one task, which is simply retried on failure. The files are anonymous, so they are
deleted when their arrays are released.
"""

import mmap
import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# Maximum number of disk array elements that any step holds in memory.
BLOCK = 1 << 16


def iter_block_slices(length: int) -> Iterator[slice]:
    """Iterate over consecutive slices of at most ``BLOCK`` elements."""
    return (
        slice(start, min(start + BLOCK, length)) for start in range(0, length, BLOCK)
    )


def disk_array(length: int, dtype: type) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped from a file if it is longer than one block."""
    if length <= BLOCK:
        return np.zeros(length, dtype)
    with _create_spill_file() as file:
        file.truncate(length * np.dtype(dtype).itemsize)
        return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


class Spool:
    """An append-only builder for a disk-backed array whose length is not known in advance."""

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._file = _create_spill_file()
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        """Append values to the spool."""
        self._file.write(np.ascontiguousarray(values, self._dtype))
        self.length += len(values)

    def finish(self) -> np.ndarray:
        """Close the spool and return its contents as an array."""
        with self._file as file:
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0) if self.length else b"", self._dtype
            )


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
