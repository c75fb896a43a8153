"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = self._hadoop("Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(raw_path)
        self._is_own = False
        self.path: str = self._root.toString()

    def uri(self) -> str:
        """Return the path as a URI, with special characters escaped."""
        return self._root.toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._root.depth()

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._fs.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._fs.isDirectory(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def visible_names(self) -> list[str]:
        """Return the entry names, excluding the hidden ones that table readers skip."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under the folder."""
        return self._fs.exists(self._hadoop_path(self._root, relative_path))

    def touch(self, relative_path: str) -> None:
        """Create an empty file under the folder if it does not exist."""
        self._fs.createNewFile(self._hadoop_path(self._root, relative_path))

    def copy_in(self, source_path: str, name: str) -> str:
        """Copy a file on the same file system into the folder and return the destination path."""
        source = self._hadoop_path(source_path)
        dest = self._hadoop_path(self._root, name)
        self._hadoop("FileUtil").copy(
            self._fs, source, self._fs, dest, False, self._fs.getConf()
        )
        return dest.toString()

    def move_in(self, source_path: str, name: str) -> None:
        """Move a file on the same file system to ``name`` in the folder, overwriting if present."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._root.toUri(), self._fs.getConf()
        )
        context.rename(
            self._hadoop_path(source_path), self._hadoop_path(self._root, name), options
        )

    def claim(self) -> None:
        """Take ownership of a folder that does not exist yet, allowing this object to delete it."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._is_own = True

    def remove_own(self) -> None:
        """Delete the folder if this object claimed it; otherwise do nothing."""
        if self._is_own:
            self._fs.cancelDeleteOnExit(self._root)
            self._fs.delete(self._root, True)
            self._is_own = False

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        self.claim()
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a new hidden staging subfolder and delete it on exit."""
        staging = Folder(self._spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        staging.create_temporary()
        try:
            yield staging
        finally:
            staging.remove_own()

    def _hadoop(self, name: str) -> object:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
