"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A local rename overwrites its target instead of failing, so lock across the existence check and the rename.
_RENAME_LOCK = Lock()


class Folder:
    """A folder on any file system or object store that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._fs.makeQualified(self._path).getName()

    def beside(self, name: str) -> Folder:
        """Return the sibling folder ``name``."""
        return Folder(
            self._spark,
            self._path_class(
                self._fs.makeQualified(self._path).getParent(), name
            ).toString(),
        )

    def child(self, name: str) -> Folder:
        """Return the subfolder ``name``."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename the folder. The target must not exist, because Hadoop would move the folder inside it."""
        with _RENAME_LOCK:
            if target.exists() or not self._fs.rename(self._path, target._path):
                raise OSError(f"{self.path} could not be renamed to {target.path}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit. Nothing else is ever deleted."""
        child = Folder(self._spark, f"{self.path}/temporary-{uuid4().hex}")
        child.create()
        try:
            yield child.path
        finally:
            self._fs.delete(child._path, True)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def last_name(self, suffix: str) -> str | None:
        """Return the last of the :meth:`names` ending in ``suffix``, without fetching the others from the JVM."""
        entries = self._matching(f"*{suffix}")
        return entries[-1].getPath().getName() if entries else None

    def count(self, pattern: str) -> int:
        """Count the entries whose names match a Hadoop glob."""
        return len(self._matching(pattern))

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def _matching(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._fs.globStatus(
                self._path_class(f"{_escape_glob(self.path)}/{pattern}")
            )
            or ()
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._fs.open(self._path_class(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_class(self._path, f".{name}.{uuid4().hex}")
        target_path = self._path_class(self._path, name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        with _RENAME_LOCK:
            if self._fs.exists(target_path) or not self._fs.rename(
                temp_path, target_path
            ):
                raise FileExistsError(
                    f"{target_path.toString()} was written by someone else"
                )


def to_literal_path(uri: str) -> str:
    """Decode a file URI listed by Spark and escape glob characters so that readers match only that file."""
    return _escape_glob(unquote(uri))


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
