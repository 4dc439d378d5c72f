"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop file system, so they work on any storage Spark can access, with
the same credentials.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession

_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether an existing path is a folder."""
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names_in(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
        self._published.add(path)

    def withdraw(self, path: str) -> None:
        """Delete a file published by this instance. Raise ``KeyError`` for any other path."""
        self._published.remove(path)
        self._system.delete(self._path(path), False)


class RunFolder:
    """A uniquely named folder under ``parent`` for this run's output.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._files = FileSystem(spark, parent)
        self.name = prefix + uuid4().hex
        self.path = f"{parent}/{self.name}"

    def move_into(self, parent: str) -> None:
        """Atomically move the completed folder into ``parent``."""
        fs = self._files._system
        hadoop_path = self._files._path
        fs.mkdirs(hadoop_path(parent))
        if not fs.rename(hadoop_path(self.path), hadoop_path(f"{parent}/{self.name}")):
            raise OSError(f"Could not move {self.path} into {parent}")
        self.path = f"{parent}/{self.name}"

    def discard(self) -> None:
        """Recursively delete the folder."""
        self._files._system.delete(self._files._path(self.path), True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tickfold-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> RunFolder:
    """Return a new scratch folder in shared storage, with ``purpose`` in its name."""
    return RunFolder(
        spark, _scratch_parent.get() or shared_folder(spark), f"tickfold-{purpose}-"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Nest this thread's new scratch folders under one parent that is deleted when the block exits.

    Lazy results depend on their scratch folders, so write them out before leaving the block.
    """
    folder = create_scratch_folder(spark, "scope")
    token = _scratch_parent.set(folder.path)
    try:
        yield
    finally:
        _scratch_parent.reset(token)
        folder.discard()
