"""Small-file operations on any file system that Spark is configured to access."""

import fcntl
import os
import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Run ID included in the name of every file or folder that this process writes and may delete.
RUN_MARK = uuid.uuid4().hex[:16]

_LEASE_IS_HELD = ("AlreadyBeingCreatedException", "RecoveryInProgressException")


def new_managed_name() -> str:
    """Return a unique name for a file or folder that ``Folder.discard`` is allowed to delete."""
    return f"{RUN_MARK}-{uuid.uuid4().hex[:16]}"


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = self._hadoop_class("Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()
        self._is_posix = self.path.startswith("file:")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def made(self) -> Self:
        """Create this folder if it does not exist, and return it."""
        self._fs.mkdirs(self._at(""))
        return self

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """List the direct children of ``name``, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = map(
            posixpath.basename, self._names(self._fs.listStatus(self._at(name)))
        )
        return [child for child in names if not child.startswith(("_", "."))]

    def glob(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, including hidden ones."""
        return self._names(self._fs.globStatus(self._at(pattern)))

    def read_text(self, name: str = "") -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create or overwrite a file with ``content``."""
        # Bypass local checksum files, which cannot be updated atomically with the data file.
        fs = self._fs.getRawFileSystem() if self._is_posix else self._fs
        temp_path = self._at(
            posixpath.join(posixpath.dirname(name), f"_{new_managed_name()}")
        )
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        if not fs.rename(temp_path, self._at(name)):
            # On HDFS, renaming over an existing file requires the OVERWRITE option.
            rename_enum = self._hadoop_class("Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop_class("FileContext").getFileContext(
                fs.getUri(), fs.getConf()
            )
            context.rename(temp_path, self._at(name), options)

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, which determines its processing order in a stream."""
        self._fs.setTimes(self._at(name), epoch_millis, -1)

    def copy(self, name: str, target: "Folder") -> None:
        """Copy a file or folder to the new location ``target``."""
        self._hadoop_class("FileUtil").copy(
            self._fs,
            self._at(name),
            target._fs,
            target._at(""),
            False,
            False,
            self._fs.getConf(),
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self.exists(parent := posixpath.dirname(target)):
            self._fs.mkdirs(self._at(parent))
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {self / source} to {self / target}")

    def discard(self, name: str) -> bool:
        """Delete a file or folder created by this process. Return False for any other name."""
        if RUN_MARK not in posixpath.basename(name):
            return False
        self._fs.delete(self._at(name), True)
        return True

    def temporary_child(self) -> str:
        """Create a subfolder that is deleted when Spark exits, and return its path."""
        name = new_managed_name()
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return self / name

    @contextmanager
    def locked(self, name: str) -> Iterator[None]:
        """Acquire and hold a blocking file lock. The file system releases it if the holder dies."""
        if not self._is_posix:
            with closing(self._lease(name)):
                yield
            return
        path = (self / name).removeprefix("file:")
        # Check existence first, so a file created concurrently is not mistaken for a read-only one.
        is_writable = not os.path.exists(path) or os.access(path, os.W_OK)
        with open(path, "ab" if is_writable else "rb") as lock_file:
            fcntl.flock(lock_file, fcntl.LOCK_EX if is_writable else fcntl.LOCK_SH)
            yield

    def _lease(self, name: str):
        """Open a file for writing, retrying until its single-writer HDFS lease is acquired."""
        path = self._at(name)
        while True:
            try:
                return (
                    self._fs.append(path)
                    if self.exists(name)
                    else self._fs.create(path, False)
                )
            except Py4JJavaError as error:
                if not any(cause in str(error) for cause in _LEASE_IS_HELD):
                    raise
                time.sleep(0.2)

    def _names(self, statuses) -> list[str]:
        """Return the sorted relative paths of file statuses, fetched from the JVM in bulk."""
        if not statuses:
            return []
        paths = self._hadoop_class("FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.removeprefix(self / "") for path in joined.split("\0"))

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _at(self, name: str):
        return self._hadoop_path(self / name)
