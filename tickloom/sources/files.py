"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> Any:
    """Look up a class by its fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions directly under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.partition("=")[2] for name in names if name.startswith(f"{column}=")
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under ``path`` and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def try_acquire_lock(spark: SparkSession, path: str) -> bool:
    """Try to create an empty lock file atomically. Only the caller that creates it gets ``True``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    fs.mkdirs(hadoop_path.getParent())
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system uses check-then-create, which is not atomic.
        return fs.pathToFile(hadoop_path).createNewFile()
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError as error:
        if not re.search("FileAlreadyExists|AlreadyBeingCreated", str(error)):
            raise
        return False
    return True


def release_lock(spark: SparkSession, lock_path: str) -> None:
    """Delete a lock file that the caller created with ``try_acquire_lock``."""
    fs, hadoop_path = _get_fs_and_path(spark, lock_path)
    fs.delete(hadoop_path, False)


def get_file_version(spark: SparkSession, path: str) -> int | None:
    """Return the file's modification time as its version, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        return fs.getFileStatus(hadoop_path).getModificationTime()
    except Py4JJavaError as error:
        if "FileNotFoundException" not in str(error):
            raise
        return None


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging path under ``parent``, deleted on success and otherwise kept for recovery."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    yield staging_dir
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.delete(hadoop_path, True)


class JsonStateFile:
    """A small JSON file for persisting state, such as job progress.

    A file that is missing or was truncated by a crash reads as ``None``. Writes are not atomic,
    so only store state that is safe to lose during a write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._file_system, self._path = _get_fs_and_path(spark, path)

    def exists(self) -> bool:
        """Return whether the state file exists."""
        return self._file_system.exists(self._path)

    def read(self) -> Any:
        """Return the stored value, or ``None`` if the file is missing or corrupt."""
        if not self.exists():
            return None
        io_utils = _get_java_class(self._spark, "org.apache.commons.io.IOUtils")
        try:
            with closing(self._file_system.open(self._path)) as stream:
                content = io_utils.toByteArray(stream)
            return json.loads(content)
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if not re.search("ChecksumException|EOFException", str(error)):
                raise
            return None

    def write(self, value: Any) -> None:
        """Overwrite the stored value."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
