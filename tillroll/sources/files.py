"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_entries(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """List the entries in ``folder`` that match a glob pattern, sorted by path."""
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    entries = []
    for status in fs.globStatus(hadoop_path) or []:
        path = status.getPath().toString()
        entries.append(
            FileEntry(
                path.rsplit("/", 1)[1], path, status.isDirectory(), status.getLen()
            )
        )
    return sorted(entries, key=lambda entry: entry.path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small new file; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new directory, deleted on application exit; return a callback to delete it early."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
