"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from liftgauge.errors import InputError

_CONCURRENT_REQUESTS = 16


class FileStatus(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(hadoop_path) or ()]


def list_files(spark: SparkSession, path: str) -> list[FileStatus]:
    """List the files in a folder non-recursively, or the single file at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise InputError(f"there is nothing at {path}")
    return [
        FileStatus(
            entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
        )
        for entry in fs.listStatus(hadoop_path)
        if entry.isFile()
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or None if there is no such file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def get_file_signatures(
    spark: SparkSession, paths: Iterable[str]
) -> list[tuple[int, int] | None]:
    """Fetch each path's ``stamp`` concurrently, since each is a round trip on remote storage."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(partial(stamp, spark), paths))


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at this exact path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether a file exists at this exact path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> str:
    """Copy one file and return the target path."""
    copy_args = (
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )
    return target


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small UTF-8 file, such as a saved query or a rule set."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise InputError(f"there is no file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by renaming a temporary one, so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise InputError(f"{path} exists already or cannot be written")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Only pass a folder that the current run named and created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
