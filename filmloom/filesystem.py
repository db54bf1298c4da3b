"""File utilities that work on any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """File count and total size in bytes under a path."""

    files: int
    bytes: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the count and total size of the files at or under `path`."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = make_temp_sibling_path(path)
    write_bytes(spark, temp_path, text.encode())
    move_into_place(spark, temp_path, path)


def make_temp_sibling_path(path: str) -> str:
    """Return a unique, hidden temporary path for output that will be renamed to `path`."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), "_pending", uuid.uuid4().hex
    )


def move_into_place(spark: SparkSession, source: str, destination: str) -> None:
    """Rename `source` to `destination`, failing if the destination already exists."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")
    # If a concurrent writer created the destination, Hadoop nests the source inside it.
    if exists(spark, f"{destination}/{source_path.getName()}"):
        raise FileExistsError(destination)
