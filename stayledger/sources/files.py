"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from stayledger.session import get_shared_dir


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_visible(status: JavaObject) -> bool:
    return not status.getPath().getName().startswith(("_", "."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and root that Spark would resolve it to."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, except those Spark hides; empty if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    children = filter(_is_visible, fs.listStatus(hadoop_path))
    return sorted(status.getPath().getName() for status in children)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the contents of a marker file created by `write_marker`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    """Create a single-line marker file atomically."""
    write_small_file(spark, path, line.encode())


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new temporary directory shared by all executors, and delete it on exit."""
    folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
