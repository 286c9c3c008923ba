"""Helpers for listing paths and handling marker and text files on any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_millis


class FileInfo(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, glob = get_hadoop_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def list_data_files(spark: SparkSession, patterns: Sequence[str]) -> list[FileInfo]:
    """List the files that a scan of the given paths would read, without opening them."""
    files_df = spark.read.format("binaryFile").load(list(patterns))
    metadata_df = files_df.select("path", "length", unix_millis("modificationTime"))
    return [FileInfo(*row) for row in metadata_df.collect()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file. An existing file is never overwritten."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    _, temp_path = get_hadoop_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(
            f"{path} could not be created; is another job writing there?"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
