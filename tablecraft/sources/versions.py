"""Versioned outputs that can be replaced without deleting existing data.

An output is a directory of numbered versions, starting at ``v000001``. A version is committed once
its manifest, such as ``_files_v000001.txt``, exists next to it. The manifest is a plain text list
of the output's files as of that version, with one relative path per line. External tools can read
the current data by loading the files in the latest manifest.

A failed rerun leaves the previous manifest current, and a successful one does not affect readers
of the previous version. Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablecraft.sources.folders import (
    glob_paths,
    get_hadoop_fs_and_path,
    qualify_path,
    read_text,
    write_text,
)

_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_VISIBLE_FILES_GLOB = "[!._]*"


@contextmanager
def new_version(
    spark: SparkSession, path: str, partitioned: bool = False
) -> Iterator[str]:
    """Yield the fully qualified directory for a new version and commit it on successful exit.

    A ``partitioned`` version replaces only the partitions it contains; its manifest references
    the existing files of all other partitions. Raises ``FileExistsError`` if ``path`` contains
    unversioned data, since adding a version would hide that data from readers.
    """
    output_dir = qualify_path(spark, path)
    fs, hadoop_path = get_hadoop_fs_and_path(spark, output_dir)
    existing_versions = glob_paths(spark, f"{output_dir}/{_VERSION_GLOB}")
    if (
        fs.isFile(hadoop_path)
        or glob_paths(spark, f"{output_dir}/{_VISIBLE_FILES_GLOB}") != existing_versions
    ):
        raise FileExistsError(
            f"{path} was not written by tablecraft and is left untouched"
        )
    version_number = (
        int(existing_versions[-1][-_VERSION_DIGITS:]) + 1 if existing_versions else 1
    )
    version_dir = f"{output_dir}/v{version_number:0{_VERSION_DIGITS}d}"
    yield version_dir

    if partitioned:
        new_files = glob_paths(spark, f"{version_dir}/*=*/{_VISIBLE_FILES_GLOB}")
        replaced_partitions = set(map(partition_of, new_files))
        retained_files = [
            file
            for file in list_current_files(spark, path)
            if partition_of(file) not in replaced_partitions
        ]
        files = sorted(retained_files + new_files, key=partition_of)
    else:
        files = glob_paths(spark, f"{version_dir}/{_VISIBLE_FILES_GLOB}")
    manifest_lines = (file.removeprefix(f"{output_dir}/") + "\n" for file in files)
    write_text(spark, _get_manifest_path(version_dir), "".join(manifest_lines))


def list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    """List the directories of an output's committed versions, oldest first."""
    manifests = glob_paths(spark, _get_manifest_path(f"{path}/{_VERSION_GLOB}"))
    return [
        "/".join(manifest.removesuffix(".txt").rsplit("/_files_", 1))
        for manifest in manifests
    ]


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version, or ``path`` if there is none."""
    return max(list_complete_versions(spark, path), default=path)


def list_files_as_of(spark: SparkSession, version: str) -> list[str]:
    """List the files in the given version's manifest."""
    output_dir = version.rpartition("/")[0]
    return [
        f"{output_dir}/{line}"
        for line in read_text(spark, _get_manifest_path(version)).split("\n")[:-1]
    ]


def list_current_files(spark: SparkSession, path: str) -> list[str]:
    """List an output's current files in partition order. Empty if no version is committed."""
    versions = list_complete_versions(spark, path)
    return list_files_as_of(spark, versions[-1]) if versions else []


def list_current_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the latest directory of each partition of an output, sorted by partition name."""
    return list(
        dict.fromkeys(
            file.rpartition("/")[0] for file in list_current_files(spark, path)
        )
    )


def partition_of(file: str) -> str:
    """Return the name of a file's partition, such as ``year=2017``."""
    return file.split("/")[-2]


def _get_manifest_path(version: str) -> str:
    output_dir, _, version_name = version.rpartition("/")
    return f"{output_dir}/_files_{version_name}.txt"
