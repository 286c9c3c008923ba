"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources.folders import get_hadoop_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Computes a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each session to its open workspace count and the original cleanup setting to restore.
_open_workspaces: dict[SparkSession, tuple[int, str]] = {}
_workspaces_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablecraft-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir or new_scratch_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner its actual size,
    so it is broadcast in a join exactly when it is below the broadcast threshold.
    """
    return _write_and_read(df, new_scratch_folder(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the block exits.

    Shuffle files are also cleaned up after each step, so their disk usage peaks at the largest step
    instead of accumulating. Persist the block's result with the regular :func:`materialize`.
    """
    folder = new_scratch_folder(spark, "work")
    try:
        with _enable_shuffle_cleanup(spark):
            yield lambda df: _write_and_read(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        fs, workspace_path = get_hadoop_fs_and_path(spark, folder)
        fs.delete(workspace_path, True)


class LoopState:
    """Persists each iteration's state and deletes the previous one after the write succeeds."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Persist the next state using :func:`checkpoint`."""
        checkpointed_df = checkpoint(df)
        java_rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
        return self._advance(checkpointed_df, java_rdd.getCheckpointFile().get())

    def materialize(self, df: DataFrame) -> DataFrame:
        """Persist the next state as Parquet, like :func:`materialize`."""
        folder = new_scratch_folder(df.sparkSession, "state")
        return self._advance(_write_and_read(df, folder), folder)

    def _advance(self, state_df: DataFrame, folder: str) -> DataFrame:
        if self._own_folder is not None:
            fs, previous_path = get_hadoop_fs_and_path(
                state_df.sparkSession, self._own_folder
            )
            fs.delete(previous_path, True)
        self._own_folder = folder
        return state_df


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table is within Spark's auto-broadcast join threshold."""
    size_bytes = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    sql_conf = materialized_df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last of the session's overlapping blocks exits."""

    def update_ref_count(delta: int) -> None:
        with _workspaces_lock:
            current_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            ref_count, original_setting = _open_workspaces.pop(
                spark, (0, current_setting)
            )
            if new_ref_count := ref_count + delta:
                _open_workspaces[spark] = new_ref_count, original_setting
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, "true" if new_ref_count else original_setting
            )

    update_ref_count(+1)
    try:
        yield
    finally:
        update_ref_count(-1)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
