"""Read incoming files as a stream and write to idempotent sinks that tolerate batch replays."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.keyed_table import KeyedTable
from tablecraft.sources.tables import stream_table


class StreamJob(ABC):
    """Base class for jobs that incrementally process new files in a raw table's directory.

    Output tables and their checkpoints are stored under ``<output_dir>/<name>``.
    """

    name: ClassVar[str]
    source_table: ClassVar[str]

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{self.name}"

    @abstractmethod
    def sinks(self, df: DataFrame) -> Sequence[DataStreamWriter]:
        """Return the stream writers for a streaming DataFrame of raw rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def catch_up(self) -> DataFrame:
        """Resume from the checkpoints, process all available files, and return the result."""
        with ExitStack() as stack:
            queries = []
            for sink in self._open_sinks():
                queries.append(sink.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()
        return self.result()

    def follow(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Resume from the checkpoints and keep running until the queries are stopped."""
        return [
            sink.trigger(processingTime=interval).start() for sink in self._open_sinks()
        ]

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], partition: str | None = None
    ) -> KeyedTable:
        """Open one of the job's output tables."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, partition)

    def _open_sinks(self) -> Sequence[DataStreamWriter]:
        return self.sinks(stream_table(self.spark, self.input_dir, self.source_table))


def append_to_parquet(
    df: DataFrame, path: str, *partition_cols: str
) -> DataStreamWriter:
    """Append to a Parquet table with exactly-once semantics, using the file sink's commit log."""
    writer = df.writeStream.format("parquet").partitionBy(*partition_cols)
    return writer.options(path=path, checkpointLocation=f"{path}_checkpoint")


def upsert_into(
    updates_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Upsert each micro-batch into ``table``, optionally applying ``transform`` first.

    The last batch may be replayed after a restart, in which case it rewrites the same rows.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(transform(batch_df))

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return writer.option("checkpointLocation", f"{table.path}_checkpoint")


def upsert_and_roll_up(
    updates_df: DataFrame,
    detail_table: KeyedTable,
    *levels: tuple[KeyedTable, Callable[[DataFrame], DataFrame]],
) -> DataStreamWriter:
    """Upsert fine-grained aggregates, then recompute the affected rollups.

    Each level pairs a rollup table with the function that aggregates it from the previous level.
    Keeping state at the finer grain spreads a skewed key across many tasks.
    """

    def recompute_rollups(df: DataFrame) -> DataFrame:
        child_table = detail_table
        for rollup_table, roll_up in levels:
            affected_keys_df = child_table.upsert(df).select(*rollup_table.keys)
            df = roll_up(child_table.read(matching=affected_keys_df))
            child_table = rollup_table
        return df

    return upsert_into(updates_df, levels[-1][0], recompute_rollups)
