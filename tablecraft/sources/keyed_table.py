"""A Parquet table with one current row per key and support for batch upserts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tablecraft.functions.conditions import any_of
from tablecraft.functions.names import col, cols
from tablecraft.operators.joins import join_semi
from tablecraft.operators.literals import small_table
from tablecraft.operators.picking import last_row_per_group
from tablecraft.operators.stacking import union_tagged
from tablecraft.session import get_shuffle_partitions
from tablecraft.sources.catalog import bucketed_table
from tablecraft.sources.folders import glob_paths, touch

# Compact the table into a snapshot after this many batches to keep reads fast.
MAX_BATCHES_PER_READ = 20

# Bucket count for a new or compacted history table. Defaults to the number of concurrent tasks.
HISTORY_BUCKETS_SETTING = "spark.tablecraft.historyBuckets"

_BATCH_COLUMN = "batch_name"
_KEY_COLUMN = "whole_key"
_DELETED_COLUMN = "is_deleted"
_COMPLETE = "_COMPLETE"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: writes add numbered batches, and reads take the latest row per key.

    Write cost scales with the number of changed rows rather than the table size. A batch is only
    visible once its commit marker exists, and nothing is overwritten, so an interrupted write
    leaves the previous state intact. Null keys compare equal. Concurrent writers are not supported.

    ``partition`` names a low-cardinality key column, such as season, used for partition pruning.
    ``append_only`` declares that no key is written twice, so reads skip the deduplication shuffle.
    An append-only table can also be ``bucketed`` by key, so that joins against it shuffle only the
    incoming rows. An existing unbucketed table is converted on its next write.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str | None = None
    append_only: bool = False
    bucketed: bool = False

    def __post_init__(self) -> None:
        if self.bucketed and not self.append_only:
            raise ValueError("Only a table whose keys are written once can be bucketed")

    @property
    def columns(self) -> list[str]:
        """The table's column names, in order."""
        return StructType.fromDDL(self.schema).names

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined on the key columns in ``matching``."""
        batch_dirs = self._live_folders()
        if not batch_dirs:
            return small_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, {_DELETED_COLUMN} boolean, {_BATCH_COLUMN} string"
        )
        df = reader.option("basePath", self.path).parquet(*batch_dirs)
        if matching is not None:
            df = self._narrowed(df, matching)
        if len(batch_dirs) > 1 and not self.append_only:
            df = last_row_per_group(df, self.keys, [_BATCH_COLUMN])
        return df.filter(~F.col(_DELETED_COLUMN)).select(cols(self.columns))

    def match(
        self, rows: DataFrame, how: str, among: Column | None = None
    ) -> DataFrame:
        """Return the rows whose key is in the table (``left_semi``) or is not (``left_anti``).

        ``among`` is a predicate used for file skipping. Every matching stored row must satisfy it.
        """
        if (batches := self._live_batches()) and _parse_bucket_count(batches[-1]):
            table_name = self._catalog_name(batches[-1])
            self.spark.catalog.recoverPartitions(table_name)
            stored_df = self.spark.table(table_name).filter(
                F.col(_BATCH_COLUMN).isin(batches)
            )
        else:
            stored_df = self.read().withColumn(_KEY_COLUMN, self._whole_key())
        keys_df = (stored_df if among is None else stored_df.filter(among)).select(
            _KEY_COLUMN
        )
        return rows.join(keys_df, self._whole_key() == F.col(_KEY_COLUMN), how)

    def upsert(
        self, rows: DataFrame, deleted_keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, delete ``deleted_keys`` and return the upserted rows.

        ``rows`` must contain at most one row per key and must not overlap with ``deleted_keys``.
        """
        live_batches = self._live_batches()
        layout_changed = any(
            bool(_parse_bucket_count(batch)) != self.bucketed for batch in live_batches
        )
        if len(live_batches) >= MAX_BATCHES_PER_READ or layout_changed:
            self._add_folder(self.read(), None, _SNAPSHOT)
        return self._add_folder(rows, deleted_keys, "changes")

    def obsolete_folders(self) -> list[str]:
        """List batch directories unused by new reads, for retention cleanup between runs."""
        batch_dirs = glob_paths(self.spark, f"{self.path}/{_BATCH_COLUMN}=*")
        return sorted(set(batch_dirs) - set(self._live_folders()))

    def _narrowed(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        if not set(matching.columns) <= set(self.keys):
            raise ValueError(f"Can only match on the keys {self.keys}")
        if self.partition in matching.columns:
            partition_values = matching.select(col(self.partition)).distinct().collect()
            rows = rows.filter(
                any_of(
                    col(self.partition).eqNullSafe(value)
                    for (value,) in partition_values
                )
            )
        return join_semi(rows, matching, matching.columns, null_safe=True)

    def _live_folders(self) -> list[str]:
        """List the committed batch directories, starting from the latest snapshot."""
        markers = glob_paths(self.spark, f"{self.path}/{_BATCH_COLUMN}=*/{_COMPLETE}")
        batch_dirs = [marker.removesuffix(f"/{_COMPLETE}") for marker in markers]
        snapshot_indices = [
            i for i, batch_dir in enumerate(batch_dirs) if batch_dir.endswith(_SNAPSHOT)
        ]
        return batch_dirs[max(snapshot_indices, default=0) :]

    def _live_batches(self) -> list[str]:
        return [batch_dir.rpartition("=")[2] for batch_dir in self._live_folders()]

    def _key_type(self) -> StructType:
        table_schema = StructType.fromDDL(self.schema)
        return StructType([table_schema[name] for name in self.keys])

    def _whole_key(self) -> Column:
        """Return the key columns as a single struct.

        Nulls inside structs compare equal, which avoids a null-safe join that could not use the
        buckets.
        """
        return struct(*cols(self.keys)).cast(self._key_type())

    def _catalog_name(self, batch: str) -> str:
        key_ddl = f"{_KEY_COLUMN} struct<{self._key_type().toDDL()}>"
        schema = f"{self.schema}, {_DELETED_COLUMN} boolean, {key_ddl}, {_BATCH_COLUMN} string"
        partition_columns = (
            [_BATCH_COLUMN, self.partition] if self.partition else [_BATCH_COLUMN]
        )
        return bucketed_table(
            self.spark,
            self.path,
            schema,
            partition_columns,
            _KEY_COLUMN,
            _parse_bucket_count(batch),
        )

    def _next_batch(self, kind: str) -> str:
        live_batches = self._live_batches()
        num_buckets = 0
        if live_batches and kind != _SNAPSHOT:
            num_buckets = _parse_bucket_count(live_batches[-1])
        elif self.bucketed:
            parallelism = min(
                get_shuffle_partitions(self.spark),
                self.spark.sparkContext.defaultParallelism,
            )
            num_buckets = int(
                self.spark.conf.get(HISTORY_BUCKETS_SETTING, str(parallelism))
            )
        batch_number = (
            int(live_batches[-1].partition("-")[0]) + 1 if live_batches else 0
        )
        bucket_suffix = f"-{num_buckets}buckets" if num_buckets else ""
        return f"{batch_number:010d}-{uuid.uuid4().hex[:8]}{bucket_suffix}-{kind}"

    def _add_folder(
        self, rows: DataFrame, deleted_keys: DataFrame | None, kind: str
    ) -> DataFrame:
        changes = {False: rows.select(cols(self.columns))}
        if deleted_keys is not None:
            changes[True] = deleted_keys.select(cols(self.keys))
        batch_schema = StructType.fromDDL(f"{self.schema}, {_DELETED_COLUMN} boolean")
        batch_df = union_tagged(changes, _DELETED_COLUMN).to(batch_schema)
        batch = self._next_batch(kind)
        batch_dir = f"{self.path}/{_BATCH_COLUMN}={batch}"
        if self.bucketed:
            table_name = self._catalog_name(batch)
            keyed_df = batch_df.withColumns(
                {_KEY_COLUMN: self._whole_key(), _BATCH_COLUMN: lit(batch)}
            )
            repartitioned_df = keyed_df.repartition(
                _parse_bucket_count(batch), _KEY_COLUMN
            )
            repartitioned_df.select(
                cols(self.spark.table(table_name).columns)
            ).write.insertInto(table_name)
        else:
            batch_df.write.parquet(batch_dir, partitionBy=self.partition)
        touch(self.spark, f"{batch_dir}/{_COMPLETE}")
        written_df = self.spark.read.schema(batch_schema).parquet(batch_dir)
        return written_df.filter(~F.col(_DELETED_COLUMN)).select(cols(self.columns))


def _parse_bucket_count(batch: str) -> int:
    """Parse the bucket count from a batch name, which persists independently of the catalog."""
    match = re.search(r"-(\d+)buckets-", batch)
    return int(match[1]) if match else 0
