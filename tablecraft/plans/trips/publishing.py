"""Incrementally publish cleaned trips as month-partitioned CSV for external consumers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tablecraft.errors import DataQualityError
from tablecraft.functions.conditions import lookup
from tablecraft.jobs import job
from tablecraft.operators.literals import small_table
from tablecraft.plans.trips.cleaning import (
    MONTH,
    TIME_ORDER,
    start_month,
    get_valid_trips,
)
from tablecraft.reporting import log_summary
from tablecraft.scratch import materialize, resolve_output_folder
from tablecraft.sources.files import read_csv_files, write_sorted_partitions
from tablecraft.sources.intake import next_delivery
from tablecraft.sources.schemas import SCHEMAS
from tablecraft.sources.versions import (
    list_complete_versions,
    list_current_files,
    list_files_as_of,
    new_version,
    partition_of,
)


@dataclass(frozen=True)
class TripExport:
    """All trips ingested so far, as time-sorted CSV with headers, partitioned by start month."""

    spark: SparkSession
    path: str

    def publish(self, input_dir: str) -> None:
        """Merge trips from new files into their month partitions, without reading other months.

        The partitions and the list of ingested files are committed atomically, so an interrupted
        or repeated run neither loses nor duplicates rows. Trips have no deduplication key, so a
        file modified after it was published raises an error.
        """
        delivery = next_delivery(self.spark, input_dir, "bike_trips", self.path)
        if modified_paths := delivery.rewritten_paths:
            raise DataQualityError(
                f"Files have changed since they were published: {modified_paths[:5]}"
            )
        if not delivery.new_files:
            return
        incoming_df = get_valid_trips(delivery.rows)
        affected_months = {
            month for (month,) in incoming_df.select(start_month()).distinct().collect()
        }
        affected_files = [
            file
            for file in list_current_files(self.spark, self.path)
            if _parse_month(file) in affected_months
        ]
        existing_df = read_csv_files(
            self.spark, affected_files, incoming_df.schema, verbatim=True
        )
        merged_df = existing_df.union(incoming_df).withColumn(MONTH, start_month())
        with new_version(self.spark, self.path, partitioned=True) as version:
            write_sorted_partitions(merged_df, version, MONTH, TIME_ORDER)
            delivery.acknowledge(version)

    def summary(self) -> DataFrame:
        """Summarize each month from the published CSV, including how the last run changed it."""
        versions = list_complete_versions(self.spark, self.path)
        previous_files, current_files = [
            [],
            [],
            *(list_files_as_of(self.spark, version) for version in versions[-2:]),
        ][-2:]
        change_by_month = {
            **dict.fromkeys(_list_months(previous_files), "replaced"),
            **dict.fromkeys(
                _list_months(set(previous_files) & set(current_files)), "kept"
            ),
        }
        schema = get_valid_trips(
            small_table(self.spark, [], SCHEMAS["bike_trips"])
        ).schema
        trips_by_month = read_csv_files(self.spark, current_files, schema).groupBy(
            start_month().alias(MONTH)
        )
        stats_df = trips_by_month.agg(
            count("*").alias("trip_count"),
            F.sum("ride_length_secs").alias("total_ride_secs"),
            count_distinct("start_station_name").alias("station_count"),
        )
        change_kind = lookup(MONTH, change_by_month, "added").alias("change_kind")
        return stats_df.select(
            lit(len(versions)).alias("run_no"),
            MONTH,
            change_kind,
            *stats_df.columns[1:],
        )


def _parse_month(file: str) -> str:
    return partition_of(file).removeprefix(f"{MONTH}=")


def _list_months(files: Iterable[str]) -> list[str]:
    return sorted(set(map(_parse_month, files)))


@job
def publish_trip_months(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish newly landed trips to the monthly export and return a summary of its contents.

    A run with no new files writes nothing and returns the summary of the last run that had any.
    """
    export = TripExport(
        spark, f"{resolve_output_folder(spark, output_dir)}/published_trips"
    )
    export.publish(input_dir)
    summary = materialize(export.summary())
    log_summary("Published trips", summary.orderBy(MONTH))
    return summary
