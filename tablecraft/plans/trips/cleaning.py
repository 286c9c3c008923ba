"""Filter to complete trips with a positive duration, and add ride length and day of week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add

from tablecraft.functions.conditions import case_when
from tablecraft.functions.dates import day_of_week, duration
from tablecraft.functions.text import slice_text
from tablecraft.jobs import job
from tablecraft.operators.columns import relocate
from tablecraft.operators.filters import drop_missing, has_missing
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.files import write_csv_partitions
from tablecraft.sources.tables import read_table

MONTH = "start_month"
TIME_ORDER = ["started_at", "ride_id"]


def has_positive_duration() -> Column:
    """Return a predicate that is true when a trip ended after it started."""
    return col("ended_at") > col("started_at")


def start_month() -> Column:
    """Return the month in which a trip started, e.g. ``2020-11``."""
    return slice_text(col("started_at").cast("date").cast("string"), stop=-3)


def get_valid_trips(trips: DataFrame) -> DataFrame:
    """Return the valid trips with ``ride_length_secs`` and ``day_of_week`` (Sunday is 1)."""
    derived_cols = {
        "ride_length_secs": duration("started_at", "ended_at"),
        "day_of_week": day_of_week("started_at"),
    }
    valid_df = drop_missing(trips).filter(has_positive_duration())
    return relocate(
        valid_df.withColumns(derived_cols), list(derived_cols), after="ended_at"
    )


def get_invalid_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that fail validation, each with its rejection ``reason``."""
    reason = case_when(
        [
            (has_missing(trips), "incomplete"),
            (~has_positive_duration(), "non_positive_length"),
        ]
    )
    return trips.withColumn("reason", reason).filter(col("reason").isNotNull())


def export_by_month(trips: DataFrame, path: str) -> None:
    """Write time-sorted CSV partitioned by start month, overwriting only the months in ``trips``."""
    write_csv_partitions(
        trips.withColumn(MONTH, start_month()), path, MONTH, TIME_ORDER
    )


@job
def clean_trips(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Clean the trips and export them by month. Pass a month (e.g. 2021-03) to reprocess only it."""
    cleaned_df = get_valid_trips(read_table(spark, input_dir, "bike_trips"))
    if month:
        # A range predicate is pushed down, so the scan skips other months' files and row groups.
        month_start = lit(date.fromisoformat(f"{month}-01")).cast("timestamp_ntz")
        next_month_start = timestamp_add("MONTH", lit(1), month_start)
        cleaned_df = cleaned_df.filter(
            (col("started_at") >= month_start) & (col("started_at") < next_month_start)
        )
    export_by_month(
        cleaned_df, f"{resolve_output_folder(spark, output_dir)}/monthly_trips"
    )
    return cleaned_df
