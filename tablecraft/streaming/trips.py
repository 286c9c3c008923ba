"""Clean bike trips incrementally as new files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablecraft.jobs import job
from tablecraft.plans.trips.cleaning import (
    get_invalid_trips,
    start_month,
    get_valid_trips,
)
from tablecraft.streaming.runner import StreamJob, append_to_parquet

_TRIP_SCHEMA = """
    ride_id bigint, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz,
    ride_length_secs double, day_of_week int, start_month string,
    start_station_name string, end_station_name string, member_casual string
"""


class TripStream(StreamJob):
    """Appends valid trips to a table partitioned by month and quarantines invalid trips."""

    name = "trip_stream"
    source_table = "bike_trips"

    def sinks(self, df: DataFrame) -> list[DataStreamWriter]:
        valid_df = get_valid_trips(df).withColumn("start_month", start_month())
        trips_df = valid_df.select(StructType.fromDDL(_TRIP_SCHEMA).names)
        return [
            append_to_parquet(trips_df, f"{self.folder}/trips", "start_month"),
            append_to_parquet(get_invalid_trips(df), f"{self.folder}/quarantine"),
        ]

    def result(self) -> DataFrame:
        trips_df = self.spark.read.schema(_TRIP_SCHEMA).parquet(f"{self.folder}/trips")
        return trips_df.select(StructType.fromDDL(_TRIP_SCHEMA).names)


@job
def stream_clean_trips(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream trips into the full-year table exactly once, quarantining invalid trips."""
    return TripStream(spark, input_dir, output_dir).catch_up()
