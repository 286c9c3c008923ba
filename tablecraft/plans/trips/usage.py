"""Bike usage statistics for members and casual riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.jobs import job
from tablecraft.operators.subtotals import describe_with_subtotals
from tablecraft.plans.trips.cleaning import start_month, get_valid_trips
from tablecraft.sources.tables import read_table

DIMENSIONS = ["member_casual", "rideable_type", "start_month", "day_of_week"]


@job
def rider_usage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cube valid trip counts and durations by rider type, bike type, month and day of week.

    A null dimension marks a subtotal over all values of that column. Medians are exact.
    """
    trips = get_valid_trips(read_table(spark, input_dir, "bike_trips"))
    trips_with_month = trips.withColumn("start_month", start_month())
    stats_df = describe_with_subtotals(
        trips_with_month, DIMENSIONS, col("ride_length_secs") / 60
    )
    duration_cols = (
        col(stat).alias(f"{stat}_ride_mins") for stat in ("mean", "median", "max")
    )
    return stats_df.select(
        *DIMENSIONS, col("count").alias("ride_count"), *duration_cols
    )
