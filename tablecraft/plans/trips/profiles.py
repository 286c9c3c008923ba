"""Profiling jobs for the raw trips that scale to very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablecraft.functions.dates import duration
from tablecraft.jobs import job
from tablecraft.operators import aggregates, profiling
from tablecraft.operators.quantiles import QUARTILES, approximate_quantiles
from tablecraft.plans.trips.cleaning import has_positive_duration
from tablecraft.sources.tables import read_table

QUARTILE_RANK_ERROR = 1e-4


@job
def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the missing values in every column of the trips."""
    return profiling.null_profile(read_table(spark, input_dir, "bike_trips")).drop(
        "data_type"
    )


@job
def value_counts(
    spark: SparkSession, input_dir: str, *, column: str = "start_station_name"
) -> DataFrame:
    """Count the trips per value of a column, with each value's share of the total."""
    return aggregates.value_counts(read_table(spark, input_dir, "bike_trips"), column)


@job
def approx_distinct_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the trips."""
    return profiling.approximate_distinct_profile(
        read_table(spark, input_dir, "bike_trips")
    )


@job
def approx_ride_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of ride length per start station; count, min and max are exact."""
    trips = read_table(spark, input_dir, "bike_trips")
    durations = trips.filter(
        col("start_station_name").isNotNull() & has_positive_duration()
    ).select("start_station_name", duration("started_at", "ended_at").alias("secs"))
    quartiles = approximate_quantiles(
        "secs", list(QUARTILES.values()), QUARTILE_RANK_ERROR
    )
    return durations.groupBy("start_station_name").agg(
        count("*").alias("ride_count"),
        F.min("secs").alias("min_secs"),
        quartiles[0].alias("q1_secs"),
        quartiles[1].alias("median_secs"),
        quartiles[2].alias("q3_secs"),
        F.max("secs").alias("max_secs"),
    )
