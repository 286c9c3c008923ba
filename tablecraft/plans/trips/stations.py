"""Station dimension table, keyed by name because the source ids change between months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tablecraft.functions.conditions import case_when
from tablecraft.functions.dates import duration
from tablecraft.jobs import job
from tablecraft.operators.aggregates import count_unique
from tablecraft.operators.columns import drop_columns
from tablecraft.operators.filters import drop_missing
from tablecraft.operators.joins import join_roles
from tablecraft.operators.ordering import add_surrogate_ids
from tablecraft.operators.stacking import union_distinct
from tablecraft.plans.trips.cleaning import get_valid_trips
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.files import write_csv
from tablecraft.sources.tables import read_table

_STATION_ROLES = {
    "start_station_name": "start_{}_new",
    "end_station_name": "end_{}_new",
}
_SUPERSEDED_COLUMNS = [
    "start_station_id",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
]


def build_station_dimension(trips: DataFrame) -> DataFrame:
    """Assign station surrogate ids in name order, with ``used_as`` marking start, end or both."""
    station_names = union_distinct(trips, list(_STATION_ROLES), "station_name")
    used_as = case_when(
        [
            (~col("in_end_station_name"), "start_only"),
            (~col("in_start_station_name"), "end_only"),
        ],
        default="both",
    )
    stations = add_surrogate_ids(station_names, ["station_name"], "station_id")
    return stations.select("station_name", "station_id", used_as.alias("used_as"))


@job
def station_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stations with consecutive ids, flagging start-only and end-only stations."""
    return build_station_dimension(
        get_valid_trips(read_table(spark, input_dir, "bike_trips"))
    )


@job
def station_id_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find start stations with more than one id in the raw trips, counting null as an id."""
    trips = drop_missing(
        read_table(spark, input_dir, "bike_trips"), ["start_station_name"]
    )
    id_counts = trips.groupBy(col("start_station_name").alias("station_name")).agg(
        count_unique("start_station_id", count_null=True).alias("source_ids"),
        count("*").alias("ride_count"),
    )
    return id_counts.filter(col("source_ids") > 1)


@job
def trips_with_station_ids(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all cleaned trips with start and end station ids from the station dimension."""
    cleaned_df = get_valid_trips(read_table(spark, input_dir, "bike_trips"))
    station_ids = build_station_dimension(cleaned_df).drop("used_as")
    joined_df = join_roles(
        drop_columns(cleaned_df, _SUPERSEDED_COLUMNS),
        station_ids,
        "station_name",
        _STATION_ROLES,
    )
    full_year_df = joined_df.withColumn(
        "ride_length_mins", duration("started_at", "ended_at", "minutes")
    )
    write_csv(
        full_year_df, f"{resolve_output_folder(spark, output_dir)}/full_year_trips"
    )
    return full_year_df
