"""Union, profile and clean yearly incident files with inconsistent conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.functions.conditions import lookup, recode
from tablecraft.functions.numbers import nan_to_null
from tablecraft.functions.text import parse_digits, title_case
from tablecraft.jobs import job
from tablecraft.operators.cleaning import fill_nulls
from tablecraft.operators.columns import drop_columns
from tablecraft.operators.profiling import (
    NullProfileObserver,
    describe_numeric,
    missingness_by_band,
)
from tablecraft.operators.stacking import union_all
from tablecraft.reporting import log_summary
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.files import (
    DataFile,
    read_and_union,
    write_csv,
    write_csv_partitions,
)
from tablecraft.sources.tables import read_table_parts, read_table
from tablecraft.sources.versions import list_current_partitions

# Placeholders for unknown values in the cleaned table, and the raw encodings of the shooting flag.
TEXT_DEFAULTS = {"district": "Z1", "ucr_part": "Missing", "street": "Missing"}
UNKNOWN_AREA = {" ": -999}
UNKNOWN_COORDINATE = {None: 0.0, -1.0: 0.0}
SHOOTING_FLAGS = {"Yes": 1, "Y": 1, "1": 1, "No": 0, "0": 0, None: 0}


def tidy_incidents(incidents: DataFrame) -> DataFrame:
    """Fill nulls in string columns, and normalize flags and sentinel values."""
    area = lookup(
        "reporting_area", UNKNOWN_AREA, parse_digits("reporting_area", max_digits=9)
    )
    return fill_nulls(
        drop_columns(incidents, ["location_text"]), TEXT_DEFAULTS
    ).withColumns(
        {
            "reporting_area": area.cast("int"),
            "shooting": lookup("shooting", SHOOTING_FLAGS),
            "street": title_case("street"),
            "lat": recode(nan_to_null("lat"), UNKNOWN_COORDINATE),
            "lng": recode(nan_to_null("lng"), UNKNOWN_COORDINATE),
        }
    )


@job
def clean_incidents(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean the incidents of all years and export them as one CSV dataset.

    The input can be a single table or one table per year, named like ``crime_incidents_2017``.
    Missing values in the raw data are counted in the same scan as the export.
    """
    incidents = union_all(read_table_parts(spark, input_dir, "crime_incidents"))
    observer = NullProfileObserver(incidents)
    write_csv(
        tidy_incidents(observer.rows),
        f"{resolve_output_folder(spark, output_dir)}/clean_incidents",
    )
    log_summary("Missing values in the incidents", observer.profile())
    return tidy_incidents(incidents)


@job
def archive_yearly_incidents(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the raw incidents as CSV partitioned by year, and read all partitions back."""
    incidents = read_table(spark, input_dir, "crime_incidents")
    path = f"{resolve_output_folder(spark, output_dir)}/yearly_incidents"
    with_year = incidents.withColumn("year", col("file_year"))
    write_csv_partitions(with_year, path, "year", ["incident_number"])
    partition_paths = list_current_partitions(spark, path)
    files = [
        DataFile(partition_path, "csv", incidents.schema)
        for partition_path in partition_paths
    ]
    return read_and_union(spark, files) if files else incidents


@job
def numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize every numeric column of the raw incidents, with exact quartiles."""
    return describe_numeric(read_table(spark, input_dir, "crime_incidents"))


@job
def missingness_map(
    spark: SparkSession, input_dir: str, *, bands: int = 100
) -> DataFrame:
    """Profile missing values by row range in the incident files, to help detect outages."""
    incidents = read_table(spark, input_dir, "crime_incidents")
    return missingness_by_band(incidents, ["file_year", "incident_number"], bands)
