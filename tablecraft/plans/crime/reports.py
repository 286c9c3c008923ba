"""Clean and export a city's police reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.functions.dates import date_parts, day_of_week, parse_timestamp
from tablecraft.functions.text import title_case
from tablecraft.jobs import DEFAULT_RUN_DAY, job
from tablecraft.operators.cleaning import split_columns
from tablecraft.operators.columns import with_columns_no_pushdown, drop_columns
from tablecraft.operators.filters import delete_where, drop_missing
from tablecraft.operators.profiling import NullProfileObserver
from tablecraft.reporting import logger, log_summary
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.files import read_csv, write_csv, write_dated_snapshot
from tablecraft.sources.schemas import SCHEMAS
from tablecraft.sources.tables import read_table

# The two timestamp formats used in the raw reports.
REPORT_TIME_FORMATS = ("M/d/yyyy h:mm:ss a", "M/d/yyyy H:mm")


def is_admin_error() -> Column:
    """Return whether a report was filed by mistake."""
    return col("crime") == "Admin Error"


def clean_reports(reports: DataFrame) -> DataFrame:
    """Split location and timestamp into components, and drop admin errors and incomplete rows."""
    with_location = split_columns(
        delete_where(reports, is_admin_error()),
        "location_text",
        ",",
        ["street", "city", "state_code"],
    )
    reported_at = parse_timestamp("date_of_report", REPORT_TIME_FORMATS)
    with_timestamp = with_columns_no_pushdown(
        with_location, {"reported_at": reported_at}
    )
    raw_columns = ["location_text", "date_of_report", "crime_date_time"]
    cleaned = drop_missing(drop_columns(with_timestamp, raw_columns)).withColumns(
        {
            "street": title_case("street"),
            "report_day": col("reported_at").cast("date"),
            **date_parts("reported_at", "report_", ["year", "month"]),
            "weekday_name": day_of_week("reported_at", "name"),
            **date_parts("reported_at", "report_", ["hour", "minute"]),
        }
    )
    return cleaned.drop("reported_at")


@job
def clean_crime_reports(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Clean the police reports and export them as a CSV snapshot for ``run_day``.

    Missing values and admin errors in the raw data are counted in the same scan as the export.
    """
    reports = read_table(spark, input_dir, "crime_reports")
    observer = NullProfileObserver(reports, admin_errors=is_admin_error())
    prefix = f"{resolve_output_folder(spark, output_dir)}/crime_reports"
    write_dated_snapshot(clean_reports(observer.rows), prefix, run_day)
    log_summary("Missing values in the police reports", observer.profile())
    logger.info("Admin Error reports: %d", observer.count("admin_errors"))
    return clean_reports(reports)


@job
def csv_export_reload(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the raw police reports as CSV and read them back as a downstream consumer would.

    The round trip preserves quotes, line breaks and leading or trailing spaces. Only empty strings
    and ``NA`` are converted to null.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/raw_crime_reports"
    write_csv(read_table(spark, input_dir, "crime_reports"), path)
    return read_csv(spark, path, SCHEMAS["crime_reports"])
