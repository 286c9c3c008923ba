"""Cumulative vaccine doses per country, published to the catalog for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.text import parse_count
from tablecraft.jobs import job
from tablecraft.operators.joins import join_many_to_many
from tablecraft.operators.windows import running_total
from tablecraft.plans.outbreak.rates import DEATHS, VACCINATIONS, is_country, sheet
from tablecraft.scratch import materialize, resolve_output_folder
from tablecraft.sources.catalog import stage_table
from tablecraft.sources.tables import read_table

LOCATION_DAY_KEY = ["location_name", "report_date"]

SHEET_TABLES = {DEATHS: "outbreak_deaths", VACCINATIONS: "outbreak_vaccinations"}
PROGRESS_VIEW = "population_vaccinated"
STAGING_TABLE = "population_vaccinated_staging"
STAGING_SCHEMA = """
    continent string, location_name string, report_date timestamp_ntz, population decimal(18,0),
    new_vaccinations decimal(18,0), rolling_total_vax decimal(18,0)
"""


def select_country_days(deaths: DataFrame) -> DataFrame:
    """Select the continent, location, date and population of country rows in the deaths sheet."""
    return deaths.filter(is_country()).select(
        "continent", *LOCATION_DAY_KEY, "population"
    )


def parse_daily_doses(vaccinations: DataFrame) -> DataFrame:
    """Select the location, date and ``new_vaccinations``, parsed as a number."""
    doses = parse_count("new_vaccinations").alias("new_vaccinations")
    return vaccinations.select(*LOCATION_DAY_KEY, doses)


def compute_cumulative_doses(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join the sheets on country and date, and add cumulative doses as ``rolling_total_vax``."""
    joined = materialize(
        join_many_to_many(
            select_country_days(deaths),
            parse_daily_doses(vaccinations),
            LOCATION_DAY_KEY,
        )
    )
    return running_total(
        joined,
        ["location_name"],
        ["report_date"],
        "new_vaccinations",
        "rolling_total_vax",
    )


@job
def vaccination_progress(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each country's cumulative doses as a fraction of its population.

    Registers both sheets as temporary views. All joined rows, including those before the first
    dose, are also written to a typed staging table and exposed through the
    ``population_vaccinated`` view. That table and view persist for the lifetime of the catalog.
    """
    daily_reports = read_table(spark, input_dir, "outbreak_days")
    for sheet_name, view_name in SHEET_TABLES.items():
        sheet(daily_reports, sheet_name).createOrReplaceTempView(view_name)

    deaths, vaccinations = (
        spark.table(SHEET_TABLES[sheet_name]) for sheet_name in (DEATHS, VACCINATIONS)
    )
    progress = compute_cumulative_doses(deaths, vaccinations)
    staging_path = f"{resolve_output_folder(spark, output_dir)}/{STAGING_TABLE}"
    stage_table(progress, STAGING_TABLE, STAGING_SCHEMA, staging_path)
    spark.sql(
        f"CREATE OR REPLACE VIEW {PROGRESS_VIEW} AS SELECT * FROM {STAGING_TABLE}"
    )
    return spark.sql(
        """
        WITH started AS (SELECT * FROM {progress} WHERE rolling_total_vax IS NOT NULL)
        SELECT *, try_divide(rolling_total_vax, population) AS total_vax_pct FROM started
        """,
        progress=progress,
    )
