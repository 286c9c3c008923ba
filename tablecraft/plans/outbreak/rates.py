"""Infection and death rates from the daily deaths sheet.

Rows with a null continent are regional aggregates rather than countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablecraft.functions.numbers import percent
from tablecraft.functions.text import parse_count
from tablecraft.jobs import job
from tablecraft.operators.aggregates import group_max_with_pct, ratio_of_sums
from tablecraft.operators.cleaning import nans_to_nulls
from tablecraft.operators.filters import filter_like
from tablecraft.sources.tables import read_table

DEATHS, VACCINATIONS = "deaths", "vaccinations"


def is_country() -> Column:
    """Return a condition that is true for country rows and false for regional aggregates."""
    return col("continent").isNotNull()


def sheet(daily_reports: DataFrame, sheet_name: str) -> DataFrame:
    """Filter the combined table to one source sheet: deaths or vaccinations."""
    return daily_reports.filter(col("sheet") == sheet_name)


def parse_death_reports(daily_reports: DataFrame) -> DataFrame:
    """Return the deaths sheet with ``total_deaths`` and ``new_deaths`` parsed as numbers."""
    parsed_counts = {name: parse_count(name) for name in ("total_deaths", "new_deaths")}
    return sheet(daily_reports, DEATHS).withColumns(parsed_counts)


def worldwide_totals(daily_reports: DataFrame, period: Column) -> DataFrame:
    """Sum new cases and deaths across countries per period, using only reports that have both."""
    country_reports = parse_death_reports(daily_reports).filter(is_country())
    return ratio_of_sums(
        country_reports, [period], "new_deaths", "new_cases"
    ).withColumnsRenamed(
        {
            "row_count": "report_count",
            "new_cases": "total_cases",
            "new_deaths": "total_deaths",
            "pct": "death_pct",
        }
    )


def _load_comparable_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    reports = parse_death_reports(read_table(spark, input_dir, "outbreak_days"))
    return nans_to_nulls(reports, ["population", "total_cases"])


@job
def case_fatality_by_day(
    spark: SparkSession, input_dir: str, *, name_pattern: str = "%states%"
) -> DataFrame:
    """Compute the case fatality percentage by day for locations that match a LIKE pattern."""
    reports = parse_death_reports(read_table(spark, input_dir, "outbreak_days"))
    return filter_like(reports, "location_name", name_pattern).select(
        "location_name",
        "report_date",
        "population",
        "total_cases",
        "total_deaths",
        percent("total_deaths", "total_cases").alias("death_pct"),
    )


@job
def peak_infection_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the peak case count and infection rate, grouped by location and population."""
    reports = _load_comparable_reports(spark, input_dir)
    return group_max_with_pct(
        reports, ["location_name", "population"], "total_cases", "population"
    ).select(
        "location_name",
        "population",
        col("peak").alias("highest_infection_count"),
        col("peak_pct").alias("pct_population_infected"),
    )


@job
def peak_death_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the peak death count and mortality rate for countries and regional aggregates.

    Countries get one row per distinct reported population. Regions get a single row with their
    maximum population.
    """
    group_cols = [
        when(is_country(), "country").otherwise("region").alias("area_kind"),
        "location_name",
        when(is_country(), col("population")).alias("country_population"),
    ]
    reports = _load_comparable_reports(spark, input_dir)
    return group_max_with_pct(reports, group_cols, "total_deaths", "population").select(
        "area_kind",
        "location_name",
        col("peak_base").alias("population"),
        col("peak").alias("highest_death_count"),
        col("peak_pct").alias("pct_population_dead"),
    )


@job
def global_daily_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum global new cases and deaths per report date, with deaths as a percentage of cases."""
    daily_reports = read_table(spark, input_dir, "outbreak_days")
    return worldwide_totals(daily_reports, col("report_date")).drop("report_count")
