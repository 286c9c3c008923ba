"""Incrementally update outbreak totals as new reports and late corrections arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, trunc
from pyspark.sql.streaming import DataStreamWriter

from tablecraft.functions.numbers import nan_to_null, safe_divide
from tablecraft.jobs import job
from tablecraft.operators.stacking import union_tagged
from tablecraft.plans.outbreak.rates import (
    DEATHS,
    VACCINATIONS,
    sheet,
    worldwide_totals,
)
from tablecraft.plans.outbreak.vaccinations import (
    LOCATION_DAY_KEY,
    select_country_days,
    parse_daily_doses,
)
from tablecraft.sources.keyed_table import KeyedTable
from tablecraft.streaming.runner import StreamJob, upsert_and_roll_up, upsert_into

_DAILY_TOTAL_SCHEMA = """
    report_day date, report_count bigint, total_cases double, total_deaths bigint, death_pct double
"""
_MATCHED_DAY_SCHEMA = """
    location_name string, report_month date, report_date timestamp_ntz, pair_count bigint,
    population double, doses bigint
"""
_COVERAGE_SCHEMA = """
    location_name string, pair_count bigint, last_report_date timestamp_ntz, population double,
    total_doses bigint, doses_per_person double
"""


class DailyTotalStream(StreamJob):
    """Maintains global daily totals of new cases and deaths."""

    name = "daily_total_stream"
    source_table = "outbreak_days"

    def sinks(self, df: DataFrame) -> list[DataStreamWriter]:
        report_day = col("report_date").cast("date").alias("report_day")
        return [upsert_into(worldwide_totals(df, report_day), self._totals())]

    def result(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> KeyedTable:
        return self.keyed_table("daily_totals", _DAILY_TOTAL_SCHEMA, ["report_day"])


def matched_days(deaths_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
    """Join two streams on country and day, keeping one state row per join key.

    A stream-stream join would buffer every row and emit every matching pair. Counting the rows on
    each side gives the same sums, and an unmatched key stays in state until the other side arrives.
    """
    tagged_df = union_tagged(
        {
            True: select_country_days(deaths_df),
            False: parse_daily_doses(vaccinations_df),
        },
        "is_death",
    )
    death_row_count = count_if("is_death")
    vaccination_row_count = count_if(~col("is_death"))
    daily_df = tagged_df.groupBy(*LOCATION_DAY_KEY).agg(
        (death_row_count * vaccination_row_count).alias("pair_count"),
        F.max(nan_to_null("population")).alias("population"),
        (death_row_count * F.sum("new_vaccinations")).alias("doses"),
    )
    report_month = trunc(col("report_date").cast("date"), "month")
    return daily_df.filter(col("pair_count") > 0).withColumn(
        "report_month", report_month
    )


def _summed(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    return days.groupBy(*keys).agg(
        F.sum("pair_count").alias("pair_count"),
        F.max("report_date").alias("report_date"),
        F.max("population").alias("population"),
        F.sum("doses").alias("doses"),
    )


def coverage_by_country(days: DataFrame) -> DataFrame:
    """Compute doses per person by country from :func:`matched_days` or its monthly rollup."""
    totals_df = _summed(days, ["location_name"]).withColumnsRenamed(
        {"report_date": "last_report_date", "doses": "total_doses"}
    )
    return totals_df.withColumn(
        "doses_per_person", safe_divide("total_doses", "population")
    )


class CoverageStream(StreamJob):
    """Maintains total doses per country over the days present in both sheets.

    Daily rows are rolled up by month first, so a micro-batch reads only the affected months.
    """

    name = "coverage_stream"
    source_table = "outbreak_days"

    def sinks(self, df: DataFrame) -> list[DataStreamWriter]:
        daily_df = matched_days(sheet(df, DEATHS), sheet(df, VACCINATIONS))
        month_keys = ["report_month", "location_name"]
        daily_table = self.keyed_table(
            "matched_days",
            _MATCHED_DAY_SCHEMA,
            [*month_keys, "report_date"],
            partition="report_month",
        )
        monthly_table = self.keyed_table(
            "matched_months", _MATCHED_DAY_SCHEMA, month_keys
        )
        levels = (monthly_table, partial(_summed, keys=month_keys)), (
            self._coverage(),
            coverage_by_country,
        )
        return [upsert_and_roll_up(daily_df, daily_table, *levels)]

    def result(self) -> DataFrame:
        return self._coverage().read()

    def _coverage(self) -> KeyedTable:
        return self.keyed_table("coverage", _COVERAGE_SCHEMA, ["location_name"])


@job
def stream_global_daily_totals(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream reports into global daily totals; late reports update the day they refer to."""
    return DailyTotalStream(spark, input_dir, output_dir).catch_up()


@job
def stream_vaccination_coverage(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join the death and vaccination streams by day and compute doses per person by country."""
    return CoverageStream(spark, input_dir, output_dir).catch_up()
