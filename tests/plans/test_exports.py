"""Tests for job side effects: exports, logging and validation errors."""

import logging
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest

from tablecraft.errors import DataQualityError
from tablecraft.operators.profiling import null_profile
from tablecraft.plans.bonds.quotes import load_train_test_pair
from tablecraft.plans.crime.incidents import clean_incidents
from tablecraft.plans.crime.reports import clean_crime_reports
from tablecraft.plans.hockey.feeds import feed_response_triage
from tablecraft.plans.hockey.schedule import schedule_code_check
from tablecraft.plans.housing.preparation import housing_prepared_features
from tablecraft.plans.outbreak import vaccinations
from tablecraft.plans.sales.analysis import correlation_report
from tablecraft.plans.trips.cleaning import clean_trips
from tablecraft.reporting import log_summary
from tablecraft.sources.files import load_table
from tablecraft.sources.tables import read_table
from tablecraft.sources.versions import list_current_partitions
from tests.support import (
    assert_rows,
    write_input_tables,
    make_raw_table,
    read_csv_parts,
    rows_scanned,
    run_reference_sql,
)


def test_reprocessing_a_month_overwrites_only_its_partition(
    spark, sample_dir, tmp_path
):
    total_rows = clean_trips(spark, sample_dir, output_dir=str(tmp_path)).count()
    (export_path,) = map(str, tmp_path.iterdir())
    before = list_current_partitions(spark, export_path)
    clean_trips(spark, sample_dir, output_dir=str(tmp_path), month="2021-03")
    after = list_current_partitions(spark, export_path)
    assert {Path(partition).name for partition in set(before) ^ set(after)} == {
        "start_month=2021-03"
    }
    exported_pdf = pd.concat(
        read_csv_parts(Path(urlparse(partition).path)) for partition in after
    )
    assert (
        len(exported_pdf) == total_rows
        and exported_pdf.started_at.is_monotonic_increasing
    )


def test_crime_reports_are_profiled_and_snapshotted(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tablecraft")
    run_day = date(2022, 1, 9)
    cleaned_df = clean_crime_reports(
        spark, sample_dir, output_dir=str(tmp_path), run_day=run_day
    )
    assert (
        len(read_csv_parts(tmp_path / "crime_reports_2022-01-09")) == cleaned_df.count()
    )
    assert "null_count" in caplog.text and "Admin Error reports" in caplog.text


@pytest.mark.parametrize(
    "job, name",
    [(clean_crime_reports, "crime_reports"), (clean_incidents, "crime_incidents")],
)
def test_report_and_export_share_one_scan(spark, sample_dir, caplog, job, name):
    caplog.set_level(logging.INFO, "tablecraft")
    raw_df = read_table(spark, sample_dir, name)
    with rows_scanned(spark) as scans:
        job(spark, sample_dir)
    assert scans == [raw_df.count()]
    profile_message, *count_messages = caplog.messages
    log_summary("On its own", null_profile(raw_df))
    assert profile_message.splitlines()[1:] == caplog.messages[-1].splitlines()[1:]
    if job is clean_crime_reports:
        assert count_messages == [
            f"Admin Error reports: {raw_df.where(raw_df.crime == 'Admin Error').count()}"
        ]


@pytest.mark.parametrize("job", [clean_crime_reports, clean_incidents])
def test_empty_table_still_logs_null_profile(spark, tmp_path, caplog, job):
    caplog.set_level(logging.INFO, "tablecraft")
    assert job(
        spark, write_input_tables(spark, tmp_path, crime_reports=[], crime_incidents=[])
    ).isEmpty()
    assert "null_count" in caplog.text


def test_yearly_files_are_unioned_by_column_name(spark, tmp_path):
    old_df = make_raw_table(
        spark, "crime_incidents", [{"shooting": "Y", "reporting_area": " "}]
    )
    new_df = make_raw_table(
        spark, "crime_incidents", [{"shooting": "maybe", "lat": -1.0}]
    )
    old_df.write.parquet(f"{tmp_path}/crime_incidents_2016.parquet")
    new_df.select(new_df.columns[::-1]).write.parquet(
        f"{tmp_path}/crime_incidents_2017.parquet"
    )
    cleaned_df = clean_incidents(spark, str(tmp_path))
    assert_rows(
        cleaned_df.select("shooting", "reporting_area", "lat", "street"),
        [(1, -999, 0.0, "Missing"), (None, None, 0.0, "Missing")],
    )


def test_staging_table_and_view_contain_all_matched_days(spark, sample_dir):
    started_count = vaccinations.vaccination_progress(spark, sample_dir).count()
    staging_df, view_df = map(
        spark.table, [vaccinations.STAGING_TABLE, vaccinations.PROGRESS_VIEW]
    )
    assert dict(staging_df.dtypes)["rolling_total_vax"] == "decimal(18,0)"
    assert (
        staging_df.count()
        == view_df.count()
        == len(run_reference_sql("vaccinated_days", sample_dir))
        > started_count
    )


def test_every_response_is_stored_or_quarantined(spark, sample_dir, tmp_path):
    verdicts_df = feed_response_triage(spark, sample_dir, output_dir=str(tmp_path))
    quarantined_df = load_table(spark, f"{tmp_path}/quarantined_responses")
    assert "body" in quarantined_df.columns
    assert_rows(
        quarantined_df.select(verdicts_df.columns),
        verdicts_df.where("verdict <> 'parsed'"),
    )
    for feed, parsed_count in (
        verdicts_df.where("verdict = 'parsed'").groupBy("feed").count().collect()
    ):
        stored_df = load_table(spark, f"{tmp_path}/parsed_responses/{feed}")
        assert stored_df.where("payload IS NOT NULL").count() == parsed_count


def test_both_correlation_matrices_are_exported(spark, sample_dir, tmp_path):
    correlation_report(spark, sample_dir, output_dir=str(tmp_path))
    assert len(read_csv_parts(tmp_path / "numeric_correlations")) == 7 * 7
    assert len(read_csv_parts(tmp_path / "coded_correlations")) == 15 * 15


def test_unsupported_format_raises_before_any_write(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        load_train_test_pair(
            spark, sample_dir, output_dir=str(tmp_path), test_format="xlsx"
        )
    assert not list(tmp_path.iterdir())


def test_strict_schedule_check_lists_unknown_codes_in_error(spark, sample_dir):
    with pytest.raises(DataQualityError) as exc_info:
        schedule_code_check(spark, sample_dir, strict=True)
    for code in run_reference_sql("schedule_code_check", sample_dir).team_code:
        assert repr(code) in str(exc_info.value)


def test_housing_preparation_options(spark, tmp_path):
    blocks = [
        {"block_id": 1, "median_house_value": 1.0, "ocean_proximity": "INLAND"},
        {"block_id": 2, "ocean_proximity": "ISLAND"},
    ]
    input_dir = write_input_tables(spark, tmp_path, housing_blocks=blocks)
    prepared_df = housing_prepared_features(spark, input_dir, bedrooms_per_room=False)
    assert_rows(prepared_df, [(1, *[0.0] * 10, 0), (2, *[0.0] * 10, None)])
    with pytest.raises(DataQualityError, match="ISLAND"):
        housing_prepared_features(spark, input_dir, strict=True)
