"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tablecraft import scratch
from tablecraft.operators import joins, picking, windows
from tablecraft.operators.series import Series
from tablecraft.plans.crime.incidents import clean_incidents
from tablecraft.plans.housing.values import housing_least_squares
from tablecraft.plans.outbreak.rates import global_daily_totals
from tablecraft.plans.outbreak.vaccinations import vaccination_progress
from tablecraft.plans.trips.stations import trips_with_station_ids
from tablecraft.sources.files import write_csv_partitions
from tablecraft.sources.folders import glob_paths
from tablecraft.sources.tables import read_table
from tests.support import (
    assert_rows,
    get_physical_plan,
    rows_scanned,
    session_settings,
    get_forced_split_settings,
    stored_plans,
)

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """A DataFrame with half its rows on one key; auto-broadcast is disabled to expose the skew."""
    with session_settings(spark, get_forced_split_settings(max_series_rows=500)):
        yield spark.range(0, NUM_ROWS, 1, 8).selectExpr(
            "IF(id % 2 = 0, 0, id) AS key", "id"
        )


def assert_no_skew(df):
    partitions = (
        df.groupBy(spark_partition_id()).agg(count("y").alias("rows")).collect()
    )
    assert sum(partition.rows for partition in partitions) == NUM_ROWS
    assert max(partition.rows for partition in partitions) < NUM_ROWS / 3


@pytest.mark.parametrize(
    "operator, options", [(windows.running_sums, ()), (windows.rolling_mean, (7,))]
)
def test_skewed_series_is_split_across_partitions(skewed, operator, options):
    series = Series.measured(skewed, ["key"], ["id"])
    assert_no_skew(operator(skewed, series, {"y": col("id")}, *options))


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_hot_key_is_split_when_dimension_cannot_be_broadcast(skewed, key):
    fact_df = skewed.withColumn("key", expr(key))
    key_counts_df = fact_df.groupBy(col("key").alias("other")).agg(
        count("*").alias("y")
    )
    assert_no_skew(
        joins.enrich(fact_df, key_counts_df, {"key": "other"}, null_safe=True)
    )


def test_group_aggregates_are_joined_without_skew(skewed):
    result = joins.with_group_aggregates(skewed, ["key"], "id", y=count("*"))
    assert_no_skew(result)
    assert_rows(
        result.groupBy("y").count(),
        [(1, NUM_ROWS // 2), (NUM_ROWS // 2, NUM_ROWS // 2)],
    )


def test_groups_are_reduced_before_the_shuffle(skewed):
    first_row_plan = get_physical_plan(
        picking.first_row_per_group(skewed, ["key"], ["id"])
    )
    first_n_plan = get_physical_plan(
        picking.first_n_per_group(skewed, ["key"], ["id"], 7)
    )
    assert "partial_min_by" in first_row_plan.partition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", first_n_plan.partition("Exchange")[2])


def test_duplicate_rows_are_exported_by_multiple_tasks(skewed, tmp_path):
    duplicates_df = skewed.selectExpr("1 AS month", "2 AS at")
    write_csv_partitions(duplicates_df, f"{tmp_path}/out", "month", ["at"])
    assert len(list(tmp_path.rglob("*.csv"))) > 3


def test_station_id_lookup_does_not_shuffle_trips(spark, sample_dir):
    plan = get_physical_plan(trips_with_station_ids(spark, sample_dir))
    assert (
        plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan
    )


def collect_physical_plans(spark, job, input_dir):
    with stored_plans(spark) as plans:
        result = job(spark, input_dir)
    return [plan for thread_plans in plans.values() for plan in thread_plans] + [
        get_physical_plan(result)
    ]


def test_all_years_of_incidents_are_cleaned_in_one_scan(spark, sample_dir):
    assert get_physical_plan(clean_incidents(spark, sample_dir)).count("FileScan") == 1


def test_deaths_and_vaccinations_are_joined_once(spark, sample_dir):
    plans = collect_physical_plans(spark, vaccination_progress, sample_dir)
    assert sum("sheet#" in plan and "Join" in plan for plan in plans) == 1


def test_least_squares_does_not_materialize_features(spark, sample_dir):
    *materialized_plans, _ = collect_physical_plans(
        spark, housing_least_squares, sample_dir
    )
    assert not any("features#" in plan for plan in materialized_plans)


def test_least_squares_scans_once_per_fitting_step(spark, sample_dir):
    with rows_scanned(spark) as scans:
        housing_least_squares(spark, sample_dir)
    # One scan each for medians, moments, categories, label dispersion, and MLlib's fit and summary.
    assert scans.count(read_table(spark, sample_dir, "housing_blocks").count()) == 6


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        scan = get_physical_plan(global_daily_totals(spark, sample_dir)).partition(
            "FileScan"
        )[2]
    assert "EqualTo(sheet,deaths)" in scan and "IsNotNull(continent)" in scan
    assert "location_name" not in scan


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_workspace_deletes_only_its_own_tables(spark):
    with scratch.workspace(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(0, 3, 1, 1))
        (temp_file,) = temp_df.inputFiles()
        result = scratch.materialize(temp_df)
    assert result.count() == 3 and not glob_paths(spark, temp_file)


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
