"""Test that approximate and randomized jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pandas as pd
import pytest
from tablecraft.plans.hockey.predictors import approx_roc_auc
from tablecraft.plans.housing.preparation import housing_stratified_split
from tablecraft.plans.trips.profiles import (
    approx_distinct_profile,
    approx_ride_quartiles,
)
from tests.support import connect_duckdb, run_reference_sql


def test_approx_distinct_counts_are_within_five_percent(spark, hostile_dir):
    estimates = approx_distinct_profile(spark, hostile_dir).collect()
    assert len(estimates) == 13
    for name, value_count, estimate in estimates:
        query = f"SELECT count({name}), count(DISTINCT {name}) FROM bike_trips"
        [(exact_count, exact_distinct)] = (
            connect_duckdb(hostile_dir).sql(query).fetchall()
        )
        assert value_count == exact_count
        assert estimate == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_approx_ride_quartiles_are_within_rank_tolerance(spark, hostile_dir):
    trips_pdf = pd.read_parquet(f"{hostile_dir}/bike_trips.parquet")
    trips_pdf["secs"] = (trips_pdf.ended_at - trips_pdf.started_at).dt.total_seconds()
    durations_by_station = (
        trips_pdf[trips_pdf.secs > 0].groupby("start_station_name").secs.apply(sorted)
    )
    station_stats = approx_ride_quartiles(spark, hostile_dir).collect()
    assert len(station_stats) == len(durations_by_station)
    for name, ride_count, min_duration, *quartiles, max_duration in station_stats:
        durations = durations_by_station[name]
        assert (ride_count, min_duration, max_duration) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        for prob, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = 0.001 * ride_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= prob * ride_count <= max_rank + tolerance
            )


def test_approx_roc_auc_is_close_to_exact_auc_per_season(spark, hostile_dir):
    cases_pdf = run_reference_sql("decided_cases", hostile_dir).dropna(
        subset="x_goals_percentage"
    )
    estimates = approx_roc_auc(spark, hostile_dir).collect()
    assert len(estimates) == cases_pdf.season.nunique()
    for season, positives, negatives, estimate in estimates:
        season_pdf = cases_pdf[cases_pdf.season == season]
        assert (positives, negatives) == (
            season_pdf.outscored.sum(),
            (~season_pdf.outscored).sum(),
        )
        rank_sum = season_pdf.x_goals_percentage.rank()[season_pdf.outscored].sum()
        exact_auc = (rank_sum - positives * (positives + 1) / 2) / (
            positives * negatives
        )
        assert estimate == pytest.approx(exact_auc, abs=0.002)


def test_stratified_split_preserves_income_band_proportions(spark, hostile_dir):
    blocks_pdf = pd.read_parquet(f"{hostile_dir}/housing_blocks.parquet")
    split_pdf = (
        housing_stratified_split(spark, hostile_dir)
        .toPandas()
        .merge(blocks_pdf, how="right")
    )
    bands = (
        pd.cut(split_pdf.median_income, [0, 1.5, 3, 4.5, 6, math.inf], labels=False) + 1
    )
    assert split_pdf.income_band.equals(bands)
    is_test = split_pdf.split_name == "test"
    assert is_test.sum() == math.ceil(len(blocks_pdf) / 5)
    per_band = is_test.groupby(bands, dropna=False)
    assert ((per_band.sum() - per_band.size() * is_test.mean()).abs() < 1).all()
