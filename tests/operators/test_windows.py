"""Test that window operators match pandas, with and without series splitting."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tablecraft.operators import windows
from tablecraft.operators.series import Series
from tests.support import collect_column


@pytest.fixture(scope="module")
def panel():
    """Return a hot key with a NaN run longer than a slice, plus short and all-NaN series."""
    rng = np.random.default_rng(3)
    keys = ["hot"] * 300 + ["a"] * 30 + [None] * 60 + ["one"] + ["void"] * 9
    values = rng.normal(size=len(keys))
    values[rng.random(len(keys)) < 0.25] = np.nan
    values[[*range(3), *range(100, 220), *range(-9, 0)]] = np.nan
    return pd.DataFrame({"key": keys, "step": range(len(keys)), "x": values})


@pytest.fixture
def rows(table, panel):
    records = panel.astype(object).where(panel.notna(), None).to_numpy().tolist()
    return table(records, "key string, step int, x double").repartition(3)


@pytest.fixture(params=[False, True], ids=["whole", "split"])
def series(request, many_slices):
    return Series(["key"], ["step"], split=request.param)


def assert_matches_pandas(result_df, col_name, panel, reference_fn):
    expected = panel.groupby("key", dropna=False)["x"].transform(reference_fn)
    actual = np.array(collect_column(result_df, col_name, "step"), dtype=float)
    np.testing.assert_allclose(actual, expected, rtol=1e-11, atol=1e-13)


def test_cumulative_sum(rows, series, panel):
    result_df = windows.cumulative_sum(rows, series, "x", "y")
    assert result_df.columns == [*rows.columns, "y"]
    assert_matches_pandas(result_df, "y", panel, lambda x: x.cumsum())


def test_sequence_number_and_length(rows, series, panel):
    result_df = windows.sequence_number(rows, series, "place", length="size")
    assert_matches_pandas(result_df, "place", panel, lambda x: np.arange(len(x)) + 1)
    assert_matches_pandas(result_df, "size", panel, len)


def test_expanding_mean(rows, series, panel):
    result_df = windows.expanding_mean(rows, series, {"y": col("x")})
    assert_matches_pandas(result_df, "y", panel, lambda x: x.expanding().mean())


@pytest.mark.parametrize("length", [1, 3, 12])
def test_rolling_mean(rows, series, panel, length):
    result_df = windows.rolling_mean(rows, series, {"y": col("x")}, length)
    assert_matches_pandas(
        result_df, "y", panel, lambda x: x.rolling(length, min_periods=1).mean()
    )


def test_lag_with_default(rows, series, panel):
    result_df = windows.lag(rows, series, {"y": col("x")}, defaults={"y": lit(9.0)})
    assert_matches_pandas(result_df, "y", panel, lambda x: x.shift().fillna(9.0))


def test_backfill(rows, series, panel):
    assert_matches_pandas(
        windows.backfill(rows, series, ["x"]), "x", panel, lambda x: x.bfill()
    )


def test_backfill_supports_non_numeric_types(rows, series):
    timestamp = timestamp_seconds(col("x") * 1e6)
    filled_df = windows.backfill(
        rows.withColumn("moment", timestamp), series, ["x", "moment"]
    )
    assert filled_df.where(~col("moment").eqNullSafe(timestamp)).isEmpty()


def test_tied_rows_share_a_running_total(table):
    df = table(
        [(1, 1, None), (2, 2, 1), (3, 2, 2), (4, 3, None)], "id int, day int, x int"
    )
    totals_df = windows.running_total(df, [], ["day"], "x", "total")
    assert collect_column(totals_df, "total", "id") == [None, 3, 3, 3]


def test_only_long_series_are_split(rows, many_slices):
    assert Series.measured(rows, ["key"], ["step"]).split
    assert not Series.measured(rows.where("key = 'one'"), ["key"], ["step"]).split
