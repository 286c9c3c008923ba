import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tablecraft.operators import aggregates, charts, correlation, profiling
from tablecraft.operators.anova import anova, f_upper_tail
from tablecraft.operators.quantiles import column_medians, exact_quantiles
from tests.support import INF, NAN, assert_rows, collect_column


def test_exact_quantiles_match_numpy(table, many_slices):
    rng = np.random.default_rng(1)
    samples = {
        "tied": rng.integers(0, 40, 301),
        "two": [1, 2],
        None: rng.normal(size=50),
    }
    rows = [(key, float(x)) for key, sample in samples.items() for x in [*sample, NAN]]
    probs = {"low": 0.0, "q1": 0.25, "mid": 0.5, "p90": 0.9, "high": 1.0}
    assert_rows(
        exact_quantiles(table(rows, "key string, x double"), ["key"], "x", probs),
        [
            (key, *np.quantile(xs, list(probs.values())).tolist())
            for key, xs in samples.items()
        ],
    )


def test_median_interpolates_and_is_none_for_all_null_column(table):
    df = table([(n, None) for n in (1, 2, 3, 4, None)], "a int, b double")
    assert column_medians(df, {name: col(name) for name in "ab"}) == {
        "a": 2.5,
        "b": None,
    }


def test_group_stats_with_and_without_grouping_keys(table):
    df = table(
        [("a", 1), ("a", 1), ("a", 7), (None, 4), ("b", None)], "key string, x int"
    )
    aggregations = {name: (name, "x") for name in ("count", "sum", "median", "nunique")}
    assert_rows(
        aggregates.group_stats(df, ["key"], aggregations),
        [("a", 3, 9, 1.0, 2), (None, 1, 4, 4.0, 1), ("b", 0, None, None, 0)],
    )
    assert_rows(aggregates.group_stats(df, [], aggregations), [(4, 13, 2.5, 3)])
    with pytest.raises(ValueError, match="mode"):
        aggregates.group_stats(df, [], {"x": ("mode", "x")})


def test_duplicate_distinct_and_value_counts(table):
    df = table([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "x string")
    assert_rows(aggregates.count_duplicates(df), [(6, 3)])
    assert_rows(aggregates.count_duplicates(df.limit(0)), [(0, 0)])
    assert_rows(
        df.agg(
            *(
                aggregates.count_unique("x", include_null)
                for include_null in (False, True)
            )
        ),
        [(2, 3)],
    )
    frequencies = [("a", 3, 0.75), ("b", 1, 0.25), (None, 2, None)]
    assert_rows(aggregates.value_counts(df, "x"), frequencies)


def test_correlations_match_pandas_with_missing_values(table):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(80, 3)), columns=["a", "b", "far"])
    pdf = pdf.assign(b=pdf.a - pdf.b, far=pdf.far + 1e4, constant=0.1, void=np.nan)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = table(pdf.to_numpy().tolist(), ", ".join(f"{name} double" for name in pdf))
    expected = [
        (a, b, int((pdf[a] + pdf[b]).count()), None if np.isnan(r) else float(r))
        for a, column in pdf.corr().items()
        for b, r in column.items()
    ]
    assert_rows(correlation.corr_matrix(df.repartition(7), list(pdf)), expected)
    target_corr_df = correlation.corr_with_target(df, list(pdf), "b")
    assert_rows(target_corr_df, [(a, n, r) for a, b, n, r in expected if b == "b"])


def test_filter_correlated_pairs_options(table):
    rows = [("a", "a", 1.0), ("a", "b", -0.9), ("b", "a", -0.9), ("a", "c", None)]
    corr_df = table(rows, "column_a string, column_b string, correlation double")
    assert_rows(correlation.filter_correlated_pairs(corr_df), rows[:1])
    assert_rows(
        correlation.filter_correlated_pairs(corr_df, unique=True, absolute=True),
        rows[1:2],
    )


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(0.0, 1.0), (2.0, 5.0), (INF, 0.0), (1.0, None)], (2, 2.0, 1.0, 1.0)),
        ([(0.0, 3.0), (2.0, 3.0)], (2, 0.0, 3.0, None)),
        ([(1.0, 3.0), (1.0, 4.0)], (2, None, None, None)),
        ([], (0, None, None, None)),
    ],
)
def test_trend_line(table, points, expected):
    assert_rows(
        correlation.fit_trend_line(table(points, "x double, y double"), "x", "y"),
        [expected],
    )


def test_anova_matches_known_values_with_large_mean(table):
    rows = [
        ("low" if y < 4 else "high", "same", str(y), None, y + 1e9) for y in range(1, 7)
    ]
    df = table(rows, "half string, one string, each string, none string, y double")
    results = {row.feature: row[1:] for row in anova(df, df.columns[:4], "y").collect()}
    assert results == {
        "half": (2, 6, pytest.approx(13.5), pytest.approx(0.0213116, rel=1e-5)),
        "one": (1, 6, None, None),
        "each": (6, 6, None, None),
        "none": (0, 0, None, None),
    }


@pytest.mark.parametrize("statistic", [0.0, 0.01, 1.0, 3.7, 25.0])
@pytest.mark.parametrize("degrees", [1, 9, 1_000_000])
def test_f_upper_tail_matches_closed_forms(statistic, degrees):
    p_numerator_dof_2 = (1 + 2 * statistic / degrees) ** (-degrees / 2)
    p_denominator_dof_2 = 1 - (degrees * statistic / (2 + degrees * statistic)) ** (
        degrees / 2
    )
    assert f_upper_tail(statistic, 2, degrees) == pytest.approx(
        p_numerator_dof_2, rel=1e-8, abs=0
    )
    assert f_upper_tail(statistic, degrees, 2) == pytest.approx(
        p_denominator_dof_2, rel=1e-7, abs=0
    )


def test_histogram_includes_empty_bins_and_skips_all_missing_columns(table):
    df = table(
        [(x, 5.0, NAN) for x in (0.0, 0.5, 3.0, INF)], "a double, b double, c double"
    )
    histogram_df = charts.histogram(df, df.columns, bins=3)
    assert collect_column(histogram_df, "row_count", ["column_name", "bin_no"]) == [
        2,
        0,
        1,
        4,
        0,
        0,
    ]


def test_box_plot_stats(table):
    df = table([[x] for x in (1.0, 2.0, 3.0, 4.0, 100.0, NAN)], "x double")
    assert_rows(charts.box_plot_stats(df, "x"), [(5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)])
    assert_rows(
        charts.box_plot_stats(df.limit(0), "x"), [(0, None, None, None, None, None, 0)]
    )


def test_profile_breaks_mode_ties_by_smallest_value(table):
    df = table(
        [("b", 0.0), ("b", -0.0), ("", NAN), ("", None)], "word string, x double"
    )
    assert_rows(
        profiling.profile_table(df),
        [
            ("word", "text", 4, 2, 0, 0.0, 2, None, None, None, None, "", 2),
            ("x", "number", 4, 2, 2, 50.0, 1, 0.0, 0.0, 0.0, 0.0, None, None),
        ],
    )


def test_profiling_empty_table_returns_one_row_per_column(table):
    empty_df = table([], "x double")
    assert_rows(profiling.null_profile(empty_df), [("x", "double", False, 0, None)])
    assert_rows(profiling.approximate_distinct_profile(empty_df), [("x", 0, 0)])
    assert_rows(profiling.describe_numeric(empty_df), [("x", 0, *[None] * 7)])
