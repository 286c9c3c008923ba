import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablecraft.functions import numbers
from tests.support import INF, NAN, assert_expression_maps, assert_rows, evaluate


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-50_000, 50_000), min_size=30, max_size=60))
@example([125, 2675, 1015])
def test_round_half_even_matches_numpy(spark, thousandths):
    values = [value / 1000 for value in thousandths]
    rounded = evaluate(spark, numbers.round_half_even("x", 2), values, "double")
    assert rounded == np.round(values, 2).tolist()


def test_nan_to_null_keeps_infinity_and_finite_nulls_it(spark):
    values = [1.5, NAN, -INF, None]
    assert evaluate(spark, numbers.nan_to_null("x"), values, "double") == [
        1.5,
        None,
        -INF,
        None,
    ]
    assert evaluate(spark, numbers.finite("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
    ]


def test_cut_uses_right_closed_intervals(spark):
    bin_expr = numbers.cut("x", [0, 1.5, 3, INF], [1, 2, 3])
    assert_expression_maps(
        spark,
        bin_expr,
        {0.0: None, 1.5: 1, 3.0: 2, 3.1: 3, NAN: None, None: None},
        "double",
    )


def test_equal_width_bin_handles_maximum_and_zero_width_range(spark):
    cases = {0.0: 0, 2.5: 1, 10.0: 3, None: None}
    assert_expression_maps(
        spark, numbers.equal_width_bin("x", 0.0, 10.0, 4), cases, "double"
    )
    assert_expression_maps(
        spark, numbers.equal_width_bin("x", 7.0, 7.0, 4), {7.0: 0, None: None}, "double"
    )


def test_percent_and_sum_columns_return_null_instead_of_raising(table):
    df = table([(1, 4), (1, 0), (None, 2)], "a long, b long")
    assert_rows(
        df.select(numbers.percent("a", "b"), numbers.sum_columns(["a", "b"])),
        [(25.0, 5), (None, 1), (None, None)],
    )
