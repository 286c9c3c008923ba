import pytest
from pyspark.sql.functions import col, desc

from tablecraft.errors import DataQualityError
from tablecraft.operators import checks, cleaning, picking
from tests.support import NAN, assert_rows, collect_column


@pytest.fixture
def groups(table):
    rows = [
        (1, "p", "b"),
        (2, "p", "a"),
        (3, "p", "c"),
        (4, "p", None),
        (5, "q", None),
        (6, None, "z"),
        (7, None, None),
    ]
    return table(rows, "id int, key string, value string")


def test_fill_with_group_min_fills_only_groups_with_non_null_keys(groups):
    filled_df = cleaning.fill_with_group_min(groups, "key", "value")
    assert collect_column(filled_df, "value", "id") == [
        "b",
        "a",
        "c",
        "a",
        None,
        "z",
        None,
    ]


def test_fill_with_group_last_uses_last_value_before_default(groups):
    filled_df = cleaning.fill_with_group_last(groups, ["key"], "value", ["id"], "?")
    assert collect_column(filled_df, "value", "id") == [
        "b",
        "a",
        "c",
        "c",
        "?",
        "z",
        "?",
    ]


def test_nulls_can_be_filled_from_another_column(groups):
    filled_df = cleaning.fill_nulls(groups, {"value": col("key")})
    assert collect_column(filled_df, "value", "id") == [
        "b",
        "a",
        "c",
        "p",
        "q",
        "z",
        None,
    ]


def test_update_where_skips_rows_with_null_condition(groups):
    updated_df = cleaning.update_where(groups, col("key") != "p", "value", "!")
    assert collect_column(updated_df, "value", "id") == [
        "b",
        "a",
        "c",
        None,
        "!",
        "z",
        None,
    ]


def test_split_columns_pads_with_null_and_does_not_trim(table):
    df = table([("a| b|c",), ("a",)], "x string")
    split_df = cleaning.split_columns(df, "x", "|", ["one", "two"])
    assert_rows(split_df.drop("x"), [("a", " b"), ("a", None)])


def test_per_group_selection_treats_null_key_as_a_group(groups):
    assert collect_column(
        picking.first_row_per_group(groups, ["key"], ["id"]), "id", "id"
    ) == [1, 5, 6]
    assert collect_column(
        picking.last_row_per_group(groups, ["key"], ["value"]), "id", "id"
    ) == [3, 5, 6]
    assert_rows(
        picking.last_value_per_group(groups, ["key"], "value", ["id"]),
        [("p", "c"), (None, "z")],
    )
    top_n_df = picking.first_n_per_group(groups, ["key"], [desc("id")], 2)
    assert collect_column(top_n_df, "id", "id") == [3, 4, 5, 6, 7]


def test_unknown_values_log_warning_or_raise_in_strict_mode(groups, table, caplog):
    allowed_df = table([("a",), ("a",), ("b",), ("c",), ("q",), (None,)], "code string")
    unknown_df = checks.check_domain(groups, ["key", "value"], allowed_df)
    assert_rows(unknown_df, [("p", 4), ("z", 1)])
    checks.report_unknown_values(unknown_df, "codes", strict=False)
    assert "Unknown codes: ['p', 'z']" in caplog.text
    with pytest.raises(DataQualityError, match="'p', 'z'"):
        checks.report_unknown_values(unknown_df, "codes", strict=True)


def test_checks_report_empty_groups(groups):
    counts_df = checks.check_counts_match(groups, "key", ["p", "absent"], "value")
    assert_rows(counts_df, [("p", 3, False), ("absent", 0, False)])
    lookup_df = groups.filter("id = 1")
    coverage_df = checks.check_join_coverage(
        groups, lookup_df, ["value"], "key", ["p", "absent"], 1
    )
    assert_rows(coverage_df, [("p", 4, 3, True), ("absent", 0, 0, False)])


def test_require_complete_reports_columns_with_missing_values(table):
    df = table([(1, NAN)], "a int, b double")
    checks.require_complete(df, ["a"])
    with pytest.raises(DataQualityError, match="'b': 1"):
        checks.require_complete(df, ["a", "b"])
