from datetime import date

import pytest
from pyspark.sql.functions import col

from tablecraft.errors import SchemaError
from tablecraft.operators import columns, filters, stacking
from tests.support import NAN, assert_rows


@pytest.fixture
def awkward(table):
    return table(
        [(1, 2.5, "a", True)],
        "`#` int, `Sp. Atk` double, `Name ` string, `a``b` boolean",
    )


def test_columns_with_special_characters_can_be_selected_reordered_and_renamed(awkward):
    assert columns.select_columns(awkward, ["Sp. Atk", 0]).columns == ["Sp. Atk", "#"]
    assert columns.relocate(awkward, ["a`b"], after="#").columns == [
        "#",
        "a`b",
        "Sp. Atk",
        "Name ",
    ]
    assert columns.add_suffix(awkward, "_x", exclude=["#"]).columns[:2] == [
        "#",
        "Sp. Atk_x",
    ]
    assert columns.columns_matching(awkward, columns.NUMBER, exclude=["#"]) == [
        "Sp. Atk"
    ]
    assert columns.columns_matching(awkward, suffix=" ") == ["Name "]


def test_missing_column_raises_unless_absent_type_is_set(awkward):
    with pytest.raises(SchemaError, match="Name"):
        columns.drop_columns(awkward, ["Name"])
    with pytest.raises(SchemaError, match="new"):
        columns.select_columns(awkward, ["new"])
    assert_rows(
        columns.select_columns(awkward, ["#", "new"], absent_type="int"), [(1, None)]
    )


def test_cast_columns_parses_decimal_strings_and_nulls_invalid_values(table):
    df = table(
        [("12.0", 3.9), ("n/a", NAN), ("3000000000", 1e20)], "a string, b double"
    )
    cast_df = columns.cast_columns(df, {"a": "bigint", "b": "int"})
    assert_rows(cast_df, [(12, 3), (None, None), (3_000_000_000, None)])


def test_nan_is_missing_but_empty_string_is_not(table):
    df = table(
        [(1, "", 0.0), (2, None, 0.0), (3, "a", NAN)], "id int, a string, b double"
    )
    assert_rows(filters.drop_missing(df).select("id"), [(1,)])
    assert_rows(filters.keep_missing(df, ["b"]).select("id"), [(3,)])


def test_negated_filters_keep_rows_with_nulls(table):
    df = table([("United States",), ("b",), (None,)], "a string")
    assert_rows(filters.filter_in(df, "a", ["b"]), [("b",)])
    assert_rows(
        filters.filter_in(df, "a", ["b"], negate=True), [("United States",), (None,)]
    )
    assert_rows(filters.delete_where(df, col("a") != "b"), [("b",), (None,)])
    assert_rows(filters.filter_like(df, "a", "%STATES%"), [("United States",)])
    assert_rows(filters.split_by_value(df, "a", ["b", None])[None], [(None,)])


def test_filter_by_date_matches_only_unpadded_date_strings(table):
    df = table([("3/5/2024",), ("03/05/2024",), ("postponed",)], "day string")
    assert_rows(filters.filter_by_date(df, "day", date(2024, 3, 5)), [("3/5/2024",)])


def test_union_tagged_aligns_columns_by_name(table):
    source_dfs = {
        "old": table([(1, "a")], "n int, t string"),
        "new": table([("b",)], "t string"),
    }
    assert_rows(
        stacking.union_tagged(source_dfs, "origin"),
        [(1, "a", "old"), (None, "b", "new")],
    )


def test_union_distinct_flags_source_columns_of_each_value(table):
    df = table([("a", "b"), ("a", "b"), ("b", "c")], "start string, end string")
    assert_rows(
        stacking.union_distinct(df, ["start", "end"]),
        [("a", True, False), ("b", True, True), ("c", False, True)],
    )
