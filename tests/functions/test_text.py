import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from tablecraft.functions import text
from tablecraft.functions.conditions import lookup, recode
from tests.support import assert_expression_maps, assert_rows, evaluate


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("abZÉñ1 '-.\n", max_size=12), min_size=20, max_size=40))
def test_title_case_matches_python(spark, texts):
    assert evaluate(spark, text.title_case("x"), texts, "string") == [
        t.title() for t in texts
    ]


def test_title_case_capitalizes_after_digits_and_apostrophes(spark):
    cases = {
        "O'BRIEN 1ST  ST-JAMES": "O'Brien 1St  St-James",
        " a": " A",
        "": "",
        None: None,
    }
    assert_expression_maps(spark, text.title_case("x"), cases)


def test_split_first_keeps_later_separators_in_second_part(spark):
    cases = {
        " 1 ST. ANN RD , TOWN, X ": ["1 ST. ANN RD", "TOWN, X"],
        "NO COMMA": ["NO COMMA", None],
        ",": ["", ""],
        None: [None, None],
    }
    assert_expression_maps(spark, array(*text.split_first("x", ",")), cases)


def test_split_part_from_right_returns_null_for_missing_part(spark):
    assert_expression_maps(
        spark,
        text.split_part_from_right("x", ".", 3),
        {"a. b.c.d": "b", "c.d": None, "..": ""},
    )


@pytest.mark.parametrize(
    "start, stop", [(0, 4), (-2, None), (2, -1), (5, 2), (-20, 20)]
)
def test_slice_text_matches_python(spark, start, stop):
    cases = {value: value[start:stop] for value in ("0013_02", "a", "")}
    assert_expression_maps(spark, text.slice_text("x", start, stop), cases)


def test_parse_count_accepts_only_plain_numbers(spark):
    invalid_inputs = [
        "1,204",
        "n/a",
        "",
        " 12",
        "12\n",
        "12.",
        ".5",
        "+3",
        "1e3",
        "1" * 16,
        "٣",
        None,
    ]
    cases = {
        "12": 12,
        "12.0": 12,
        "12.9": 12,
        "-0.5": 0,
        "-7": -7,
        "9" * 15: 10**15 - 1,
    }
    assert_expression_maps(
        spark, text.parse_count("x"), cases | dict.fromkeys(invalid_inputs)
    )


def test_digits_to_int_ignores_non_digits(spark):
    cases = {
        "$27,750": 27750,
        "$389.00": 38900,
        "Not Priced": None,
        "1" * 19: None,
        None: None,
    }
    assert_expression_maps(spark, text.digits_to_int("x"), cases)


def test_bucket_by_substring_uses_first_match_and_preserves_null(spark):
    bucket_expr = text.bucket_by_substring("x", {"ab": "first", "b": "second"}, "other")
    assert_expression_maps(
        spark, bucket_expr, {"b ab": "first", "b": "second", "AB": "other", None: None}
    )


def test_replace_text_is_literal_and_regex_clean_uses_regex(spark):
    assert_expression_maps(
        spark,
        text.replace_text("x", {".0": "", "$": "S"}),
        {"10.0$": "10S", "100": "100"},
    )
    assert_expression_maps(spark, text.regex_clean("x", r"\d+", ""), {"12 a 34": "a"})


def test_contains_any_propagates_null(spark):
    cases = {"Mega Van": True, "Meganium": False, None: None}
    assert_expression_maps(spark, text.contains_any("x", ["Mega ", "Primal "]), cases)


def test_join_labels_and_composite_key_combine_columns(table):
    df = table([(2021, 7), (2021, None), (None, 7)], "a int, b int")
    assert_rows(
        df.select(text.join_labels("a", "b", "/"), text.composite_key(["a", "b"])),
        [("2021/7", 20217), ("2021", None), (None, None)],
    )


def test_lookup_nulls_and_recode_keeps_unmapped_values(spark):
    assert_expression_maps(
        spark, lookup("x", {"Y": 1, None: 0}), {"Y": 1, "y": None, None: 0}
    )
    assert_expression_maps(
        spark, recode("x", {"Y": "Yes", "?": None}), {"Y": "Yes", "y": "y", "?": None}
    )
