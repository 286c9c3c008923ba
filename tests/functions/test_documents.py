"""The malformed JSON in this file is synthetic test data."""

import json

from tablecraft.functions.documents import (
    extract_nested_entries,
    json_kind,
    parse_array,
    parse_object,
)
from tests.support import assert_expression_maps


def test_json_kind_accepts_exactly_one_well_formed_value(spark):
    valid_cases = {
        ' {"a": 1, "a": 2}\n': "object",
        "[]": "array",
        "3": "scalar",
        "null": "scalar",
    }
    invalid_inputs = [
        '{"a": 1',
        "{} trailing",
        "{}]",
        "{},{}",
        "{'a': 1}",
        "[1,]",
        "[NaN]",
        "",
        " ",
        None,
    ]
    assert_expression_maps(
        spark, json_kind("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    scores = {"3": 3, '"3"': None, "3.0": None, "99999999999": None, '{"n": [3]}': None}
    cases = {
        f'{{"score": {raw}, "team": "A"}}': (score, "A")
        for raw, score in scores.items()
    }
    assert_expression_maps(spark, parse_object("x", "score int, team string"), cases)


def test_parse_array_preserves_positions_of_invalid_elements(spark):
    cases = {'[{"n": 1}, 7, null, {}, {"n": 2}]': [1, None, None, None, 2]}
    assert_expression_maps(spark, parse_array("x", "n int")["n"], cases)


def test_extract_nested_entries_follows_first_element_and_stops_at_empty_level(spark):
    outer_array = parse_object("x", "a array<string>")["a"]
    cases = {
        '{"a": [{"b": [4, 5]}, 6]}': ["4", "5"],
        '{"a": [{}, {"b": [6]}]}': None,
        "{}": None,
    }
    assert_expression_maps(spark, extract_nested_entries(outer_array, "b"), cases)


def test_json_encoded_string_is_not_parsed_as_object_at_any_depth(spark):
    inner = {"b": [4]}
    json_strings = [
        json.dumps(inner),
        "\n " + json.dumps(inner),
        json.dumps(inner | {"c": '"' * 50_000}),
    ]
    cases = {
        json.dumps([{"a": [inner]}]): ["4"],
        json.dumps([json.dumps({"a": [inner]})]): None,
    }
    cases |= {json.dumps([{"a": [text, inner]}]): None for text in json_strings}
    assert_expression_maps(
        spark,
        extract_nested_entries(parse_array("x", "a array<string>")[0]["a"], "b"),
        cases,
    )


def test_json_like_string_fields_are_preserved(spark):
    texts = ["{a}", "[1]", "a,", 'a, "{b}", c', '["{b}"]', "\\", "[", "é"]
    cases = {
        json.dumps([{"n": text, "{": 1}, {"n": text}]): [text, text] for text in texts
    }
    assert_expression_maps(spark, parse_array("x", "n string")["n"], cases)
