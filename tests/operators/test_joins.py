from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tablecraft.operators import joins, pairs
from tests.support import assert_rows, collect_column


@pytest.fixture
def facts(table):
    return table([(1, "a"), (2, "b"), (3, None)], "id int, key string")


@pytest.fixture
def marks(table):
    return table([("a",), ("a",), (None,)], "code string")


def test_null_keys_match_only_in_null_safe_joins(facts, marks):
    join_keys = {"key": "code"}
    assert collect_column(joins.join_semi(facts, marks, join_keys), "id", "id") == [1]
    assert collect_column(joins.join_anti(facts, marks, join_keys), "id", "id") == [
        2,
        3,
    ]
    assert collect_column(
        joins.join_anti(facts, marks, join_keys, null_safe=True), "id", "id"
    ) == [2]


def test_duplicate_lookup_keys_do_not_duplicate_rows(facts, marks, table):
    flagged_df = joins.flag_matches(facts, marks, {"key": "code"}, "seen")
    assert collect_column(flagged_df, "seen", "id") == [True, False, False]
    assert_rows(
        joins.filter_by_ids(facts, table([(2,), (2,), (9,)], "id int"), "id"),
        [(2, "b")],
    )


def test_join_latest_joins_each_role_and_drops_unmatched_rows(table):
    games_df = table([("a", "b"), ("a", "x")], "home string, away string")
    history_df = table(
        [("a", 1, 10), ("a", 2, 20), ("b", 1, 30)], "team string, day int, form int"
    )
    joined_df = joins.join_latest(
        games_df, history_df, "team", {"home": "h_{}", "away": "a_{}"}, ["day"]
    )
    assert_rows(
        joined_df.select("home", "away", "h_form", "a_form"), [("a", "b", 20, 30)]
    )


def test_pivot_sides_requires_both_sides_and_keeps_first_row_of_each(table):
    rows = [
        (1, "H", 2, "late"),
        (1, "H", 1, None),
        (1, "A", 3, "y"),
        (2, "H", 4, "alone"),
    ]
    sides_df = table(rows, "game int, side string, row int, note string")
    pivoted_df = joins.pivot_sides(
        sides_df, "game", "side", {"H": "_h", "A": "_a"}, "row"
    )
    assert_rows(pivoted_df.select("game", "note_h", "note_a"), [(1, None, "y")])


def test_many_to_many_join_distributes_skewed_key_without_changing_result(spark):
    key = when(col("id") < 60, -1).when(col("id") < 80, col("id")).alias("key")
    left_df = spark.range(90).select(key, lit("a copy").alias("note"))
    right_df = spark.range(90).select(key, col("id").alias("right_id"))
    joined_df = joins.join_many_to_many(left_df, right_df, ["key"], pairs_per_task=100)
    assert_rows(joined_df, left_df.join(right_df, "key"))
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 60 * 60 / 2


def test_self_join_excludes_self_matches(table):
    df = table(
        [(1, "p"), (2, "p"), (3, "q"), (4, None), (5, None)], "id int, key string"
    )
    assert_rows(joins.self_join_on_key(df, df, "key", "id"), [(1, "p", 2), (2, "p", 1)])


def test_pair_dimension_lists_every_unordered_pair_once(
    table, monkeypatch, many_slices
):
    monkeypatch.setattr(pairs, "_RANKS_PER_RUN", 4)
    labels = [f"c{i:02d}" for i in range(18)]
    df = table([[label] for label in [*labels, *labels, None]], "kind string")
    dimension_df = pairs.build_pair_dimension(pairs.rank_categories(df, "kind"))
    expected = enumerate(combinations_with_replacement(labels, 2), start=1)
    assert_rows(
        dimension_df.select("pair_id", "x_label", "y_label"),
        [(n, *p) for n, p in expected],
    )


def test_pair_id_ignores_member_order(table):
    rows = [(1, "a", "c"), (2, "c", "a"), (3, "b", "b"), (4, "a", "?"), (5, None, "a")]
    df = table(rows, "id int, first string, second string")
    result_df = pairs.with_pair_id(
        df, pairs.rank_categories(df, "first"), "first", "second"
    )
    assert collect_column(result_df, "pair_id", "id") == [3, 3, 4, None, None]
