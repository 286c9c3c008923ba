"""Tests that stored tables reach the same state regardless of batching, arrival order or failures.

All response bodies in this file are synthetic.
"""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tablecraft.jobs import DEFAULT_RUN_DAY
from tablecraft.plans.hockey import goalie_history, goalies, results
from tablecraft.plans.hockey.daily import DailyRun, daily_restart_drill
from tablecraft.plans.hockey.goalie_history import GoalieHistory
from tablecraft.plans.sales.register import SaleRegister
from tablecraft.sources.keyed_table import KeyedTable
from tablecraft.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_column,
    make_raw_table,
    read_csv_parts,
)


def make_sale(unique_id, price, address=None):
    return dict(
        unique_id=unique_id, parcel_id="p", sale_price=price, property_address=address
    )


def test_later_batches_update_and_delete_stored_sales(spark, tmp_path):
    register = SaleRegister(spark, str(tmp_path))

    def merge_and_read(*batch):
        register.merge(make_raw_table(spark, "property_sales", batch))
        return register.sales.read().select(
            "unique_id", "property_address", "was_filled"
        )

    assert_rows(merge_and_read(make_sale(5, 1.0)), [(5, None, False)])
    assert_rows(
        merge_and_read(make_sale(7, 2.0, "M ST")),
        [(5, "M ST", True), (7, "M ST", False)],
    )
    # Sale 6 replaces its duplicate 7. Sale 9 is dropped as a duplicate of 5, but still
    # supplies the preferred address for filling nulls.
    last_batch = [make_sale(6, 2.0), make_sale(9, 1.0, "A ST")]
    for batch in (last_batch, last_batch, [make_sale(7, 2.0, "M ST")]):
        assert_rows(merge_and_read(*batch), [(5, "A ST", True), (6, "A ST", True)])


def make_response(response_id, key, body, feed="game", status=200):
    return {
        "response_id": response_id,
        "feed": feed,
        "request_key": key,
        "fetched_at": datetime(2024, 1, 1),
        "status_code": status,
        "body": json.dumps(body),
    }


def test_missing_result_is_backfilled_after_successful_retry(spark, table, tmp_path):
    history = results.win_history(spark, str(tmp_path))
    games_df = table([(1, "1"), (2, "2")], "game_code long, request_key string")
    tie_body = {"homeTeam": {"score": 2}, "awayTeam": {"score": 2}}
    initial = [
        make_response(1, "1", tie_body, status=503),
        make_response(2, "2", {"homeTeam": {"score": "3"}}),
    ]
    retried = [*initial, make_response(3, "1", tie_body), make_response(4, "01", {})]
    inserted_counts = [
        results.refresh_results(
            str(tmp_path), games_df, make_raw_table(spark, "feed_responses", responses)
        )
        for responses in (initial, retried, retried)
    ]
    assert inserted_counts == [1, 1, 0]
    assert collect_column(history.read(), "home_win", "game_code") == [1, None]
    rejected_df = results.open_rejected_responses(spark, str(tmp_path)).read()
    assert_rows(
        rejected_df.select("response_id", "status_code", "verdict"),
        [(1, 503, "failed")],
    )


def test_processed_responses_are_not_reparsed(spark, table, tmp_path):
    games_df = table([(1, "1"), (2, "2")], "game_code long, request_key string")
    responses_df = make_raw_table(
        spark, "feed_responses", [make_response(n, str(n), {}) for n in (1, 2)]
    )
    assert results.refresh_results(str(tmp_path), games_df.limit(1), responses_df) == 1
    empty_bodies_df = responses_df.withColumn("body", lit(""))
    assert results.refresh_results(str(tmp_path), games_df, empty_bodies_df) == 1
    assert results.open_rejected_responses(spark, str(tmp_path)).read().isEmpty()


def make_shots(season, game_no, num_goals, num_shots):
    common_fields = {
        "season": season,
        "is_playoff_game": 0,
        "game_no": game_no,
        "home_team_code": "H",
        "away_team_code": "A",
        "goalie_id_for_shot": 30.0,
        "goalie_name_for_shot": "Keeper",
        "shot_was_on_goal": 1.0,
        "shot_on_empty_net": 0,
    }
    return [
        {**common_fields, "shot_id": n, "goal": int(n < num_goals)}
        for n in range(num_shots)
    ]


def test_late_arriving_games_update_subsequent_stats(spark, tmp_path):
    history = GoalieHistory(spark, str(tmp_path))
    performances = history.performances

    def load_game(*game_args):
        return history.refresh(make_raw_table(spark, "shots", make_shots(*game_args)))

    assert [
        load_game(2021, 2, 4, 30),
        load_game(2021, 1, 2, 20),
        load_game(2021, 1, 2, 20),
    ] == [1, 1, 0]
    assert collect_column(performances.read(), "season_save_pct", "game_code") == [
        0.9,
        0.88,
    ]
    assert collect_column(performances.read(), "before_gaa", "game_code") == [None, 2]
    load_game(2014, 1, 5, 10)
    assert collect_column(performances.read(), "before_gaa", "game_code") == [
        None,
        5,
        2,
    ]
    assert collect_column(performances.read(), "last_in_net", "game_code") == [0, 1, 1]


def test_incremental_loads_match_full_load(spark, sample_dir, tmp_path):
    shots_df = read_table(spark, sample_dir, "shots")
    history = GoalieHistory(spark, str(tmp_path))
    is_late = F.hash("shot_id") % 3 == 0
    for batch_df in (shots_df.filter(~is_late), shots_df.filter(is_late)):
        history.refresh(batch_df)
    files_before = set(tmp_path.rglob("*"))
    assert history.refresh(shots_df) == 0 and set(tmp_path.rglob("*")) == files_before
    performances_df = history.performances.read().drop(*goalies.COUNT_COLUMNS)
    assert_matches_sql(performances_df, "refresh_goalie_history", sample_dir)


def test_new_game_does_not_recompute_earlier_seasons(spark, tmp_path, monkeypatch):
    history = GoalieHistory(spark, str(tmp_path))
    recomputed_seasons = []

    def spy_season_figures(performances, settled):
        recomputed_seasons.extend(row.season for row in performances.collect())
        return goalies.with_season_figures(performances, settled)

    initial_shots = make_shots(2020, 1, 1, 9) + make_shots(2021, 1, 2, 9)
    history.refresh(make_raw_table(spark, "shots", initial_shots))
    files_before = set(tmp_path.rglob("season=2020/*"))
    monkeypatch.setattr(goalie_history, "with_season_figures", spy_season_figures)
    assert (
        history.refresh(
            make_raw_table(spark, "shots", initial_shots + make_shots(2021, 2, 3, 9))
        )
        == 1
    )
    assert (
        recomputed_seasons == [2021, 2021]
        and set(tmp_path.rglob("season=2020/*")) == files_before
    )


@pytest.mark.parametrize("unwritten", ["goalie_history", "goalie_shots"])
def test_late_shot_is_logged_exactly_once_after_retry(
    spark, tmp_path, monkeypatch, unwritten
):
    history = GoalieHistory(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    late_goal, *on_time_shots = make_shots(2021, 1, 1, 10) + make_shots(2021, 2, 3, 10)
    history.refresh(make_raw_table(spark, "shots", on_time_shots), load_no=1)

    def failing_upsert(table, *args):
        if table.path.endswith(unwritten):
            raise RuntimeError("power cut")
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        history.refresh(make_raw_table(spark, "shots", [late_goal]), load_no=2)
    history.refresh(make_raw_table(spark, "shots", [late_goal]), load_no=2)
    columns = ["load_no", "game_code", "change_kind", "season_gaa", "before_gaa"]
    assert_rows(
        history.changes.read().select(columns),
        [
            (1, 202101, "added", 0.0, None),
            (1, 202102, "added", 1.5, 0.0),
            (2, 202101, "corrected", 1.0, None),
            (2, 202102, "corrected", 2.0, 1.0),
        ],
    )
    assert collect_column(history.performances.read(), "shots_faced", "game_code") == [
        10,
        10,
    ]


def land_file_and_corrupt_previous(spark, input_dir, table_name, rows):
    """Corrupt a raw table's existing files so that rereading them fails, then append a new file."""
    for file in (input_dir / f"{table_name}.parquet").glob("*.parquet"):
        original_stat = file.stat()
        # Deliberately corrupt the file, preserving its size and modification time.
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    make_raw_table(spark, table_name, rows).coalesce(1).write.parquet(
        f"{input_dir}/{table_name}.parquet", "append"
    )


def test_refresh_reads_only_new_files_and_applies_late_shots(spark, tmp_path):
    late_goal, *on_time_shots = make_shots(2021, 1, 1, 10) + make_shots(2021, 2, 3, 10)
    for batch, expected in (
        (on_time_shots, [0.0, 1.5]),
        ([late_goal], [1.0, 2.0]),
        ([], [1.0, 2.0]),
    ):
        land_file_and_corrupt_previous(spark, tmp_path, "shots", batch)
        stored_df = goalie_history.refresh_goalie_history(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        assert collect_column(stored_df, "season_gaa", "game_code") == expected


def test_games_and_responses_are_joined_across_batches(spark, tmp_path):
    for game_code, response_key, expected in ((1, 2, []), (2, 3, [2]), (4, 1, [1, 2])):
        land_file_and_corrupt_previous(
            spark,
            tmp_path,
            "team_games",
            [dict(game_code=game_code, situation="all", playoff_game=0)],
        )
        land_file_and_corrupt_previous(
            spark,
            tmp_path,
            "feed_responses",
            [make_response(game_code, str(response_key), {})],
        )
        stored_df = results.refresh_win_history(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        assert collect_column(stored_df, "game_code", "game_code") == expected


@pytest.mark.slow
def test_restarted_daily_run_stores_expected_rows_exactly_once(
    spark, sample_dir, tmp_path, caplog
):
    counts_df = daily_restart_drill(spark, sample_dir, output_dir=str(tmp_path))
    assert_matches_sql(counts_df, "daily_matchup_run", sample_dir)
    assert (
        "lack a goalie" in caplog.text and "different numbers of games" in caplog.text
    )
    assert read_csv_parts(tmp_path / "home_sides_csv").goalie_id.isna().any()
    averages = read_csv_parts(tmp_path / "scoring_table_csv").goals_for_avg_home
    assert averages.equals(averages.round(2))

    rerun = DailyRun(spark, sample_dir, str(tmp_path))
    assert (rerun.refresh_wins(), rerun.refresh_goalies()) == (0, 0)
    assert rerun.has_tables_for(DEFAULT_RUN_DAY) and not rerun.has_tables_for(
        date(2025, 1, 1)
    )
    rerun.rebuild_tables(DEFAULT_RUN_DAY)
    for name, df in rerun.stored().items():
        query_name = (
            f"refresh_{name}" if name.endswith("history") else f"matchup_{name}"
        )
        assert_matches_sql(df.drop(*goalies.COUNT_COLUMNS), query_name, sample_dir)
