"""Streams must not lose or duplicate rows after a restart, and must handle late-arriving rows.

The response bodies in this file are synthetic test data.
"""

from datetime import datetime

import pytest
from tablecraft.sources.tables import MAX_BATCH_BYTES_SETTING, read_table
from tablecraft.streaming.hockey import FormStream, ResultStream
from tablecraft.streaming.outbreak import CoverageStream
from tablecraft.streaming.trips import TripStream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_raw_table,
    session_settings,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def scattered_dir(spark, hostile_dir, tmp_path_factory):
    """The dirty input tables, each repartitioned into three files, one per micro-batch."""
    input_dir = tmp_path_factory.mktemp("scattered")
    for name in (
        "bike_trips",
        "feed_responses",
        "outbreak_days",
        "shots",
        "team_games",
    ):
        repartitioned_df = read_table(spark, hostile_dir, name).repartition(3)
        repartitioned_df.write.parquet(f"{input_dir}/{name}.parquet")
    with session_settings(spark, {MAX_BATCH_BYTES_SETTING: 1}):
        yield str(input_dir)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows as one Parquet file to a raw table in ``tmp_path``."""

    def append_rows(name, *rows):
        df = make_raw_table(spark, name, rows).coalesce(1)
        df.write.parquet(f"{tmp_path}/{name}.parquet", mode="append")

    return append_rows


def test_trips_are_written_or_quarantined_exactly_once_after_batch_replay(
    spark, scattered_dir, tmp_path
):
    stream = TripStream(spark, scattered_dir, str(tmp_path))
    stream.catch_up()
    # Delete the last batch's commit log entry so that Spark replays it on restart.
    commit_files = list(tmp_path.glob("*/*_checkpoint/commits/*2*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    valid_df = stream.catch_up()
    assert_matches_sql(valid_df, "stream_clean_trips", scattered_dir)
    reasons = [
        row.reason
        for row in spark.read.parquet(f"{stream.folder}/quarantine").collect()
    ]
    assert set(reasons) == {"incomplete", "non_positive_length"}
    assert (
        valid_df.count() + len(reasons)
        == read_table(spark, scattered_dir, "bike_trips").count()
    )


def test_invalid_game_responses_are_quarantined(spark, scattered_dir):
    stream = ResultStream(spark, scattered_dir)
    stream.catch_up()
    verdicts = run_reference_sql("feed_response_triage", scattered_dir)
    rejected = verdicts.query("feed == 'game' and verdict != 'parsed'")
    quarantined = spark.read.parquet(f"{stream.folder}/quarantine").select(
        "response_id", "verdict"
    )
    assert_rows(quarantined, zip(rejected.response_id, rejected.verdict))


def test_score_arriving_before_its_game_is_not_lost(spark, tmp_path, land):
    stream = ResultStream(spark, str(tmp_path))
    game = {"situation": "all", "playoff_game": 0}
    response = {"feed": "game", "status_code": 200, "fetched_at": datetime(2024, 1, 1)}
    land("team_games", {**game, "game_code": 1})
    land(
        "feed_responses",
        {**response, "response_id": 7, "request_key": "2", "body": "{}"},
    )
    assert stream.catch_up().collect() == []
    land("team_games", {**game, "game_code": 2})
    assert_rows(stream.catch_up().select("game_code", "response_id"), [(2, 7)])


def test_running_stream_emits_coverage_only_after_both_sheets_arrive(
    spark, tmp_path, land
):
    stream = CoverageStream(spark, str(tmp_path))
    day = {
        "location_name": "Isle",
        "report_date": datetime(2021, 1, 1),
        "continent": "East",
    }
    land("outbreak_days", {**day, "sheet": "vaccinations", "new_vaccinations": "30"})
    (query,) = stream.follow(interval="1 second")
    try:
        query.processAllAvailable()
        assert stream.result().collect() == []
        land("outbreak_days", *[{**day, "sheet": "deaths", "population": 100.0}] * 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(stream.result(), [("Isle", 2, day["report_date"], 100.0, 60, 0.6)])


def test_late_original_record_replaces_its_revision_in_team_form(spark, tmp_path, land):
    stream = FormStream(spark, str(tmp_path))
    game = {"team": "A", "game_date": 20210101, "season": 2020, "playoff_game": 0}
    for row_id, goals in [(5, 9.0), (2, 3.0)]:
        land(
            "team_games",
            {**game, "situation": "all", "row_id": row_id, "goals_for": goals},
        )
        assert_rows(
            stream.catch_up().select("games_in_form", "goals_for_avg"), [(1, goals)]
        )
