"""Tests for hockey jobs on a synthetic league small enough to verify by hand.

H hosts A in nine games. H wins each of the first seven 3-1. The eighth is tied 7-7 and A wins
the shootout. H loses the ninth 0-2. Each goalie faces ten shots per game.
"""

import json
from datetime import datetime

import pytest
from tablecraft.plans.hockey.odds import odds_board, odds_outcomes
from tablecraft.plans.hockey.teams import team_standings
from tablecraft.plans.sales.cleaning import address_repair_preview
from tablecraft.streaming.hockey import stream_latest_odds
from tests.support import assert_rows, write_input_tables

GOALS = [(3, 1)] * 7 + [(7, 7), (0, 2)]


def make_response(response_id, feed, body, key="league", hour=0):
    return {
        "response_id": response_id,
        "feed": feed,
        "request_key": key,
        "fetched_at": datetime(2024, 3, 5, hour),
        "status_code": 200,
        "body": json.dumps(body),
    }


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    team_games, shots = [], []
    responses = [
        make_response(0, "schedule", [{"DATE": "3/5/2024", "AWAY": "A", "HOME": "H"}])
    ]
    for game_no, (home, away) in enumerate(GOALS, start=1):
        game_code = 202300 + game_no
        final_score = {
            "homeTeam": {"score": home},
            "awayTeam": {"score": away + (home == away)},
        }
        responses.append(
            make_response(game_no, "game", final_score, key=str(game_code))
        )
        game = dict(
            season=2023,
            playoff_game=0,
            game_date=20240100 + game_no,
            game_code=game_code,
        )
        shot = dict(
            season=2023,
            is_playoff_game=0,
            game_no=game_no,
            goalie_name_for_shot="Keeper",
        )
        shot.update(
            home_team_code="H",
            away_team_code="A",
            shot_was_on_goal=1,
            shot_on_empty_net=0,
        )
        for team, side, scored, conceded in (
            ("H", "HOME", home, away),
            ("A", "AWAY", away, home),
        ):
            row = dict(
                game,
                team=team,
                home_or_away=side,
                situation="all",
                goals_against=conceded,
            )
            # The second row is a revision and must be ignored.
            for goals in (scored, 99):
                team_games.append(dict(row, row_id=len(team_games), goals_for=goals))
            team_shot = dict(
                shot,
                is_home_team=int(team == "H"),
                goalie_id_for_shot=1 + (team == "H"),
            )
            shots += [
                dict(team_shot, shot_id=len(shots) + n, goal=int(n < scored))
                for n in range(10)
            ]
    input_dir = tmp_path_factory.mktemp("league")
    return write_input_tables(
        spark, input_dir, team_games=team_games, shots=shots, feed_responses=responses
    )


def test_standings(spark, league):
    columns = [
        "team",
        "outcome",
        "games_played",
        "season_points",
        "points_per_game",
        "won",
    ]
    assert_rows(
        team_standings(spark, league).filter("games_played > 7").select(columns),
        [
            ("H", "TIE", 8, 15, 15 / 8, 0),
            ("A", "TIE", 8, 1, 1 / 8, 1),
            ("H", "LOSS", 9, 15, 15 / 9, 0),
            ("A", "WIN", 9, 3, 3 / 9, 1),
        ],
    )


def make_odds_event(*outcomes, start="2024-03-05T23:00:00Z", markets=(), bookmakers=()):
    first_bookmaker = {"markets": [{"outcomes": outcomes}, *markets]}
    return {"commence_time": start, "bookmakers": [first_bookmaker, *bookmakers]}


def price(name, value):
    return {"name": name, "price": value}


def test_odds_board_returns_latest_price_for_games_up_to_cutoff(spark, tmp_path):
    latest_events = [
        make_odds_event(
            price("A", -150),
            price("B", "even"),
            {"price": 1},
            start="2024-03-06T06:00:00Z",
        ),
        make_odds_event(price("A", 999), price("C", 999), start="2024-03-06T06:00:01Z"),
    ]
    earlier_events = [
        make_odds_event(price("A", 100), price("B", 120), price("C", 130))
    ]
    responses = [
        make_response(1, "odds", latest_events, hour=9),
        make_response(2, "odds", earlier_events, hour=8),
    ]
    board_df = odds_board(
        spark, write_input_tables(spark, tmp_path, feed_responses=responses)
    )
    assert_rows(
        board_df.select("team_name", "price"), [("A", -150), ("B", None), ("C", 130)]
    )
    assert board_df.first().cutoff == "2024-03-06T06:00:00Z"


def test_malformed_array_element_does_not_affect_valid_elements(spark, tmp_path):
    events = [
        make_odds_event(price("A", 1), bookmakers=[5]),
        make_odds_event(price("B", 2), markets=["junk"]),
        make_odds_event(price("C", 3), "junk", price("D", 4)),
    ]
    input_dir = write_input_tables(
        spark, tmp_path, feed_responses=[make_response(1, "odds", events)]
    )
    assert_rows(
        odds_outcomes(spark, input_dir).drop("response_id", "commence_time"),
        [
            (0, 0, "A", 1),
            (1, 0, "B", 2),
            (2, 0, "C", 3),
            (2, 1, "N/A", None),
            (2, 2, "D", 4),
        ],
    )
    streamed_df = stream_latest_odds(spark, input_dir).select("team_name", "price")
    assert_rows(streamed_df, zip("ABCD", [1, 2, 3, 4]))


def test_repair_preview_suggests_min_parcel_address_for_null_address(spark, tmp_path):
    known_addresses = [("p", "B ST"), ("p", "A ST"), ("p", "B ST"), (None, "C ST")]
    sales = [
        dict(unique_id=n, parcel_id=parcel, property_address=address)
        for n, (parcel, address) in enumerate(
            [("p", None), ("q", None), (None, None), *known_addresses]
        )
    ]
    assert_rows(
        address_repair_preview(
            spark, write_input_tables(spark, tmp_path, property_sales=sales)
        ),
        [(0, "p", "A ST", 3, 2), (1, "q", None, 0, 0), (2, None, None, 0, 0)],
    )
