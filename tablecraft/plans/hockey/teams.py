"""Per-game team standings and recent form (moving averages of team statistics)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablecraft.functions.conditions import case_when, is_true, lookup
from tablecraft.functions.numbers import nan_to_null
from tablecraft.jobs import job
from tablecraft.operators.picking import first_row_per_group
from tablecraft.operators.series import Series
from tablecraft.operators.smoothing import moving_features
from tablecraft.operators.stacking import explode_rows
from tablecraft.operators.windows import cumulative_sum, expanding_mean, running_sums
from tablecraft.plans.hockey.results import (
    join_game_results,
    list_played_games,
    filter_full_regular_season_games,
)
from tablecraft.scratch import checkpoint
from tablecraft.sources.tables import read_table

HOME, AWAY = "HOME", "AWAY"
FIRST_SEASON = 2020
POINTS_BY_RESULT = {"WIN": 2, "TIE": 1}

# Moving average window size. Form is unreliable until a team has played more games than this
# in the season.
FORM_WINDOW_GAMES = 7

RECORDED_STATISTICS = [
    "goals_for",
    "goals_against",
    "penalties_for",
    "penalties_against",
    "shots_on_goal_for",
    "shots_on_goal_against",
    "x_goals_for",
    "x_goals_against",
    "hits_for",
    "hits_against",
    "corsi_percentage",
    "x_goals_percentage",
]
STATISTICS = [*RECORDED_STATISTICS, "points_from_game"]

TEAM_DAY_KEY = ["team", "game_date"]


def filter_recent_team_games(team_games: DataFrame) -> DataFrame:
    """Keep the full-game regular-season rows from ``FIRST_SEASON`` onwards."""
    return filter_full_regular_season_games(team_games).filter(
        col("season") >= FIRST_SEASON
    )


def build_team_timeline(
    team_games: DataFrame, statistics: Sequence[str] = ()
) -> tuple[DataFrame, Series]:
    """Return the first row per team and game date, and the per-team ``Series`` over those rows."""
    goals_for = nan_to_null("goals_for")
    goals_against = nan_to_null("goals_against")
    outcome = case_when(
        [
            (goals_for > goals_against, "WIN"),
            (goals_for < goals_against, "LOSS"),
            (goals_for == goals_against, "TIE"),
        ]
    )
    game_records = filter_recent_team_games(team_games).select(
        *TEAM_DAY_KEY,
        "game_code",
        "season",
        "home_or_away",
        outcome.alias("outcome"),
        lookup(outcome, POINTS_BY_RESULT, default=0).alias("points_from_game"),
        "row_id",
        *(nan_to_null(name).alias(name) for name in statistics),
    )
    games = checkpoint(first_row_per_group(game_records, TEAM_DAY_KEY, ["row_id"]))
    return games, Series.measured(games, ["team"], ["game_date"])


def with_standings(games: DataFrame, team_series: Series) -> DataFrame:
    """Add season-to-date games played, wins, ties and points, including the current game."""
    increments = {
        "games_played": lit(1),
        "season_wins": is_true(col("outcome") == "WIN").cast("int"),
        "season_ties": is_true(col("outcome") == "TIE").cast("int"),
        "season_points": col("points_from_game"),
    }
    standings = running_sums(games, team_series.within("season"), increments)
    return standings.withColumn(
        "points_per_game", col("season_points") / col("games_played")
    )


def has_enough_games(games_played_col: str = "games_played") -> Column:
    """Return whether a team has played enough games this season for its form to be used."""
    return col(games_played_col) > FORM_WINDOW_GAMES


def with_win_label(games: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``won`` from the official result, so that a game tied on goals still has a winner."""
    joined = games.join(results.select("game_code", "home_win"), "game_code", "left")
    won = lookup("home_or_away", {HOME: col("home_win"), AWAY: 1 - col("home_win")})
    return joined.select(*games.columns, won.alias("won"))


@job
def team_standings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's result, points and season standing after every game."""
    team_games = read_table(spark, input_dir, "team_games")
    results = join_game_results(
        list_played_games(team_games), read_table(spark, input_dir, "feed_responses")
    )
    return with_win_label(
        with_standings(*build_team_timeline(team_games)), results
    ).drop("row_id")


@job
def team_moving_averages(
    spark: SparkSession, input_dir: str, *, length: int = FORM_WINDOW_GAMES
) -> DataFrame:
    """Compute the EWMA and rolling mean of each team statistic, before and after every game."""
    games, team_series = build_team_timeline(
        read_table(spark, input_dir, "team_games"), RECORDED_STATISTICS
    )
    suffixes = ["ewma", "ewma_before", "rolling_mean", "rolling_mean_before"]
    return explode_rows(
        moving_features(games, team_series, STATISTICS, length),
        (
            {
                "statistic": name,
                **{suffix: col(f"{name}_{suffix}") for suffix in suffixes},
            }
            for name in STATISTICS
        ),
        keep=TEAM_DAY_KEY,
    )


@job
def team_scoring_pace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's season-to-date goal total, and actual and expected goals per game."""
    statistics = ["goals_for", "x_goals_for"]
    games, team_series = build_team_timeline(
        read_table(spark, input_dir, "team_games"), statistics
    )
    season_series = team_series.within("season")
    per_game_cols = {f"{name}_per_game": col(name) for name in statistics}
    with_totals = cumulative_sum(games, season_series, "goals_for", "season_goals")
    return expanding_mean(with_totals, season_series, per_game_cols).select(
        *TEAM_DAY_KEY, "season_goals", *per_game_cols
    )
