"""Streaming jobs that maintain game results, odds, goalie statistics and team form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    max_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tablecraft.functions.numbers import nan_to_null
from tablecraft.jobs import job
from tablecraft.operators.picking import first_row_per_group, first_n_per_group
from tablecraft.plans.hockey.feeds import GAME_FEED
from tablecraft.plans.hockey.goalies import filter_eligible_shots
from tablecraft.plans.hockey.odds import get_latest_quotes, parse_quotes
from tablecraft.plans.hockey.results import (
    SCORE_SCHEMA,
    get_latest_scores,
    list_played_games,
)
from tablecraft.plans.hockey.teams import (
    FORM_WINDOW_GAMES,
    TEAM_DAY_KEY,
    filter_recent_team_games,
)
from tablecraft.sources.keyed_table import KeyedTable
from tablecraft.sources.tables import read_table
from tablecraft.streaming.runner import (
    StreamJob,
    append_to_parquet,
    upsert_and_roll_up,
    upsert_into,
)

FORM_STATISTICS = [
    "goals_for",
    "goals_against",
    "penalties_for",
    "penalties_against",
    "corsi_percentage",
    "x_goals_percentage",
]

_RESULT_SCHEMA = f"game_code bigint, response_id bigint, {SCORE_SCHEMA}"
_QUOTE_SCHEMA = (
    "team_name string, price int, fetched_at timestamp_ntz, response_id bigint"
)
_GOALIE_GAME_SCHEMA = """
    season int, goalie_id bigint, game_no bigint, shots_faced bigint, goals_allowed bigint
"""
_GOALIE_SEASON_SCHEMA = """
    season int, goalie_id bigint, games bigint, shots_faced bigint, goals_allowed bigint,
    season_gaa double, season_save_pct double
"""
_FORM_SCHEMA = f"""
    team string, last_game_date int, last_game_code bigint, games_in_form int,
    {", ".join(f"{name}_avg double" for name in FORM_STATISTICS)},
    form_games array<struct<
        game_date: int, game_code: bigint, row_id: bigint,
        {", ".join(f"{name}: double" for name in FORM_STATISTICS)}
    >>
"""


class ResultStream(StreamJob):
    """Maintains the latest score for each game and quarantines invalid responses.

    Scores are stored for every game code and filtered to played games at read time, so a score
    that arrives before its game's statistics is not lost.
    """

    name = "result_stream"
    source_table = "feed_responses"

    def sinks(self, df: DataFrame) -> list[DataStreamWriter]:
        game_code = col("request_key").try_cast("long")
        game_responses_df = df.filter(game_code.cast("string") == col("request_key"))
        scores_df = get_latest_scores(game_responses_df).withColumn(
            "game_code", game_code
        )
        return [
            upsert_into(scores_df, self._results()),
            append_to_parquet(GAME_FEED.rejected(df), f"{self.folder}/quarantine"),
        ]

    def result(self) -> DataFrame:
        played_games_df = list_played_games(
            read_table(self.spark, self.input_dir, "team_games")
        )
        return self._results().read().join(played_games_df, "game_code", "left_semi")

    def _results(self) -> KeyedTable:
        return self.keyed_table("results", _RESULT_SCHEMA, ["game_code"])


class OddsStream(StreamJob):
    """Maintains the latest odds quote for each team."""

    name = "odds_stream"
    source_table = "feed_responses"

    def sinks(self, df: DataFrame) -> list[DataStreamWriter]:
        return [upsert_into(get_latest_quotes(parse_quotes(df)), self._quotes())]

    def result(self) -> DataFrame:
        return self._quotes().read()

    def _quotes(self) -> KeyedTable:
        return self.keyed_table("quotes", _QUOTE_SCHEMA, ["team_name"])


def season_totals(goalie_games: DataFrame) -> DataFrame:
    """Aggregate per-game goalie statistics into one row per goalie and season."""
    games = count("*")
    shots = F.sum("shots_faced")
    goals = F.sum("goals_allowed")
    return goalie_games.groupBy("season", "goalie_id").agg(
        games.alias("games"),
        shots.alias("shots_faced"),
        goals.alias("goals_allowed"),
        (goals / games).alias("season_gaa"),
        ((shots - goals) / shots).alias("season_save_pct"),
    )


class GoalieStream(StreamJob):
    """Maintains season statistics per goalie. State is kept per game, so game counts are exact."""

    name = "goalie_stream"
    source_table = "shots"

    def sinks(self, df: DataFrame) -> list[DataStreamWriter]:
        key_columns = ["season", "goalie_id", "game_no"]
        games_table = self.keyed_table(
            "games", _GOALIE_GAME_SCHEMA, key_columns, partition="season"
        )
        games_df = (
            filter_eligible_shots(df)
            .groupBy(key_columns)
            .agg(count("*").alias("shots_faced"), F.sum("goal").alias("goals_allowed"))
        )
        return [
            upsert_and_roll_up(games_df, games_table, (self._seasons(), season_totals))
        ]

    def result(self) -> DataFrame:
        return self._seasons().read()

    def _seasons(self) -> KeyedTable:
        return self.keyed_table(
            "seasons", _GOALIE_SEASON_SCHEMA, ["season", "goalie_id"]
        )


def compute_recent_form(games_df: DataFrame) -> DataFrame:
    """Average each team's statistics over its latest games, collecting them in ``form_games``.

    Games are first deduplicated by team and day, keeping the lowest ``row_id``.
    """
    deduplicated_df = first_row_per_group(games_df, TEAM_DAY_KEY, ["row_id"])
    recent_games_df = first_n_per_group(
        deduplicated_df, ["team"], [desc("game_date")], FORM_WINDOW_GAMES
    )
    return recent_games_df.groupBy("team").agg(
        F.max("game_date").alias("last_game_date"),
        max_by("game_code", "game_date").alias("last_game_code"),
        count("*").cast("int").alias("games_in_form"),
        *(avg(nan_to_null(name)).alias(f"{name}_avg") for name in FORM_STATISTICS),
        collect_list(struct(*games_df.drop("team").columns)).alias("form_games"),
    )


class FormStream(StreamJob):
    """Maintains each team's form over a rolling seven-game window.

    A game that has left the window can never re-enter it, so the only state needed is the latest
    seven games, which are stored in the team's row.
    """

    name = "form_stream"
    source_table = "team_games"

    def sinks(self, df: DataFrame) -> list[DataStreamWriter]:
        def merge_with_stored_games(batch_df: DataFrame) -> DataFrame:
            stored_df = self._form().read(matching=batch_df.select("team"))
            return compute_recent_form(
                batch_df.unionByName(stored_df.select("team", inline("form_games")))
            )

        games_df = filter_recent_team_games(df).select(
            *TEAM_DAY_KEY, "game_code", "row_id", *FORM_STATISTICS
        )
        return [upsert_into(games_df, self._form(), merge_with_stored_games)]

    def result(self) -> DataFrame:
        return self._form().read().drop("form_games")

    def _form(self) -> KeyedTable:
        return self.keyed_table("form", _FORM_SCHEMA, ["team"])


@job
def stream_win_history(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream game responses into the results table, upserting the latest score for each game."""
    return ResultStream(spark, input_dir, output_dir).catch_up()


@job
def stream_latest_odds(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream odds responses into a table of the latest quoted price for each team."""
    return OddsStream(spark, input_dir, output_dir).catch_up()


@job
def stream_goalie_season_totals(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream shots into games played, goals against and save percentage per goalie and season."""
    return GoalieStream(spark, input_dir, output_dir).catch_up()


@job
def stream_team_form(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream team games into each team's seven-game form, handling late and duplicate rows."""
    return FormStream(spark, input_dir, output_dir).catch_up()
