"""Official game results, read from the game feed because team statistics omit shootout winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, when

from tablecraft.jobs import job
from tablecraft.operators.picking import last_row_per_group
from tablecraft.operators.stacking import union_all
from tablecraft.plans.hockey.feeds import GAME_FEED, RESPONSE_ORDER
from tablecraft.reporting import logger
from tablecraft.scratch import checkpoint, materialize, resolve_output_folder
from tablecraft.sources.files import load_table, store_table
from tablecraft.sources.history import append_new_rows, is_above_high_watermark
from tablecraft.sources.intake import taking_in
from tablecraft.sources.keyed_table import KeyedTable
from tablecraft.sources.responses import PARSED_COLUMN, verdict
from tablecraft.sources.tables import read_table
from tablecraft.sources.versions import list_complete_versions

SCORE_SCHEMA = (
    "away_team string, away_score int, home_team string, home_score int, home_win int"
)
_RESPONSE_SCHEMA = "response_id bigint, request_key string, fetched_at timestamp_ntz"


def filter_full_regular_season_games(team_games: DataFrame) -> DataFrame:
    """Keep the rows that cover all play situations of a regular-season game."""
    return team_games.filter((col("situation") == "all") & (col("playoff_game") == 0))


def list_played_games(team_games: DataFrame) -> DataFrame:
    """List each regular-season ``game_code`` with the ``request_key`` used to fetch its result."""
    game_codes = (
        filter_full_regular_season_games(team_games).select("game_code").distinct()
    )
    return game_codes.withColumn("request_key", col("game_code").cast("string"))


def _scores(valid_responses: DataFrame) -> DataFrame:
    away = col("game.awayTeam")
    home = col("game.homeTeam")
    return valid_responses.withColumn("game", GAME_FEED.payload).select(
        "request_key",
        *RESPONSE_ORDER,
        away["abbrev"].alias("away_team"),
        away["score"].alias("away_score"),
        home["abbrev"].alias("home_team"),
        home["score"].alias("home_score"),
        (home["score"] >= away["score"]).cast("int").alias("home_win"),
    )


def get_latest_scores(responses: DataFrame) -> DataFrame:
    """Return the teams, scores and ``home_win`` from the latest valid response per request."""
    return last_row_per_group(
        _scores(GAME_FEED.usable(responses)), ["request_key"], RESPONSE_ORDER
    )


def join_game_results(games: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner-join the games from :func:`list_played_games` to their latest scores."""
    return games.join(get_latest_scores(responses), "request_key")


def _open_history_table(
    spark: SparkSession, path: str, schema: str, key_col: str
) -> KeyedTable:
    return KeyedTable(spark, path, schema, [key_col], append_only=True, bucketed=True)


def win_history(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of game results in ``output_dir``."""
    schema = f"game_code bigint, {SCORE_SCHEMA}"
    return _open_history_table(spark, f"{output_dir}/win_history", schema, "game_code")


def open_rejected_responses(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the quarantine table of failed and malformed game responses in ``output_dir``."""
    schema = f"{_RESPONSE_SCHEMA}, status_code int, body string, verdict string"
    return _open_history_table(
        spark, f"{output_dir}/rejected_game_responses", schema, "response_id"
    )


def _process_new_responses(output_dir: str, responses: DataFrame) -> DataFrame:
    """Parse or quarantine each new game response, and return all responses parsed so far."""
    spark = responses.sparkSession
    schema = f"{_RESPONSE_SCHEMA}, {SCORE_SCHEMA}"
    parsed_table = _open_history_table(
        spark, f"{output_dir}/parsed_game_responses", schema, "response_id"
    )
    rejected_table = open_rejected_responses(spark, output_dir)
    game_responses = responses.filter(col("feed") == GAME_FEED.name)
    # Look up only the IDs in the stored tables. Few are redelivered, so the response bodies
    # do not need to be shuffled.
    response_ids = game_responses.select("response_id")
    processed_ids = materialize(
        union_all(
            table.match(response_ids, "left_semi")
            for table in (parsed_table, rejected_table)
        )
    )
    new_responses = game_responses.join(processed_ids, "response_id", "left_anti")
    classified = materialize(new_responses.withColumn("verdict", verdict([GAME_FEED])))
    new_count = classified.count()
    if new_count:
        parsed_table.upsert(_scores(classified.filter(col("verdict") == PARSED_COLUMN)))
        rejected_table.upsert(classified.filter(col("verdict") != PARSED_COLUMN))
    logger.info("New game responses: %d", new_count)
    return parsed_table.read()


def _update_pending_games(history: KeyedTable, games: DataFrame) -> DataFrame:
    """Save and return the games from this or earlier loads that are missing from the history."""
    spark = history.spark
    pending_path = f"{history.path}/_waiting"
    if list_complete_versions(spark, pending_path):
        games = games.unionByName(load_table(spark, pending_path))
    return store_table(history.match(games, "left_anti").distinct(), pending_path)


def refresh_results(output_dir: str, games: DataFrame, responses: DataFrame) -> int:
    """Append missing results to the history, backfilling gaps below its highest game code.

    Games and responses only need to be supplied once, in any order: both are persisted so they
    can be matched in a later run. Failed and malformed responses are quarantined with their
    status and body. Returns the number of games added.
    """
    history = win_history(games.sparkSession, output_dir)
    pending_games = _update_pending_games(history, games)
    results = pending_games.join(
        _process_new_responses(output_dir, responses), "request_key"
    )
    added_count = append_new_rows(
        history, last_row_per_group(results, ["game_code"], RESPONSE_ORDER)
    )
    logger.info("Games added to the win history: %d", added_count)
    return added_count


def refresh_results_from_new_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> int:
    """Run :func:`refresh_results` on the input files that have not been ingested yet."""
    history_path = win_history(spark, output_dir).path
    with (
        taking_in(spark, input_dir, "team_games", history_path) as game_batch,
        taking_in(spark, input_dir, "feed_responses", history_path) as response_batch,
    ):
        if not game_batch.new_files and not response_batch.new_files:
            return 0
        return refresh_results(
            output_dir, list_played_games(game_batch.rows), response_batch.rows
        )


@job
def refresh_win_history(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load game results from new input files, and return the full history."""
    resolved_dir = resolve_output_folder(spark, output_dir)
    refresh_results_from_new_files(spark, input_dir, resolved_dir)
    return win_history(spark, resolved_dir).read()


@job
def games_to_fetch(spark: SparkSession, input_dir: str) -> DataFrame:
    """List games without a valid response: ``new`` if above the high watermark, else ``gap``."""
    responses = read_table(spark, input_dir, "feed_responses")
    fetch_stats = (
        responses.filter(col("feed") == GAME_FEED.name)
        .groupBy("request_key")
        .agg(
            count("*").alias("attempts"),
            bool_or(verdict([GAME_FEED]) == PARSED_COLUMN).alias("answered"),
        )
    )
    games = list_played_games(read_table(spark, input_dir, "team_games"))
    game_status = games.join(fetch_stats, "request_key", "left").fillna(
        {"attempts": 0, "answered": False}
    )
    game_status = checkpoint(game_status)
    is_new = is_above_high_watermark(game_status.filter(col("answered")), "game_code")
    reason = when(is_new, "new").otherwise("gap")
    return game_status.filter(~col("answered")).select(
        "game_code", reason.alias("reason"), "attempts"
    )
