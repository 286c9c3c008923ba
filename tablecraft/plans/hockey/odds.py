"""Betting odds, extracted from the first market of each game's first bookmaker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tablecraft.functions.dates import next_day_cutoff
from tablecraft.functions.documents import extract_nested_entries, parse_json_entries
from tablecraft.functions.text import full_match
from tablecraft.jobs import job
from tablecraft.operators.cleaning import fill_nulls
from tablecraft.operators.picking import last_row_per_group
from tablecraft.plans.hockey.feeds import ODDS_FEED, RESPONSE_ORDER
from tablecraft.sources.tables import read_table

# Evening games in North America start after midnight UTC, so a game day ends at this hour.
GAME_DAY_END_HOUR = 6

QUOTE_ORDER = [*RESPONSE_ORDER, "game_position", "outcome_position"]

_UTC_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Flatten the valid odds responses into one row per game and outcome."""
    games = ODDS_FEED.usable(responses).select(
        *RESPONSE_ORDER, posexplode(ODDS_FEED.payload).alias("game_position", "game")
    )
    entries = extract_nested_entries(col("game.bookmakers"), "markets", "outcomes")
    outcomes = parse_json_entries(entries, "name string, price int")
    quotes = games.select(
        "*", posexplode(outcomes).alias("outcome_position", "outcome")
    )
    return quotes.select(
        *QUOTE_ORDER,
        "game.commence_time",
        col("outcome.name").alias("team_name"),
        "outcome.price",
    )


def get_latest_quotes(quotes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest quote for each non-null team name, even if its price is null."""
    team_quotes = quotes.filter(col("team_name").isNotNull()).drop("commence_time")
    return last_row_per_group(team_quotes, [*within, "team_name"], QUOTE_ORDER)


def get_daily_prices(responses: DataFrame) -> DataFrame:
    """Return the latest price per fetch day and team, for games on that game day or earlier."""
    quotes = parse_quotes(responses).withColumns(
        {
            "fetch_day": col("fetched_at").cast("date"),
            "cutoff": next_day_cutoff("fetched_at", GAME_DAY_END_HOUR),
        }
    )
    start_time = col("commence_time")
    eligible = quotes.filter(
        full_match(start_time, _UTC_TIMESTAMP_PATTERN) & (start_time <= col("cutoff"))
    )
    latest = get_latest_quotes(eligible, within=["fetch_day", "cutoff"])
    return latest.select("fetch_day", "team_name", "cutoff", "price")


@job
def odds_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every quoted team and price, with its position in the response."""
    quotes = parse_quotes(read_table(spark, input_dir, "feed_responses"))
    return fill_nulls(quotes.drop("fetched_at"), {"team_name": "N/A"})


@job
def odds_board(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each day's latest price per team, for games that start by 06:00 UTC the next day."""
    return get_daily_prices(read_table(spark, input_dir, "feed_responses"))
