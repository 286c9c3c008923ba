"""Definitions of the game, schedule and odds feeds, and validation of their raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.jobs import job
from tablecraft.scratch import materialize, resolve_output_folder
from tablecraft.sources.files import store_table
from tablecraft.sources.responses import PARSED_COLUMN, Feed, verdict
from tablecraft.sources.tables import read_table

GAME_FEED = Feed(
    "game",
    """
    id bigint, gameDate string, state string,
    awayTeam struct<abbrev: string, score: int>, homeTeam struct<abbrev: string, score: int>
    """,
    is_array=False,
)
SCHEDULE_FEED = Feed("schedule", "DATE string, AWAY string, HOME string", is_array=True)
# Keep bookmakers as JSON strings: with a nested schema, one malformed entry would null them all.
ODDS_FEED = Feed(
    "odds",
    "commence_time string, home_team string, away_team string, bookmakers array<string>",
    is_array=True,
)
FEEDS = (GAME_FEED, SCHEDULE_FEED, ODDS_FEED)

# Sort keys that order responses from oldest to newest.
RESPONSE_ORDER = ["fetched_at", "response_id"]


@job
def feed_response_triage(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify each response, write the parsed ones to a table per feed and quarantine the rest."""
    responses = read_table(spark, input_dir, "feed_responses")
    classified = materialize(responses.withColumn("verdict", verdict(FEEDS)))
    folder = resolve_output_folder(spark, output_dir)
    is_parsed = col("verdict") == PARSED_COLUMN
    for feed in FEEDS:
        parsed = classified.filter(is_parsed & (col("feed") == feed.name))
        payloads = parsed.select(
            "request_key", *RESPONSE_ORDER, feed.payload.alias("payload")
        )
        store_table(payloads, f"{folder}/parsed_responses/{feed.name}")
    store_table(classified.filter(~is_parsed), f"{folder}/quarantined_responses")
    return classified.select(
        "response_id", "feed", "request_key", "status_code", "verdict"
    )
