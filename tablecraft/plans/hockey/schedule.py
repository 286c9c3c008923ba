"""Parse the current league schedules and validate their team codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from tablecraft.functions.conditions import recode
from tablecraft.jobs import DEFAULT_RUN_DAY, job
from tablecraft.operators.checks import check_domain, report_unknown_values
from tablecraft.operators.filters import drop_missing, filter_by_date
from tablecraft.operators.joins import join_roles
from tablecraft.operators.picking import last_value_per_group
from tablecraft.plans.hockey.feeds import RESPONSE_ORDER, SCHEDULE_FEED
from tablecraft.sources.tables import read_table

# Maps schedule feed team codes to those used in the team statistics, where they differ.
TEAM_ALIASES = {"UTH": "UTA"}

FIXTURE_KEY = ["team_away", "team_home"]


def get_scheduled_games(responses: DataFrame) -> DataFrame:
    """Return the games in each league's latest valid schedule, with team codes normalized."""
    latest_schedules = last_value_per_group(
        SCHEDULE_FEED.usable(responses), ["request_key"], "body", RESPONSE_ORDER
    )
    return latest_schedules.select(inline(SCHEDULE_FEED.payload)).select(
        col("DATE").alias("day_text"),
        recode("AWAY", TEAM_ALIASES).alias("team_away"),
        recode("HOME", TEAM_ALIASES).alias("team_home"),
    )


def get_fixtures_for_day(responses: DataFrame, day: date) -> DataFrame:
    """Return the distinct away and home team pairs scheduled on ``day``."""
    scheduled_games = filter_by_date(get_scheduled_games(responses), "day_text", day)
    return drop_missing(scheduled_games.select(FIXTURE_KEY)).distinct()


def find_unknown_team_codes(fixtures: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return the team codes in ``fixtures`` that do not appear in ``team_games``."""
    return check_domain(fixtures, FIXTURE_KEY, team_games.select("team"))


@job
def day_fixtures(
    spark: SparkSession, input_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List the fixtures on ``run_day``, flagging whether each team code is known."""
    fixtures = get_fixtures_for_day(
        read_table(spark, input_dir, "feed_responses"), run_day
    )
    teams = read_table(spark, input_dir, "team_games").select("team").distinct()
    roles = {"team_away": "away_{}", "team_home": "home_{}"}
    return join_roles(
        fixtures, teams.withColumn("known", lit(True)), "team", roles
    ).fillna(False)


@job
def schedule_code_check(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find unknown team codes in the current schedules. If ``strict``, fail when any are found."""
    scheduled_games = get_scheduled_games(
        read_table(spark, input_dir, "feed_responses")
    )
    unknown_codes = find_unknown_team_codes(
        scheduled_games, read_table(spark, input_dir, "team_games")
    )
    if strict:
        report_unknown_values(unknown_codes, "team codes", strict=True)
    return unknown_codes.withColumnRenamed("value", "team_code")
