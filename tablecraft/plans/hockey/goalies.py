"""Per-game and season-to-date goalie metrics, derived from shots faced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from tablecraft.functions.conditions import is_true, lookup
from tablecraft.functions.text import composite_key
from tablecraft.jobs import job
from tablecraft.operators import ordering
from tablecraft.operators.aggregates import group_stats
from tablecraft.operators.series import Series
from tablecraft.operators.stacking import union_all
from tablecraft.operators.windows import cumulative_ratio, lag
from tablecraft.scratch import checkpoint
from tablecraft.sources.tables import read_table

# Before this season, no goalie is flagged as having finished the game.
FIRST_SEASON_WITH_FINISHERS = 2015

PERFORMANCE_KEY = ["game_code", "goalie_id"]
COUNT_COLUMNS = ["shots_faced", "goals_allowed"]

# Maps each season-to-date metric to the column holding its value as of the previous game.
_PREGAME_COLUMNS = {"season_gaa": "before_gaa", "season_save_pct": "before_save_pct"}


def game_code() -> Column:
    """Return the composite key that joins a shot to its game in the other tables."""
    return composite_key(["season", "is_playoff_game", "game_no"])


def filter_eligible_shots(shots: DataFrame) -> DataFrame:
    """Keep regular-season shots on goal faced by a known goalie, and add ``goalie_id``."""
    with_goalie_id = shots.withColumn(
        "goalie_id", col("goalie_id_for_shot").try_cast("long")
    )
    return with_goalie_id.filter(
        (col("is_playoff_game") == 0)
        & (col("shot_was_on_goal") == 1)
        & (col("shot_on_empty_net") == 0)
        & col("goalie_name_for_shot").isNotNull()
        & (col("goalie_id_for_shot") > 0)
        & col("goalie_id").isNotNull()
    )


def shots_faced(shots: DataFrame) -> DataFrame:
    """Apply :func:`filter_eligible_shots` and select the columns needed for goalie metrics."""
    is_home_goalie = ~is_true(col("is_home_team") == 1)
    team = when(is_home_goalie, col("home_team_code")).otherwise(col("away_team_code"))
    return filter_eligible_shots(shots).select(
        "shot_id",
        game_code().alias("game_code"),
        "goalie_id",
        col("goalie_name_for_shot").alias("goalie_name"),
        "season",
        team.alias("team"),
        is_home_goalie.cast("int").alias("is_home"),
        "game_seconds",
        "goal",
    )


def aggregate_goalie_performances(goalie_shots: DataFrame) -> DataFrame:
    """Aggregate the :func:`shots_faced` output to one row per game and goalie.

    The input must contain all shots of each game it covers.
    """
    per_goalie = (
        goalie_shots.groupBy(PERFORMANCE_KEY)
        .agg(
            min_by(struct("goalie_name", "season", "team", "is_home"), "shot_id").alias(
                "who"
            ),
            F.max(struct("game_seconds", -col("shot_id"))).alias("latest_shot"),
            count("*").alias("shots_faced"),
            F.sum("goal").alias("goals_allowed"),
        )
        .select(*PERFORMANCE_KEY, "who.*", *COUNT_COLUMNS, "latest_shot")
    )
    team_game_window = Window.partitionBy("game_code", "team")
    faced_last_shot = col("latest_shot") == F.max("latest_shot").over(team_game_window)
    last_in_net = (
        faced_last_shot & (col("season") >= FIRST_SEASON_WITH_FINISHERS)
    ).cast("int")
    return checkpoint(
        per_goalie.withColumn("last_in_net", last_in_net).drop("latest_shot")
    )


def with_season_figures(
    performances: DataFrame, *earlier_seasons: DataFrame
) -> DataFrame:
    """Add season-to-date and pregame values of goals against per game and save percentage.

    For a goalie's first game of a season, the pregame values default to the means over all earlier
    seasons, including any stored ones passed as ``earlier_seasons``.
    """
    shots = col("shots_faced")
    goals = col("goals_allowed")
    series = Series.measured(performances, ["season", "goalie_id"], ["game_code"])
    fractions = {
        "season_gaa": (goals, lit(1)),
        "season_save_pct": (shots - goals, shots),
    }
    metrics = cumulative_ratio(performances, series, fractions)
    prior_means = _compute_prior_season_means(union_all([metrics, *earlier_seasons]))
    lag_columns = {pregame: col(metric) for metric, pregame in _PREGAME_COLUMNS.items()}
    defaults = {
        pregame: lookup("season", prior_means[metric])
        for metric, pregame in _PREGAME_COLUMNS.items()
    }
    return lag(metrics, series, lag_columns, defaults)


def _compute_prior_season_means(metrics: DataFrame) -> dict[str, dict[int, float]]:
    """Return the mean over all rows from earlier seasons, keyed by metric and then by season."""
    # Decimal sums do not depend on row order, so a rerun reproduces the stored values exactly.
    sums = (
        F.sum(col(metric).cast("decimal(28,16)")).alias(metric)
        for metric in _PREGAME_COLUMNS
    )
    season_totals = sorted(
        metrics.groupBy("season").agg(count("*").alias("rows"), *sums).collect()
    )

    def compute_mean(metric: str, prior_totals: list[Row]) -> float:
        return float(
            sum(row[metric] for row in prior_totals)
            / sum(row.rows for row in prior_totals)
        )

    return {
        metric: {
            season_totals[i].season: compute_mean(metric, season_totals[:i])
            for i in range(1, len(season_totals))
        }
        for metric in _PREGAME_COLUMNS
    }


@job
def goalie_season_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each goalie's season: workload, teams and the distribution of goals allowed."""
    aggregations = {
        "games": ("count", "game_code"),
        "teams": ("nunique", "team"),
        "shots_faced": ("sum", "shots_faced"),
        "fewest_goals": ("min", "goals_allowed"),
        "median_goals": ("median", "goals_allowed"),
        "mean_goals": ("mean", "goals_allowed"),
        "most_goals": ("max", "goals_allowed"),
    }
    performances = aggregate_goalie_performances(
        shots_faced(read_table(spark, input_dir, "shots"))
    )
    return group_stats(performances, ["season", "goalie_id"], aggregations)


@job
def head_tail(spark: SparkSession, input_dir: str, *, rows: int = 3) -> DataFrame:
    """Preview the first and last shots in file order."""
    shots = read_table(spark, input_dir, "shots")
    preview = shots.select(
        "shot_id", "season", "game_no", "goalie_name_for_shot", "goal"
    )
    return ordering.head_tail(preview, rows, ["shot_id"])
