"""Simulated returns from betting on the game predictions at the bookmakers' moneyline odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tablecraft.functions.numbers import safe_divide
from tablecraft.jobs import job
from tablecraft.operators.columns import relocate
from tablecraft.plans.hockey.backtest import backtest_matchup_predictions
from tablecraft.plans.hockey.classifier import SEED
from tablecraft.plans.hockey.screening import LABEL

# A positive moneyline is the profit on a stake of 100; a negative one is the stake needed to win
# 100. A valid moneyline therefore has an absolute value of at least 100.
EVEN_MONEY = 100


def _aggregate_bets(bet_on_home: Column, prefix: str) -> list[Column]:
    """Return aggregate expressions for the bets placed, bets won and profit of one strategy."""
    odds = when(bet_on_home, col("home_team_odds")).otherwise(col("away_team_odds"))
    moneyline = odds.cast("double")
    is_placed = F.abs(moneyline) >= EVEN_MONEY
    is_won = bet_on_home == (col(LABEL) == 1)
    favorite_profit = safe_divide(lit(EVEN_MONEY), -moneyline)
    profit = (
        when(~is_won, -1.0)
        .when(moneyline > 0, moneyline / EVEN_MONEY)
        .otherwise(favorite_profit)
    )
    return [
        count_if(is_placed).alias(f"{prefix}bets"),
        count_if(is_placed & is_won).alias(f"{prefix}bets_won"),
        F.sum(when(is_placed, profit).otherwise(0.0)).alias(f"{prefix}profit"),
    ]


def settle_bets(games: DataFrame) -> DataFrame:
    """Compute per-season returns of one-unit bets on the ``predicted`` winner and on the home team.

    A bet is placed only if the team has a valid moneyline.
    """
    season_totals = games.groupBy("season").agg(
        count("*").alias("games"),
        *_aggregate_bets(col("predicted") == 1, ""),
        *_aggregate_bets(lit(True), "home_"),
    )
    returns = season_totals.withColumn("return_per_bet", safe_divide("profit", "bets"))
    return relocate(returns, ["return_per_bet"], after="profit")


@job
def matchup_betting_returns(
    spark: SparkSession, input_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return per-season betting profit for the backtested predictions and a home-team baseline."""
    return settle_bets(backtest_matchup_predictions(spark, input_dir, seed=seed))
